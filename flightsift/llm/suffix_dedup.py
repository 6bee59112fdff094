"""Removal of passages that an earlier document already holds.

A byte goes if it lies in a stretch of ``LENGTH`` bytes that also starts in a document with a smaller
id. To find such stretches, suffixes are sorted so that equal beginnings meet. Sorting the suffix at
every byte would move fifty times the corpus, so only suffixes at anchors are sorted: the place in
each stretch whose next 16 bytes hash lowest. Equal stretches have the same anchor, wherever they
stand; so no repeat is lost, and one suffix in 18 is enough. It carries the bytes around it that the
stretches with this anchor cover.

1. Each task finds the anchors of its documents and settles repeats among these at once. What several
   of them share is passed on once, so a passage in every document stays a short list.
2. Splitters from a sample deal the remaining suffixes into ranges by their leading bytes. Equal
   beginnings share a range, so nothing needs comparing across its borders.
3. Each range is sorted by leading bytes, column by column, and stretches with equal beginnings are
   compared in full. The repeats found return to their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

LENGTH, LEAD = 50, 16
REACH = LENGTH - LEAD + 1  # places in a stretch where its anchor can be
#: Bytes of text that a task looks at together, and that a range of suffixes stands for.
PIECE, RANGE = 2_000_000, 8_000_000
#: Most splitters; if the corpus needs more ranges, each is divided further by a hash of the leading bytes.
SPLITTERS, SAMPLED = 10_000, 50
#: Stretches that are compared at once, and those whose anchors are sought at once, which spares a task memory.
COMPARED, BLOCK = 200_000, 100_000

_draw = np.random.default_rng(50)
_BYTES = _draw.integers(1, 1 << 63, 256, np.uint64)
_FACTORS = _draw.integers(1, 1 << 63, 8, np.uint64) | np.uint64(1)
_PLACE = np.uint64((1 << 24) - 1)
_COLUMNS = (0, 8, 16, 24, 32, 40, LENGTH - 8)

SUFFIXES = "bucket int, docs binary, starts binary, counts binary, leads binary, around binary"
REPEATS = "doc_id bigint, runs binary"


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as numbers that sort like the bytes."""
    return np.ndarray(max(0, len(text) - 7), ">u8", text, strides=(1,))


def _leading(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The ``LEAD`` bytes from each place on, in the order of the text."""
    pairs = np.stack([words[places], words[places + 8]], 1)  # in the machine's byte order
    return pairs.astype(">u8").view(f"S{LEAD}").ravel()


def _anchors(text: np.ndarray) -> np.ndarray:
    """For each stretch of ``LENGTH`` bytes, the place where the ``LEAD`` bytes with the lowest hash begin."""
    anchors = np.empty(max(0, len(text) - LENGTH + 1), np.int32)
    for start in range(0, len(anchors), BLOCK):
        anchors[start:start + BLOCK] = start + _block_anchors(text[start:start + BLOCK + LENGTH - 1])
    return anchors


def _block_anchors(text: np.ndarray) -> np.ndarray:
    hashes = _BYTES[text]
    for i, n in enumerate((1, 2, 4, 8)):
        hashes = hashes[:-n] * _FACTORS[i] + hashes[n:]
    hashes ^= hashes >> np.uint64(31)
    hashes *= _FACTORS[4]
    lowest = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
    for n in (1, 2, 4, 8, 16, REACH - 32):
        lowest = np.minimum(lowest[:-n], lowest[n:])
    return (lowest & _PLACE).astype(np.int64)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` of them, for each i."""
    spread = np.repeat(starts - np.cumsum(counts) + counts, counts)
    spread += np.arange(len(spread))
    return spread


def _repeated(words: np.ndarray, starts: np.ndarray, counts: np.ndarray, leads: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Places of stretches that also stand in a document with a smaller id.

    Run i holds ``counts[i]`` stretches from ``starts[i]`` on, which share the anchor ``leads[i]``.
    """
    first, second = words[leads], words[leads + 8]
    order = np.lexsort((docs, second, first))
    first, second, ordered = first[order], second[order], docs[order]
    new = np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])[:len(order)]
    group = np.cumsum(new) - 1
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(order)) - 1
    shared = (ordered[heads] < ordered[tails])[group] if len(order) else np.zeros(0, bool)
    order, group = order[shared], group[shared]
    found = [np.zeros(0, np.int64)]
    sizes = np.cumsum(counts[order])
    at = 0
    while at < len(order):  # groups stay whole
        stop = np.searchsorted(sizes, (sizes[at - 1] if at else 0) + COMPARED, "right")
        stop = len(order) if stop >= len(order) else max(np.searchsorted(group, group[stop]), np.searchsorted(group, group[at], "right"))
        runs = order[at:stop]
        places, owners = _spread(starts[runs], counts[runs]), np.repeat(docs[runs], counts[runs])
        prints = sum(words[places + c].astype(np.uint64) * f for c, f in zip(_COLUMNS, _FACTORS))
        by = np.argsort(prints, kind="stable")
        places, owners, prints = places[by], owners[by], prints[by]
        new = np.concatenate([[True], prints[1:] != prints[:-1]])
        same = np.flatnonzero(~new)
        for c in _COLUMNS:  # equal hashes of unequal stretches
            new[same] |= words[places[same] + c] != words[places[same - 1] + c]
        heads = np.flatnonzero(new)
        least = np.minimum.reduceat(owners, heads)[np.cumsum(new) - 1]
        found.append(places[owners > least])
        at = stop
    return np.concatenate(found)


def _runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and counts of consecutive places."""
    heads = np.flatnonzero(np.concatenate([[True], np.diff(places) != 1]))[:len(places)]
    return places[heads], np.diff(np.append(heads, len(places)))


def _anchored_runs(wanted: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and counts of consecutive places that are ``wanted`` and have the same anchor."""
    first, last, change = wanted.copy(), wanted.copy(), anchors[1:] != anchors[:-1]
    first[1:] &= change | ~wanted[:-1]
    last[:-1] &= change | ~wanted[1:]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1 - starts


def _answers(docs: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """Runs of repeated stretches, packed by document."""
    order = np.argsort(docs, kind="stable")
    docs, runs = docs[order], np.stack([starts, counts], 1).astype("<u4")[order]  # a string has less than 2^31 bytes
    heads = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))[:len(docs)]
    return pd.DataFrame({"doc_id": docs[heads], "runs": [x.tobytes() for x in np.split(runs, heads[1:])] if len(docs) else []})


def _pieces(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Text, and each piece's beginning in it, document and beginning in the document.

    Pieces of a long document overlap by a byte less than a stretch, so each stretch is in one piece.
    """
    held, size = [], 0
    for frame in frames:
        for doc, text in zip(frame["doc_id"], frame["text"]):
            data = text.encode("utf-8", "surrogatepass")
            for start in range(0, max(0, len(data) - LENGTH + 1), PIECE):
                piece = data[start:start + PIECE + LENGTH - 1]
                held.append((piece, doc, start))
                size += len(piece)
                if size >= PIECE:
                    yield _joined(held)
                    held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[tuple[bytes, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    texts, docs, starts = zip(*held)
    return (np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), np.array(docs, np.int64),
            np.array(starts, np.int64))


def _stretches(borders: np.ndarray) -> np.ndarray:
    """For each place where a stretch begins, whether it stays within its piece."""
    within = np.ones(borders[-1] - LENGTH + 1, bool)
    within[_spread(borders[1:-1] - LENGTH + 1, np.full(len(borders) - 2, LENGTH - 1))] = False
    return within


def _splitters(documents: DataFrame, ranges: int) -> np.ndarray:
    """Leading bytes that cut the suffixes into ranges of about the same size, from a sample of documents."""
    rows = documents.count()

    def leading(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for text, borders, *_ in _pieces(frames):
            anchors = np.unique(_anchors(text)[_stretches(borders)])
            chosen = anchors[_BYTES[np.arange(len(anchors)) % 251] % np.uint64(16) == 0]
            yield pd.DataFrame({"lead": [text[a:a + LEAD].tobytes() for a in chosen]})

    share = min(1.0, SAMPLED * ranges / max(1, rows))
    sample = documents.sample(share, seed=1).mapInPandas(leading, "lead binary")
    leads = sorted(bytes(r[0]) for r in sample.orderBy(F.xxhash64("lead")).limit(SAMPLED * ranges).collect())
    return np.array([leads[i * len(leads) // ranges] for i in range(1, ranges)] if leads else [], f"S{LEAD}")


def repeats(documents: DataFrame) -> DataFrame:
    """Repeated stretches by document: ``doc_id`` and ``runs``, packed pairs of a first byte and a count.

    A count of n says that stretches begin at n bytes in a row.
    """
    documents = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    size = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    wanted = 1 + size // RANGE
    ranges = min(wanted, SPLITTERS)
    splitters, parts = _splitters(documents, ranges), -(-wanted // ranges)

    def suffixes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        pack = zstandard.ZstdCompressor(6).compress
        for text, borders, docs, offsets in _pieces(frames):
            words, anchors, new = _words(text), _anchors(text), _stretches(borders)
            starts, counts = _anchored_runs(new, anchors)
            piece = np.searchsorted(borders, starts, "right") - 1
            known = np.sort(_repeated(words, starts, counts, anchors[starts], docs[piece]))
            new[known] = False
            settled, n = _runs(known)
            piece = np.searchsorted(borders, settled, "right") - 1
            done = _answers(docs[piece], settled - borders[piece] + offsets[piece], n)
            if len(done):
                yield pd.DataFrame({"bucket": -1 - done["doc_id"] % wanted, "docs": [np.int64(d).tobytes() for d in done["doc_id"]],
                                    "starts": done["runs"], "counts": None, "leads": None, "around": None})
            starts, counts = _anchored_runs(new, anchors)
            piece = np.searchsorted(borders, starts, "right") - 1
            leads = anchors[starts]
            buckets = np.searchsorted(splitters, _leading(words, leads), "right") * parts
            if parts > 1:
                buckets += (words[leads + 8].astype(np.uint64) * _FACTORS[5] >> np.uint64(32)).astype(np.int64) % parts
            order = np.argsort(buckets, kind="stable")
            heads = np.flatnonzero(np.diff(buckets[order], prepend=-1))
            rows = []
            for own in np.split(order, heads[1:]) if len(order) else []:
                rows.append((int(buckets[own[0]]), docs[piece[own]].tobytes(),
                             (starts[own] - borders[piece[own]] + offsets[piece[own]]).tobytes(),
                             counts[own].astype(np.uint8).tobytes(), (leads[own] - starts[own]).astype(np.uint8).tobytes(),
                             text[_spread(starts[own], counts[own] + LENGTH - 1)].tobytes()))
            yield pd.DataFrame([(r[0], *map(pack, r[1:])) for r in rows], columns=["bucket", "docs", "starts", "counts", "leads", "around"])

    def compared(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        import zstandard

        if key[0] < 0:  # settled where they were found
            return pd.DataFrame({"doc_id": [int(np.frombuffer(d, np.int64)[0]) for d in frame["docs"]], "runs": frame["starts"]})
        unpack = zstandard.ZstdDecompressor().decompress

        def joined(column: str, kind: type) -> np.ndarray:
            data = bytearray()
            for packed in frame[column]:
                data += unpack(packed)
            return np.frombuffer(data, kind)

        docs, starts = joined("docs", np.int64), joined("starts", np.int64)
        counts, leads = joined("counts", np.uint8).astype(np.int64), joined("leads", np.uint8).astype(np.int64)
        text = joined("around", np.uint8)
        at = np.concatenate([[0], np.cumsum(counts + LENGTH - 1)])
        first, n = _runs(np.sort(_repeated(_words(text), at[:-1], counts, at[:-1] + leads, docs)))
        run = np.searchsorted(at, first, "right") - 1
        return _answers(docs[run], starts[run] + first - at[run], n)

    return documents.mapInPandas(suffixes, SUFFIXES).groupBy("bucket").applyInPandas(compared, REPEATS)


@F.pandas_udf(BinaryType())
def _packed(texts: pd.Series) -> pd.Series:
    """Compressed texts, which take about half the room when they move."""
    import zstandard

    pack = zstandard.ZstdCompressor(6).compress
    return texts.map(lambda text: None if text is None else pack(text.encode("utf-8", "surrogatepass")))


@F.pandas_udf(StringType())
def _unpacked(packed: pd.Series) -> pd.Series:
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    return packed.map(lambda data: None if data is None else unpack(data).decode("utf-8", "surrogatepass"))


def _cut(data: bytes, runs: list[bytes] | None) -> tuple[bytes, int, int]:
    """What remains of a text, and how many bytes in how many spans went."""
    if runs is None or not len(runs):
        return data, 0, 0
    starts, counts = np.frombuffer(b"".join(runs), "<u4").astype(np.int64).reshape(-1, 2).T
    depth = np.zeros(len(data) + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + counts + LENGTH - 1, -1)
    gone = np.cumsum(depth)[:-1] > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), spans


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Add ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` to every document.

    The smallest ``doc_id`` keeps a passage. Null and empty texts have nothing to remove, and rows
    without a ``doc_id`` stay whole. Rows with the same ``doc_id`` must be copies; they are cut alike.
    """

    @F.pandas_udf("kept binary, n_removed bigint, n_spans bigint")
    def cut(packed: pd.Series, runs: pd.Series) -> pd.DataFrame:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        return pd.DataFrame([_cut(b"" if data is None else unpack(data), own) for data, own in zip(packed, runs)],
                            columns=["kept", "n_removed", "n_spans"])

    found = repeats(documents).groupBy("doc_id").agg(F.collect_list("runs").alias("_runs"))
    plain = documents.drop("_runs", "_cut", "_packed", "kept", "n_bytes", "n_removed", "n_spans")
    moved = (plain.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
             .withColumn("_packed", _packed("text")).drop("text"))
    return (moved.join(found, "doc_id", "left").withColumn("_cut", cut.asNondeterministic()("_packed", "_runs"))
            .withColumn("text", _unpacked("_packed"))
            .select(*plain.columns, "_cut.kept", "n_bytes", "_cut.n_removed", "_cut.n_spans"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to smaller ids, with a digest of what remains."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
