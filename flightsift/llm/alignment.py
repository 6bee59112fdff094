"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes, so their tokens are compared by place. Each token's start is looked up
among the other side's tokens with ``merge_asof``, which finds the one that covers it; both directions
together give every overlap. Where two overlapping tokens end at the same byte, a group ends: the tokens of
a group stand for the same bytes and no smaller part of them can be matched.

Every token of a group is linked with every one of the other side's. How often a pair of ids is linked is
counted in documents over the whole corpus, so a document's links can be weighed by how usual they are.

Texts are aligned in slices of bounded size. A slice counts its pairs once for all of its documents, is
written to shared storage, and only its distinct pairs travel to the corpus-wide count and back.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightsift.session import fresh_output_dir

from .bpe import SPLIT_PATTERN

#: Vocabularies of the two sides: byte-level BPE ranks, and pieces with byte fallback.
RANKS_FILE, PIECES_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: Bytes of text that are aligned together; a longer text is a slice of its own.
SLICE_BYTES = 300_000
#: After an id: more of the same side, the other side, the next group.
ENDS = ",|;"

DOCUMENT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
#: ``pairs`` are the slice's linked ids (A's in the upper half of the number), ``holders`` how many of its
#: documents hold each. ``links`` packs a column each of document (as steps), pair (both by place) and number of links.
SLICES = f"documents array<struct<{DOCUMENT}>>, pairs array<bigint>, holders array<int>, links binary"


class Tokenizers:
    """Ids of texts on both sides, and the bytes that each id stands for."""

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        pattern = SPLIT_PATTERN.replace(r"^\p{White_Space}", r"^\s").replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
        self.a = tiktoken.Encoding("a", pat_str=pattern, mergeable_ranks=known, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        a = {i: t for t, i in known.items()}
        bytes_a = [a.get(i, b"") for i in range(max(a) + 1)]
        is_byte = re.compile(r"<0x([0-9A-F]{2})>").fullmatch
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes.fromhex(m[1]) if (m := is_byte(n)) else n.replace("▁", " ").encode() for n in names]
        #: Every id in writing, followed by each of the signs that can come after it.
        self.spelt = np.array([f"{i}{end}" for i in range(max(len(a), len(names)) + 1) for end in ENDS], object)
        self.size_a, self.size_b = (np.array([len(t) for t in side]) for side in (bytes_a, self.bytes_b))

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Both sides' ids of each text after a space; none where a side doesn't give all bytes back."""
        texts = [t or "" for t in texts]
        a = [self.a.encode_ordinary(" " + t) if t else [] for t in texts]
        b = self.b.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            data = (" " + text).encode("utf-8", "surrogatepass")  # side A has a token for every byte, so it keeps all
            if b"".join(map(self.bytes_b.__getitem__, b[i])) != data:
                a[i], b[i] = [], []
        return a, b


@functools.lru_cache(maxsize=2)
def _tokenizers(ranks: bytes, pieces: bytes) -> Tokenizers:
    return Tokenizers(ranks, pieces)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Pairs of tokens that share a byte, with the ends of both; those that start together appear twice.

    Both sides have the columns ``document``, ``start``, and ``end_a`` or ``end_b``.
    """
    return pd.concat([pd.merge_asof(x, y, on="start", by="document") for x, y in ((a, b), (b, a))])


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids, and the text that each is from."""
    sizes = [len(x) for x in ids]
    return np.fromiter(itertools.chain.from_iterable(ids), np.int64, sum(sizes)), np.repeat(np.arange(len(ids)), sizes)


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


def _links(group_a: np.ndarray, ids_a: np.ndarray, group_b: np.ndarray, ids_b: np.ndarray,
           groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, pair of ids and number of links; ids that repeat within a group are multiplied, not listed."""
    n_a, n_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    plain = (n_a == 1) & (n_b == 1)
    one_a, one_b = plain[group_a], plain[group_b]
    alone = np.flatnonzero(plain), ids_a[one_a] << 32 | ids_b[one_b], np.ones(plain.sum(), np.int64)
    a, times_a = _counted(group_a[~one_a] << 32 | ids_a[~one_a])
    b, times_b = _counted(group_b[~one_b] << 32 | ids_b[~one_b])
    low = (1 << 32) - 1
    first = np.searchsorted(b, a >> 32 << 32)
    partners = np.searchsorted(b, (a >> 32) + 1 << 32) - first
    left = np.repeat(np.arange(len(a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + first[left]
    return tuple(np.concatenate(x) for x in zip(alone, (a[left] >> 32, (a[left] & low) << 32 | b[right] & low,
                                                        times_a[left] * times_b[right])))


def _written(ids_a: np.ndarray, group_a: np.ndarray, ids_b: np.ndarray, group_b: np.ndarray, documents: np.ndarray,
             texts: int, spelt: np.ndarray) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``documents`` holds the text of each group."""
    groups = len(documents)
    n_a, n_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    before = np.cumsum(n_a + n_b) - n_a - n_b
    at_a = np.arange(len(ids_a)) - (np.cumsum(n_a) - n_a)[group_a] + before[group_a]
    at_b = np.arange(len(ids_b)) - (np.cumsum(n_b) - n_b)[group_b] + (before + n_a)[group_b]
    ids = np.empty(len(ids_a) + len(ids_b), np.int64)
    ids[at_a], ids[at_b] = ids_a * len(ENDS), ids_b * len(ENDS)
    ids[before + n_a - 1] += ENDS.index("|")
    ids[before + n_a + n_b - 1] += ENDS.index(";")
    parts = spelt[ids].tolist()
    borders = np.cumsum(np.bincount(documents, n_a + n_b, texts)).astype(int).tolist()
    return ["".join(parts[x:y])[:-1] for x, y in zip([0, *borders], borders)]


def align(doc_ids: list, texts: list[str | None], tokenizers: Tokenizers) -> tuple:
    """One row of ``SLICES`` for these documents."""
    a, b = tokenizers.encode(texts)
    (ids_a, doc_a), (ids_b, doc_b) = _flat(a), _flat(b)
    end_a, end_b = np.cumsum(tokenizers.size_a[ids_a]), np.cumsum(tokenizers.size_b[ids_b])  # same bytes on both sides
    both = overlaps(pd.DataFrame({"document": doc_a, "start": end_a - tokenizers.size_a[ids_a], "end_a": end_a}),
                    pd.DataFrame({"document": doc_b, "start": end_b - tokenizers.size_b[ids_b], "end_b": end_b}))
    is_border = np.zeros(1 + (end_a[-1] if len(end_a) else 0), bool)
    is_border[both["end_a"].to_numpy()[(both["end_a"] == both["end_b"]).to_numpy()]] = True
    borders = np.flatnonzero(is_border)
    passed = np.cumsum(is_border)  # groups that have ended at each byte
    group_a, group_b = passed[end_a - 1], passed[end_b - 1]
    document = doc_a[np.searchsorted(end_a, borders)]
    group, pair, times = _links(group_a, ids_a, group_b, ids_b, len(borders))
    pairs, place = np.unique(pair, return_inverse=True)
    held, where = np.unique(document[group] * max(1, len(pairs)) + place, return_inverse=True)
    times = np.bincount(where, times, len(held)).astype(np.int64)
    owner, place = held // max(1, len(pairs)), held % max(1, len(pairs))
    count = lambda of, weights=None: np.bincount(of, weights, len(texts)).astype(np.int64).tolist()
    spelt = [hashlib.sha256(x.encode()).hexdigest() if x else ""
             for x in _written(ids_a, group_a, ids_b, group_b, document, len(texts), tokenizers.spelt)]
    rows = zip(doc_ids, map(len, a), map(len, b), count(document), count(owner, times), spelt)
    names = [c.split(" ")[0] for c in DOCUMENT.split(", ")]
    return ([dict(zip(names, row)) for row in rows], pairs, np.bincount(place, minlength=len(pairs)).astype(np.int32),
            zstandard.compress(b"".join(x.astype("<i8").tobytes() for x in (np.diff(owner, prepend=0), place, times)), 1))


def _weighed(documents: list, links: bytes, counts: np.ndarray, best: np.ndarray) -> pd.DataFrame:
    """A slice's documents with the corpus-wide counts of their links."""
    steps, place, times = np.frombuffer(zstandard.decompress(links), "<i8").reshape(3, -1)
    owner = np.cumsum(steps)
    frame = pd.DataFrame(list(documents))
    n_best, count_sum = np.zeros((2, len(frame)), np.int64)
    np.add.at(n_best, owner, times * best[place])
    np.add.at(count_sum, owner, times * counts[place])
    return frame.assign(n_best=n_best, count_sum=count_sum)


def align_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """How both tokenizers' tokens match in each document, weighed by the whole corpus.

    Null and empty texts, and texts that a side can't give back byte by byte, have no tokens: their numbers
    are 0 and ``groups_sha256`` is empty. Repeated rows count as documents of their own.
    """
    spark = documents.sparkSession
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (RANKS_FILE, PIECES_FILE):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())

    def slices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers, columns = _tokenizers(*files), ["documents", "pairs", "holders", "links"]
        for frame in frames:
            ids = [None if missing else int(i) for i, missing in zip(frame["doc_id"], frame["doc_id"].isna())]
            texts = frame["text"].tolist()
            size = np.cumsum([len(t or "") for t in texts])
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(size // SLICE_BYTES)) + 1):
                if len(part):
                    yield pd.DataFrame([align([ids[i] for i in part], [texts[i] for i in part], tokenizers)], columns=columns)

    target = fresh_output_dir(spark, "aligned")
    (documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(slices, SLICES)
     .withColumn("slice", F.monotonically_increasing_id()).write.parquet(target))
    stored = spark.read.parquet(target)  # numbers of slices stay the same if a task runs again

    asked = stored.select("slice", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "p")) \
        .select("slice", "place", F.col("p.pairs").alias("pair"), F.col("p.holders").alias("held"))
    counts = asked.groupBy("pair").agg(F.sum("held").alias("n"))
    same_a = Window.partitionBy(F.shiftright("pair", 32))  # no longer than the other vocabulary
    counts = counts.withColumn("best", F.col("n") == F.max("n").over(same_a))
    answers = (asked.join(counts, "pair").groupBy("slice")
               .agg(F.sort_array(F.collect_list(F.struct("place", "n", "best"))).alias("answers"))
               .select("slice", "answers.n", "answers.best"))

    def weighed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                none = row.n is None
                yield _weighed(row.documents, row.links, np.array([] if none else row.n, np.int64), np.array([] if none else row.best, bool))

    return (stored.select("slice", "documents", "links").join(answers, "slice", "left")
            .select("documents", "links", "n", "best").mapInPandas(weighed, f"{DOCUMENT}, n_best bigint, count_sum bigint"))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's alignment of a byte-level and a piece vocabulary."""
    aligned = align_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
