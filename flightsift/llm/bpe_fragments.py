"""Byte-level BPE encoding and decoding of texts cut where no token can reach across.

Two bytes that never stand side by side inside any token of the vocabulary can never be merged, so a text
may be cut between them before anything is encoded. With the usual vocabularies every space after another
sign is such a place. The fragments, mostly single words, are encoded on their own and their ids joined; a
fragment met before is looked up. Within a new fragment, the pieces of the split pattern are cut again
wherever two bytes cannot meet in a token, and each part is merged by the order of the vocabulary's merges.

The vocabulary is a tokenizer file in JSON. Its added tokens (such as an end-of-text sign) are recognised
in texts before everything else, as that format demands.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import SPLIT_PATTERN

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Encoded fragments and pieces that a Python worker remembers, and the longest fragment worth remembering.
MEMO_FRAGMENTS, MEMO_CHARS = 500_000, 64
#: Up to so many bytes, looking at all pairs again after each merge beats keeping them in a heap.
SHORT = 40
NEVER = 1 << 31
#: Texts whose ids are built at once.
SLICE = 200


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in such files: printable ones for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts fragment by fragment with the vocabulary of a tokenizer file (its content)."""

    def __init__(self, content: str):
        import regex

        given = json.loads(content)
        letters = byte_letters()
        as_bytes = lambda token: bytes(map(letters.__getitem__, token))
        self.ids = {as_bytes(t): i for t, i in given["model"]["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in given["model"]["merges"]]
        self.ranks = {(self.ids[as_bytes(a)], self.ids[as_bytes(b)]): rank for rank, (a, b) in enumerate(merges)}
        #: The token that each merge makes.
        self.made = [self.ids[as_bytes(a + b)] for a, b in merges]
        self.single = [self.ids[bytes([b])] for b in range(256)]
        self.tokens = {i: t for t, i in self.ids.items()}
        self.added = {t["content"]: t["id"] for t in given["added_tokens"]}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in given["added_tokens"]):
            raise ValueError("added tokens that depend on their surroundings are not supported")
        self.tokens |= {i: t.encode() for t, i in self.added.items()}
        self.find_added = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)").search
        self.pieces = regex.compile(SPLIT_PATTERN).findall

        #: Pairs of bytes that stand side by side in some token; between all others a text can be cut.
        self.meets = {pair for token in self.ids for pair in zip(token, token[1:])}
        self.fragments = re.compile(f" *[^ ]+(?:{self.joined_to_space()} +[^ ]*)*| +").findall
        self.memo: dict[str, tuple[int, ...]] = {}

    def joined_to_space(self) -> str:
        """Pattern for a place after which a space may belong to the same token; elsewhere a space starts a fragment."""
        last_bytes = {a for a, b in self.meets if b == 0x20} - {0x20}
        letters = [chr(c) for c in [*range(0xD800), *range(0xE000, 0x10000)] if (c if c < 0x80 else 0x80 | c & 0x3F) in last_bytes]
        return f"(?<=[{re.escape(''.join(letters))}\U00010000-\U0010FFFF])"  # rare signs stay with the next word

    def merged(self, part: bytes) -> list[int]:
        """Merge neighbours, first merges of the vocabulary first, from left to right, until none is left."""
        ids, rank_of = [self.single[b] for b in part], self.ranks.get
        if len(part) > SHORT:
            return self.merged_by_heap(ids)
        while len(ids) > 1:
            ranks = list(map(rank_of, zip(ids, ids[1:]), itertools.repeat(NEVER)))
            first = min(ranks)
            if first == NEVER:
                break
            i = ranks.index(first)
            ids[i:i + 2] = (self.made[first],)
        return ids

    def merged_by_heap(self, ids: list[int]) -> list[int]:
        """The same for long parts: a merge only looks at the pairs that it changes."""
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        waiting = [(self.ranks[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapq.heapify(waiting)
        while waiting:
            rank, i, pair = heapq.heappop(waiting)
            j = after[i]
            if j >= end or (ids[i], ids[j]) != pair:
                continue  # one of the two has been merged since
            ids[i], ids[j] = self.made[rank], -1
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < end:
                    new = ids[a], ids[after[a]]
                    if new in self.ranks:
                        heapq.heappush(waiting, (self.ranks[new], a, new))
        return [i for i in ids if i >= 0]

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data, ids, start = piece.encode("utf-8", "surrogatepass"), [], 0
        for end, pair in enumerate(zip(data, data[1:]), 1):
            if pair not in self.meets:
                ids += self.merged(data[start:end])
                start = end
        return self.remembered(piece, tuple(ids + self.merged(data[start:])))

    def encode_fragment(self, fragment: str) -> tuple[int, ...]:
        pieces = self.pieces(fragment)
        if len(pieces) == 1:
            return self.encode_piece(fragment)
        known = self.memo.get
        return self.remembered(fragment, tuple(i for p in pieces for i in known(p) or self.encode_piece(p)))

    def remembered(self, text: str, ids: tuple[int, ...]) -> tuple[int, ...]:
        if len(text) <= MEMO_CHARS:
            if len(self.memo) >= MEMO_FRAGMENTS:
                self.memo.clear()
            self.memo[text] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        """Ids of the whole text; null is an empty text."""
        text, ids, known, new = text or "", [], self.memo.get, self.encode_fragment
        while text:
            found = self.find_added(text)
            for fragment in self.fragments(text[:found.start()] if found else text):
                ids += known(fragment) or new(fragment)
            if not found:
                break
            ids.append(self.added[found.group()])
            text = text[found.end():]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of all ids, added tokens included; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def _encoder(content: str) -> Encoder:
    return Encoder(content)


def round_trip(text: Column, tokenizer_dir: str | None = None) -> Column:
    """A struct of a text's token ids (``ids``) and the text decoded from them (``decoded``).

    Null and empty texts have no ids. The vocabulary, under two megabytes, travels with the function.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        content = file.read()

    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(content)
        for texts in batches:
            for at in range(0, len(texts), SLICE):  # a whole batch of long texts would need much memory
                ids = [encoder.encode(t) for t in texts.slice(at, SLICE).to_pylist()]
                sizes = np.cumsum([0, *map(len, ids)])
                flat = np.fromiter((i for each in ids for i in each), np.int32, sizes[-1])
                yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(flat)),
                                                  pa.array(map(encoder.decode, ids), pa.string())], ["ids", "decoded"])

    return F.arrow_udf(both, "ids array<int>, decoded string")(text)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return (documents.select("doc_id", round_trip(F.col("text")).alias("made"))
            .select("doc_id", F.size("made.ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join("made.ids", ","), 256).alias("ids_sha256"),
                    F.sha2("made.decoded", 256).alias("decoded_sha256")))
