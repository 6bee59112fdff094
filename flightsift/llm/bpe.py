"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

Encoding is exact but never replays the merges over a whole piece of text. A sequence of tokens is
the BPE encoding of a piece if and only if every two neighbours, merged on their own, stay as they
are. So an Aho-Corasick automaton finds the longest token at each byte, neighbours are checked
against a memo, and on a conflict the encoder tries the next shorter token or steps back. Each
position is given up at most once, which keeps the time linear in the length of a piece, however
long the piece is.

Token ids travel as binary: little-endian unsigned 32-bit integers, the layout training shards use.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

#: Pieces that are encoded separately: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"""
                 r"""| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")

#: Encoded pieces that a Python worker remembers, and the longest piece worth remembering.
MEMO_PIECES, MEMO_CHARS = 200_000, 64
#: Texts whose ids are built at once.
SLICE = 200


class Vocabulary:
    """Ranks of a byte-level BPE vocabulary, with its encoder and decoder."""

    def __init__(self, ranks: dict[bytes, int]):
        import ahocorasick
        import regex

        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.automaton = ahocorasick.Automaton()
        for token in ranks:
            self.automaton.add_word(token.decode("latin-1"), ranks[token])
        self.automaton.make_automaton()
        self.shorter = {token: next((n for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), 0)
                        for token in ranks}
        self.memo: dict[str, bytes] = {}
        self.fits: dict[int, bool] = {}

    def merged(self, piece: bytes) -> list[bytes]:
        """The merges done one by one, lowest rank first; only for the few bytes of two tokens."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, len(self.ranks)), i)
                          for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def neighbours(self, left: int, right: int) -> bool:
        """Whether merging the bytes of these two tokens gives the same two again."""
        key = left << 32 | right
        known = self.fits.get(key)
        if known is None:
            if len(self.fits) >= MEMO_PIECES:
                self.fits.clear()
            pair = [self.tokens[left], self.tokens[right]]
            known = self.fits[key] = self.merged(pair[0] + pair[1]) == pair
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        letters = piece.decode("latin-1")
        greedy = [rank for _, rank in self.automaton.iter_long(letters)]
        if all(map(self.neighbours, greedy, greedy[1:])):
            return greedy
        longest = array("H", bytes(2 * len(piece)))
        for end, rank in self.automaton.iter(letters):
            size = len(self.tokens[rank])
            if size > longest[end - size + 1]:
                longest[end - size + 1] = size
        given_up = bytearray(len(piece) + 1)
        ids: list[int] = []
        at, size = 0, longest[0]
        while at < len(piece):
            while size:
                token = piece[at:at + size]
                if not given_up[at + size] and (not ids or self.neighbours(ids[-1], self.ranks[token])):
                    break
                size = self.shorter[token]
            if size:
                ids.append(self.ranks[token])
                at += size
                size = longest[at] if at < len(piece) else 0
            elif ids:
                given_up[at] = 1
                size = len(self.tokens[ids.pop()])
                at -= size
            else:
                raise ValueError("the vocabulary lacks a single byte of the text")
        return ids

    def encode_new(self, piece: str) -> bytes:
        packed = array("I", self.encode_piece(piece.encode("utf-8", "surrogatepass"))).tobytes()
        if len(piece) <= MEMO_CHARS:
            if len(self.memo) >= MEMO_PIECES:
                self.memo.clear()
            self.memo[piece] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers; null is an empty text."""
        known, new = self.memo.get, self.encode_new
        return b"".join([known(piece) or new(piece) for piece in self.pieces(text or "")])

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids or b"").cast("I")))


def read_ranks(text: str) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, text.split("\n")))}


@functools.lru_cache(maxsize=2)
def _vocabulary(content: str) -> Vocabulary:
    return Vocabulary(read_ranks(content))


def _content(tokenizer_dir: str | None) -> str:
    """The rank file (under a megabyte), which travels to the executors with the function."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)) as file:
        return file.read()


def encode(text: Column, tokenizer_dir: str | None = None) -> Column:
    """Token ids of a string column as binary; null and empty texts give no ids."""
    content = _content(tokenizer_dir)

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(content)
        for texts in batches:
            yield pd.Series([vocabulary.encode(x) for x in texts], dtype=object)

    return encoded(text)


def decode(ids: Column, tokenizer_dir: str | None = None) -> Column:
    """The bytes that token ids (binary, as from :func:`encode`) stand for."""
    content = _content(tokenizer_dir)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(content)
        for packed in batches:
            yield pd.Series([vocabulary.decode(x) for x in packed], dtype=object)

    return decoded(ids)


def round_trip(text: Column, tokenizer_dir: str | None = None) -> Column:
    """A struct of a text's token ids (``ids``) and the bytes decoded from them (``decoded``)."""
    content = _content(tokenizer_dir)

    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(content)
        for texts in batches:
            for at in range(0, len(texts), SLICE):  # a whole batch of long texts would need much memory
                ids = [vocabulary.encode(x) for x in texts.slice(at, SLICE).to_pylist()]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()),
                                                  pa.array(map(vocabulary.decode, ids), pa.binary())], ["ids", "decoded"])

    return F.arrow_udf(both, "ids binary, decoded binary")(text)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return (documents.select("doc_id", round_trip(F.col("text")).alias("made"))
            .select("doc_id", (F.octet_length("made.ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("made.ids", 256).alias("ids_sha256"), F.sha2("made.decoded", 256).alias("decoded_sha256")))
