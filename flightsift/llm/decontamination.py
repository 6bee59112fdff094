"""Benchmark items that leaked into training documents, found in spite of changed words.

Spaced seeds hash only some positions of a stretch of words. A changed word at an ignored position
leaves the hash as it was, so the seeds of a document still meet those of the benchmark. Around each
hit the item is laid over the document and compared word by word.

A document holds a leak where a stretch of an item, as long as the item or ``STRETCH`` words, agrees
with it in at least 80% of its words. An item with fewer than ``SHORTEST`` words proves nothing within
a text; it leaks only where it is the whole document, word for word. Items without words are left out.

No such stretch escapes the seeds: those of long items are chosen so that any two changed words leave one
of them whole. A shorter item that may have k changed words is dealt out in turn to k + 1 seeds, which
have no position in common, so one of them stays whole too.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHORTEST, STRETCH, SIMILARITY = 5, 13, 0.8
#: Positions that count (1) within a stretch of words, for items of at least ``STRETCH`` words.
SEEDS = ["11111", "1101011", "1110011", "101101001", "11001000101"]
#: Most characters of benchmark text that one pass over the documents carries to the executors.
PASS_CHARS = 50_000_000

OVERLAP = "array<struct<item_id: bigint, similarity: double, first_word: int, n_words: int>>"
_words = re.compile(r"\w+").findall


class Index:
    """Seeds of some benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.numbers: defaultdict[str, int] = defaultdict(lambda: len(self.numbers) + 1)
        texts = [(item, [self.numbers[w] for w in _words(text.lower())]) for item, text in items]
        self.whole: defaultdict[tuple[int, ...], list[int]] = defaultdict(list)  # items too short to be found within a text
        for item, words in texts:
            if 0 < len(words) < SHORTEST:
                self.whole[tuple(words)].append(item)
        texts = [(item, words) for item, words in texts if len(words) >= SHORTEST]
        self.numbers.default_factory = None  # words outside the benchmark have number 0
        self.items = [item for item, _ in texts]
        self.words = [np.array(words, np.int64) for _, words in texts]
        hits: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)
        shapes = set()
        for n, words in enumerate(self.words):
            for shape in self.shapes_for(len(words)):
                shapes.add(shape)
                for at, seed in enumerate(self.hashed(words, shape).tolist()):
                    hits[seed].append((n, at))
        self.shapes = sorted(shapes)
        self.hits = dict(hits)
        self.maybe = np.zeros(1 << 22, bool)  # a quick test that lets few other seeds pass
        self.maybe[np.fromiter(hits, np.uint64, len(hits)) >> np.uint64(42)] = True

    @staticmethod
    def shapes_for(size: int) -> list[tuple[int, ...]]:
        """The positions that each seed of an item with ``size`` words takes, from the first that it takes."""
        if size >= STRETCH:
            return [tuple(i for i, c in enumerate(seed) if c == "1") for seed in SEEDS]
        parts = 1 + size - math.ceil(SIMILARITY * size)
        return sorted({tuple(range(0, size - start, parts)) for start in range(parts)})

    @staticmethod
    def hashed(words: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
        """A hash of the chosen positions for every place where the shape fits."""
        n = max(0, len(words) - shape[-1])
        found = np.full(n, 1 + len(shape), np.uint64)
        for i in shape:
            found = (found ^ words[i:i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            found ^= found >> np.uint64(29)
        return found * np.uint64(0xBF58476D1CE4E5B9)

    def overlaps(self, text: str | None) -> list[tuple[int, float, int, int]]:
        """For each leaked item its id, best share of equal words, and where that stretch lies."""
        known = self.numbers.get
        words = np.array([known(w, 0) for w in _words((text or "").lower())], np.int64)
        if len(words) < SHORTEST:
            return [(item, 1.0, 0, len(words)) for item in self.whole.get(tuple(words.tolist()), ())]
        lines = set()
        for shape in self.shapes:
            seeds = self.hashed(words, shape)
            for at in np.flatnonzero(self.maybe[seeds >> np.uint64(42)]).tolist():
                lines.update((n, at - start) for n, start in self.hits.get(int(seeds[at]), ()))
        best: dict[int, tuple[float, int, int]] = {}
        for n, shift in sorted(lines):
            item = self.words[n]
            size = min(len(item), STRETCH)
            low, high = max(0, -shift), min(len(item), len(words) - shift)
            if high - low < size:
                continue
            same = np.concatenate([[0], np.cumsum(item[low:high] == words[low + shift:high + shift])])
            counts = same[size:] - same[:-size]
            at = int(counts.argmax())
            found = (counts[at] / size, low + shift + at, size)
            if found[0] >= SIMILARITY and found[0] > best.get(n, (0,))[0]:
                best[n] = found
        return [(self.items[n], float(share), first, size) for n, (share, first, size) in best.items()]


def overlaps(text: Column, benchmark: DataFrame) -> Column:
    """The leaked items of ``benchmark(item_id, text)`` in a text column, as an array of structs.

    Null and empty texts hold none. The benchmark travels to the executors in parts of bounded
    size, each of which takes a pass over the texts; so its size has no limit. An item repeated in
    the benchmark is reported as often as it is there.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS

    def part(k: int) -> Column:
        own = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).collect()]

        @F.pandas_udf(OVERLAP)
        def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = Index(own)
            for texts in batches:
                yield pd.Series([index.overlaps(x) for x in texts], dtype=object)

        return found(text)

    return F.concat(*map(part, range(parts)))


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it holds."""
    found = documents.select("doc_id", F.explode(overlaps(F.col("text"), benchmark)).alias("leak"))
    return found.select("doc_id", "leak.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the item and where it lies."""
    return leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
