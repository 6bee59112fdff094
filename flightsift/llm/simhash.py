"""Near-duplicate documents by SimHash fingerprints and tables of distances to pivots.

A fingerprint has 64 bits; two texts are linked if theirs differ in at most two bits. Every distinct
fingerprint gets a table of its Hamming distances to fixed reference fingerprints (pivots), held
apart for each of eight bytes. Two differing bits lie in two bytes at most, so linked fingerprints
have the same distances in six bytes or more: 28 joins on six bytes' distances find every pair. The
triangle inequality then discards pairs whose distances to any pivot differ by more than two, and
the survivors' bits are compared.

Copies share a fingerprint and count once in the joins, so a large group of them costs no more than
one document.
"""

from __future__ import annotations

import itertools
import random
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightsift.llm.components import connected_components

MAX_BITS = 2
SEED = 42
PIVOTS = [random.Random(i).getrandbits(63) for i in range(16)]
#: Shingles whose bits are counted at once, which bounds the memory of very long texts.
BLOCK = 100_000


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of a text's word shingles, repeats included, as a signed long.

    A to Z are lower-cased and words end at ASCII white space. A text with fewer words than a
    shingle counts as one shingle; null texts and texts without words get zero.
    """

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import xxhash

        find = re.compile(rb"[^\x20\x09-\x0D]+").findall
        digest = partial(xxhash.xxh64_intdigest, seed=SEED)

        def simhash(text: str | None) -> int:
            words = find((text or "").encode("utf-8").lower())
            if not words:
                return 0
            if len(words) < shingle_words:
                shingles: Iterator[bytes] = iter([b" ".join(words)])
            else:
                shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
            ones, n = np.zeros(64, np.int64), 0
            while len(h := np.fromiter(map(digest, itertools.islice(shingles, BLOCK)), "<u8")):
                ones += np.unpackbits(h.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
                n += len(h)
            return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])

        for texts in batches:
            yield pd.Series([simhash(x) for x in texts], dtype="int64")

    return hashed(text)


def _distance_table(bits: Column) -> list[Column]:
    """For each of the eight bytes, the distances of its bits to those of every pivot."""
    def of(byte: int) -> Column:
        mask = 0xFF << 8 * byte
        signed = mask - (1 << 64) if mask >> 63 else mask
        return F.concat(*(F.chr(F.lit(65) + F.bit_count(bits.bitwiseXOR(F.lit(p)).bitwiseAND(F.lit(signed)))) for p in PIVOTS))
    return [of(byte) for byte in range(8)]


def similar_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of ids whose ``bits`` differ in one or two places.

    ``fingerprints(id, bits)`` must hold each value of ``bits`` once.
    """
    near = [f"d{i}" for i in range(8)]
    table = fingerprints.select("id", "bits", *(c.alias(n) for c, n in zip(_distance_table(F.col("bits")), near)))
    keys = F.array(*(F.xxhash64(F.lit(k), *(near[i] for i in range(8) if i not in left_out))
                     for k, left_out in enumerate(itertools.combinations(range(8), 2))))
    keyed = table.select("id", "bits", F.explode(keys).alias("key"))
    a, b = keyed.toDF("a", "x", "key"), keyed.toDF("b", "y", "key")
    gap = F.greatest(*(F.abs(F.bit_count(F.col("x").bitwiseXOR(F.lit(p))) - F.bit_count(F.col("y").bitwiseXOR(F.lit(p))))
                       for p in PIVOTS))
    return (a.join(b, "key").where("a < b").where(gap <= MAX_BITS)
            .where(F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= MAX_BITS)
            .select("a", "b").distinct())


def near_duplicates(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``: the smallest ``doc_id`` that links lead to.

    Repeated rows stay repeated. Rows without a ``doc_id`` are linked like others, but a group
    takes its name from a document that has one; a group without any gets a null name.
    """
    hashed = documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("bits")).checkpoint()
    classes = hashed.groupBy("bits").agg(F.min("doc_id").alias("id")).where("id is not null")
    joined = connected_components(similar_fingerprints(classes))
    named = classes.join(joined, "id", "left").select("bits", F.coalesce("component_id", "id").alias("component_id"))
    return hashed.join(named, "bits", "left").select("doc_id", "bits", "component_id")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates that it belongs to."""
    return (near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))
