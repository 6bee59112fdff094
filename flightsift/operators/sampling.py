"""Rebalancing and splitting: class balance, weights, oversampling, splits and folds.

Class sizes enter the plans as scalar subqueries, so a whole rebalancing
stays one lazy plan: the counts are one aggregation over the label column and
every row then reads two numbers, with no join and no driver round trip.

Keyed operators draw their randomness from ``keyed_uniform`` on the record
key, so they do not depend on partitioning or row order and every copy of a
re-sent record lands on the same side and in the same fold. The random
operators are the classic Poisson resampling and ``randomSplit``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keyed import keyed_uniform
from .clean import quoted

SEED = 42
TRAIN_FRACTION = 0.7
FOLDS = 5
#: Largest mean of one Poisson draw, and the draws for equal rows that one task makes in a row.
MOST_PER_DRAW, DRAWS_PER_BLOCK = 50, 1000
#: Column with the number of copies that a row stands for, in tables that hold equal copies once.
COPIES = "__copies"


def copies_of(df: DataFrame) -> Column:
    """How many rows each row of ``df`` stands for: its ``COPIES``, or 1 in a table without that column."""
    return F.col(COPIES) if COPIES in df.columns else F.lit(1)


def repeated(df: DataFrame) -> DataFrame:
    """Every row of ``df`` as often as its ``COPIES`` say, without that column."""
    if COPIES not in df.columns:
        return df
    return df.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col(COPIES)))).drop(COPIES, "__copy")


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """One row: negatives (label 0) and positives (label 1), copies counted."""
    y = quoted(label)
    if COPIES not in df.columns:
        return df.agg(F.count_if(y == 0).alias("negatives"), F.count_if(y == 1).alias("positives"))
    rows = lambda c: F.coalesce(F.sum(F.when(y == c, F.col(COPIES))), F.lit(0))
    return df.agg(rows(0).alias("negatives"), rows(1).alias("positives"))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """One row: negatives, positives, ratio = negatives / positives, positive_rate."""
    counts = class_counts(df, label)
    return counts.select(
        "negatives", "positives",
        F.try_divide(F.col("negatives").cast("double"), F.col("positives")).alias("ratio"),
        F.try_divide(F.col("positives").cast("double"),
                     F.col("negatives") + F.col("positives")).alias("positive_rate"))


def _scalars(df: DataFrame, label: str) -> tuple[Column, Column]:
    counts = class_counts(df, label)
    return (counts.select("negatives").scalar(), counts.select("positives").scalar())


def class_weights(df: DataFrame, label: str, output: str = "weight") -> DataFrame:
    """Weight label-0 rows by the positive rate p and label-1 rows by 1 - p."""
    n0, n1 = _scalars(df, label)
    p = F.try_divide(n1.cast("double"), n0 + n1)
    return df.withColumn(output, F.when(quoted(label) == 1, F.lit(1.0) - p).otherwise(p))


def _copies(label: Column, key: Column, n0: Column, n1: Column, seed: int) -> Column:
    ratio = F.try_divide(n0.cast("double"), n1)
    whole = F.floor(ratio)
    extra = F.when(keyed_uniform("oversample", seed, key) < ratio - whole, 1).otherwise(0)
    positive_copies = (whole + extra).cast("int")
    balanced = (n0 > 0) & (n1 > 0)
    return F.when(balanced & (label == 1), positive_copies).otherwise(F.lit(1))


def oversample_counted(df: DataFrame, label: str, key: str, seed: int = SEED) -> DataFrame:
    """:func:`oversample_keyed` with each row once and the number of its copies in ``COPIES``."""
    n0, n1 = _scalars(df, label)
    return df.withColumn(COPIES, _copies(quoted(label), quoted(key), n0, n1, seed)).where(F.col(COPIES) > 0)


def oversample_keyed(df: DataFrame, label: str, key: str, seed: int = SEED,
                     copy_column: str | None = None) -> DataFrame:
    """Oversample label 1 to about the size of label 0, reproducibly from ``key``.

    With ``ratio = n0 / n1``, every label-0 row is kept once and every label-1
    row is emitted ``floor(ratio)`` times, plus once more when its keyed
    uniform is below the fractional part. The input passes unchanged when a
    class is missing. ``copy_column`` receives the copy number, from 1.
    """
    counted = oversample_counted(df, label, key, seed)
    exploded = counted.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col(COPIES)))).drop(COPIES)
    if copy_column:
        return exploded.withColumnRenamed("__copy", copy_column)
    return exploded.drop("__copy")


def _poisson(mean: float, uniform: Column) -> Column:
    """The Poisson number with the given ``mean`` that a uniform number in [0, 1) stands for."""
    below, total = [], 0.0
    for k in range(math.ceil(mean + 10 * math.sqrt(mean) + 10)):
        total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        below.append(total)
    return F.size(F.filter(F.lit(below), lambda share: share <= uniform))


def oversample_random(df: DataFrame, label: str, seed: int = SEED) -> DataFrame:
    """Resample label 1 with replacement to about the size of label 0 (Poisson draws).

    Each label-1 row appears a Poisson number of times with mean ``n0 / n1``,
    so a row may vanish. Label-0 rows are kept once. The input passes
    unchanged when a class is missing.

    A draw comes from a hash of the row's values and its number among equal
    rows, so the sample is the same however the rows are stored. Equal rows are
    counted before they move, and dealt out again in blocks.
    """
    counts = class_counts(df, label).first()
    n0, n1 = int(counts["negatives"]), int(counts["positives"])
    if n0 == 0 or n1 == 0:
        return df
    y, cols = quoted(label), [quoted(c) for c in df.columns]
    draws = math.ceil(n0 / n1 / MOST_PER_DRAW)  # Poisson numbers add up to one with the sum of their means
    rows = df.where(y == 1).groupBy(*cols).agg((F.count(F.lit(1)) * draws).alias("__draws"))
    blocks = (rows.withColumn("__first", F.explode(F.sequence(F.lit(1), F.col("__draws"), F.lit(DRAWS_PER_BLOCK))))
              .withColumn("__row", F.xxhash64(*cols)).repartition("__row", "__first"))
    last = F.least(F.col("__draws"), F.col("__first") + DRAWS_PER_BLOCK - 1)
    drawn = blocks.withColumn("__draw", F.explode(F.sequence(F.col("__first"), last)))
    uniform = keyed_uniform("resample", seed, F.concat_ws(":", "__row", "__draw"))
    copies = F.array_repeat(F.lit(1), _poisson(n0 / n1 / draws, uniform))
    positives = drawn.withColumn("__copy", F.explode(copies)).select(*cols)
    return df.where(y == 0).unionByName(positives)


def keyed_side(key: Column | str, seed: int = SEED, train_fraction: float = TRAIN_FRACTION) -> Column:
    """'train' when the keyed uniform of ``key`` is below ``train_fraction``, else 'test'."""
    return F.when(keyed_uniform("split", seed, key) < train_fraction, F.lit("train")).otherwise(F.lit("test"))


def split_keyed(df: DataFrame, key: str, seed: int = SEED, train_fraction: float = TRAIN_FRACTION,
                side_column: str = "side") -> DataFrame:
    """Add ``side``: train or test, from the record key, so repeats share a side."""
    return df.withColumn(side_column, keyed_side(quoted(key), seed, train_fraction))


def train_test_split(df: DataFrame, key: str | None = None, seed: int = SEED,
                     train_fraction: float = TRAIN_FRACTION) -> tuple[DataFrame, DataFrame]:
    """Disjoint (train, test): keyed when ``key`` is given, else ``randomSplit``."""
    if key is None:
        train, test = df.randomSplit([train_fraction, 1.0 - train_fraction], seed)
        return train, test
    sided = split_keyed(df, key, seed, train_fraction, "__side")
    return (sided.where(F.col("__side") == "train").drop("__side"),
            sided.where(F.col("__side") == "test").drop("__side"))


def split_random(df: DataFrame, seed: int = SEED, train_fraction: float = TRAIN_FRACTION,
                 side_column: str = "side") -> DataFrame:
    """Every row once, with ``side`` from ``randomSplit`` (unstratified, independent rows)."""
    train, test = df.randomSplit([train_fraction, 1.0 - train_fraction], seed)
    return (train.withColumn(side_column, F.lit("train"))
            .unionByName(test.withColumn(side_column, F.lit("test"))))


def fold_of(key: Column | str, seed: int = SEED, folds: int = FOLDS) -> Column:
    """Fold number in 0..folds-1 from the keyed uniform of ``key``."""
    return F.floor(F.lit(folds) * keyed_uniform("fold", seed, key)).cast("int")


def assign_folds(df: DataFrame, key: str, seed: int = SEED, folds: int = FOLDS,
                 fold_column: str = "fold") -> DataFrame:
    return df.withColumn(fold_column, fold_of(quoted(key), seed, folds))
