"""Rebalancing and splitting jobs over the flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sampling as R
from . import flights as FL


def _copies(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(FL.KEY, F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("copies"))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Class sizes, their ratio and the positive rate."""
    prep = FL.labelled(spark, folder)
    return R.class_balance(prep.df, FL.LABEL)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight's class weight: p for label 0, 1 - p for label 1."""
    prep = FL.labelled(spark, folder)
    weighted = R.class_weights(prep.df.select(FL.KEY, FL.LABEL), FL.LABEL)
    return weighted.select(FL.KEY, F.col(FL.LABEL).alias("label"), "weight")


def oversample_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Copies per record after keyed oversampling of cancelled flights."""
    prep = FL.labelled(spark, folder)
    sampled = R.oversample_keyed(prep.df.select(FL.KEY, FL.LABEL), FL.LABEL, FL.KEY, FL.SEED)
    return _copies(sampled, FL.LABEL)


def oversample_random(spark: SparkSession, folder: str) -> DataFrame:
    """Copies per record after seeded Poisson oversampling of cancelled flights."""
    prep = FL.labelled(spark, folder)
    sampled = R.oversample_random(prep.df.select(FL.KEY, FL.LABEL), FL.LABEL, FL.SEED)
    return _copies(sampled, FL.LABEL)


def split_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Train or test for every flight, from its record key."""
    df = FL.raw_flights(spark, folder).select(FL.KEY)
    return R.split_keyed(df, FL.KEY, FL.SEED)


def split_random(spark: SparkSession, folder: str) -> DataFrame:
    """Train or test for every flight, by a seeded random split."""
    df = FL.raw_flights(spark, folder).select(FL.KEY)
    return R.split_random(df, FL.SEED)


def fold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validation fold of every training flight, from its record key."""
    df = FL.raw_flights(spark, folder).select(FL.KEY)
    train, _ = R.train_test_split(df, key=FL.KEY, seed=FL.SEED)
    return R.assign_folds(train, FL.KEY, FL.SEED).select(FL.KEY, "fold")


