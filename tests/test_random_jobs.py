"""Jobs with random draws meet their laws at sf0.01: parity, shares and completeness."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flightsift.plans import datasets, flights as FL, sampling


@pytest.fixture(scope="module")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def _input_counts(spark, folder):
    prep = FL.labelled(spark, folder)
    rows = prep.df.groupBy(FL.KEY, F.col(FL.LABEL).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    n0 = prep.df.where(F.col(FL.LABEL) == 0).count()
    n1 = prep.df.where(F.col(FL.LABEL) == 1).count()
    return rows, n0, n1


def test_oversample_random_laws(spark, medium):
    out = sampling.oversample_random(spark, medium)
    rows, n0, n1 = _input_counts(spark, medium)
    assert n1 >= 100
    positives = out.where(F.col("label") == 1).agg(F.sum("copies")).first()[0]
    assert abs(positives - n0) <= 0.03 * n0
    negatives = out.where(F.col("label") == 0).join(rows, [FL.KEY, "label"])
    assert negatives.where(F.col("copies") != F.col("rows")).count() == 0


def test_split_random_laws(spark, medium):
    out = sampling.split_random(spark, medium)
    total = out.count()
    assert total == FL.raw_flights(spark, medium).count()
    share = out.where(F.col("side") == "train").count() / total
    assert abs(share - 0.7) <= 0.01


def test_rebalance_split_laws(spark, medium):
    out = datasets.rebalance_split_job(spark, medium).cache()
    rows, n0, n1 = _input_counts(spark, medium)
    assert {r[0] for r in out.select("list_name").distinct().collect()} == \
        {"carrier_only", "schedule_place", "with_actuals"}
    for list_name in ("carrier_only", "schedule_place", "with_actuals"):
        part = out.where(F.col("list_name") == list_name)
        positives = part.where(F.col("label") == 1).agg(F.sum("copies")).first()[0]
        assert abs(positives - n0) <= 0.03 * n0
        total = part.agg(F.sum("copies")).first()[0]
        train = part.where(F.col("side") == "train").agg(F.sum("copies")).first()[0]
        assert abs(train / total - 0.7) <= 0.01
        zero = part.where(F.col("label") == 0).groupBy(FL.KEY).agg(F.sum("copies").alias("copies"))
        joined = zero.join(rows.where(F.col("label") == 0), FL.KEY)
        assert joined.where(F.col("copies") != F.col("rows")).count() == 0
