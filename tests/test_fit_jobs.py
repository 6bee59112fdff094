"""Fit jobs score exactly the test side, reproducibly."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightsift.plans import datasets, experiments


def test_fit_job_scores_the_test_side_reproducibly(spark, small):
    first = sorted(tuple(r) for r in experiments.fit_decision_tree(spark, small).collect())
    second = sorted(tuple(r) for r in experiments.fit_decision_tree(spark, small).collect())
    assert first == second
    sides = datasets.prepare_datasets_query(spark, small)
    test_rows = sides.where(F.col("side") == "test").agg(F.sum("copies")).first()[0]
    assert len(first) == test_rows
    assert all(p == (1 if s > 0.5 else 0) for _, _, s, p in first)
    assert len({s for _, _, s, _ in first}) <= 32
