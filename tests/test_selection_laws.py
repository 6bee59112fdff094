"""Selection jobs without a SQL statement meet their laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightsift.operators import selection as S
from flightsift.plans import flights as FL
from flightsift.plans import scoring


def test_chi_square_select_laws(spark, small):
    chosen = scoring.chi_square_select(spark, small).collect()
    every = scoring.chi_square_scores(spark, small).collect()
    assert len(chosen) == min(30, len(every))
    assert sorted(r["rank"] for r in chosen) == list(range(1, len(chosen) + 1))
    smaller_than_one = sum(1 for r in every if r["p_value"] < 1.0)
    if smaller_than_one >= 30:
        assert all(r["p_value"] < 1.0 for r in chosen)
    by_stat = scoring.chi_square_select_by_statistic(spark, small).orderBy("rank").collect()
    stats = [r["statistic"] for r in by_stat]
    assert stats == sorted(stats, reverse=True)


def test_nonredundant_laws(spark, small):
    prep = FL.labelled(spark, small)
    df, index_cols = scoring.encoded(prep)
    cols = index_cols + prep.numeric
    kept = S.label_correlations_nonredundant(df, FL.LABEL, cols, k=30, threshold=0.9).collect()
    names = [r["feature"] for r in kept]
    pairs = {(r["feature_a"], r["feature_b"]): r["correlation"] for r in S.correlation_pairs(df, names).collect()}
    for a in names:
        for b in names:
            if a != b and pairs[(a, b)] is not None:
                assert abs(pairs[(a, b)]) <= 0.9
    loose = S.label_correlations_nonredundant(df, FL.LABEL, cols, k=30, threshold=1.0).collect()
    best = S.label_correlations(df, FL.LABEL, cols).where(F.col("rank") <= 30).collect()
    assert {r["feature"] for r in loose} == {r["feature"] for r in best}


def test_ranking_comparison_laws(spark, small):
    rows = scoring.feature_ranking_comparison(spark, small).collect()
    chi = sorted(r["chi_rank"] for r in rows)
    assert chi == list(range(1, len(rows) + 1))
    for r in rows:
        ranks = [r["chi_rank"], r["corr_rank"], r["fisher_rank"], r["mad_rank"]]
        assert r["methods"] == sum(1 for x in ranks if x is not None and x <= 30)
        if r["feature"].endswith("_index"):
            assert r["fisher_rank"] is None and r["mad_rank"] is None
