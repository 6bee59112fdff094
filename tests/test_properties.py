"""Properties: brute-force comparisons, invariances, partitioning independence and plan shape."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from flightsift.operators import metrics as V
from flightsift.operators import sampling as R
from flightsift.operators import selection as S
from flightsift.plans import datasets as D
from flightsift.plans import flights as FL


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(7)
    rows = []
    # group 'hot' holds most rows, with heavy ties; the others are small
    for g, n, levels in (("hot", 3000, 40), ("b", 200, 1000), ("c", 50, 5)):
        for _ in range(n):
            y = 1 if rng.random() < 0.2 else 0
            s = round(rng.gauss(0.6 if y else 0.4, 0.2) * levels) / levels
            rows.append((g, y, s))
    rows.append(("only_neg", 0, 0.3))
    return rows, spark.createDataFrame(rows, "g string, label int, score double")


def test_exact_auc_matches_brute_force(scored):
    rows, df = scored
    got = {r["g"]: r["auc"] for r in V.roc_auc(df, ["g"], "label", "score").collect()}
    for g in ("hot", "b", "c", "only_neg"):
        expect = brute_auc([(y, s) for gg, y, s in rows if gg == g])
        if expect is None:
            assert got[g] is None
        else:
            assert got[g] == pytest.approx(expect, abs=1e-12)


def test_prefix_sums_with_many_buckets(spark, scored):
    rows, df = scored
    cells = V.score_cells(df, ["g"], "label", "score")
    few = {(r["g"], r["score"]): r["below_n0"] for r in V.prefix_sums(cells, ["g"], "score", ["n0"], 1).collect()}
    many = {(r["g"], r["score"]): r["below_n0"] for r in V.prefix_sums(cells, ["g"], "score", ["n0"], 13).collect()}
    assert few == many


def test_auc_invariances(scored):
    _, df = scored
    base = {r["g"]: r["auc"] for r in V.roc_auc(df, ["g"], "label", "score").collect()}
    monotone = {r["g"]: r["auc"] for r in
                V.roc_auc(df, ["g"], "label", F.exp(F.col("score") * 3)).collect()}
    negated = {r["g"]: r["auc"] for r in V.roc_auc(df, ["g"], "label", -F.col("score")).collect()}
    doubled = {r["g"]: r["auc"] for r in V.roc_auc(df.unionByName(df), ["g"], "label", "score").collect()}
    for g, a in base.items():
        if a is None:
            continue
        assert monotone[g] == pytest.approx(a, abs=1e-12)
        assert negated[g] == pytest.approx(1 - a, abs=1e-12)
        assert doubled[g] == pytest.approx(a, abs=1e-12)


def test_roc_curve_area_equals_auc(scored):
    rows, df = scored
    curve = V.roc_curve(df, ["g"], "label", "score").where(F.col("g") == "hot").collect()
    points = sorted(((r["fpr"], r["tpr"]) for r in curve))
    points = [(0.0, 0.0)] + points
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(points, points[1:]))
    expect = brute_auc([(y, s) for g, y, s in rows if g == "hot"])
    assert area == pytest.approx(expect, abs=1e-12)
    lowest = min(curve, key=lambda r: r["threshold"])
    assert (lowest["tpr"], lowest["fpr"]) == (1.0, 1.0)


def test_binned_auc(spark, scored):
    rows, df = scored
    exact = {r["g"]: r["auc"] for r in V.roc_auc(df, ["g"], "label", "score").collect()}
    binned = {r["g"]: r["auc"] for r in V.roc_auc_binned(df, ["g"], "label", "score", 1000).collect()}
    coarse = {r["g"]: r["auc"] for r in V.roc_auc_binned(df, ["g"], "label", "score", 10).collect()}
    for g in ("hot", "b", "c"):
        assert binned[g] == pytest.approx(exact[g], abs=1e-12)
        assert abs(coarse[g] - exact[g]) <= 0.05
        assert 0.0 <= coarse[g] <= 1.0


def test_keyed_split_is_partition_independent(spark, small):
    df = FL.raw_flights(spark, small).select(FL.KEY)
    a = {tuple(r) for r in R.split_keyed(df, FL.KEY).collect()}
    b = {tuple(r) for r in R.split_keyed(df.repartition(5, F.rand(3)), FL.KEY).collect()}
    assert a == b
    sides = {}
    for key, side in a:
        sides.setdefault(key, set()).add(side)
    assert all(len(s) == 1 for s in sides.values())


def test_oversample_keyed_properties(spark, small):
    prep = FL.labelled(spark, small)
    df = prep.df.select(FL.KEY, FL.LABEL)
    out = R.oversample_keyed(df, FL.LABEL, FL.KEY)
    again = R.oversample_keyed(df.repartition(3, F.rand(1)), FL.LABEL, FL.KEY)

    def counts(d):
        return {tuple(r) for r in d.groupBy(FL.KEY, FL.LABEL).count().collect()}

    assert counts(out) == counts(again)
    assert out.where(F.col(FL.LABEL) == 0).count() == df.where(F.col(FL.LABEL) == 0).count()
    bal = R.class_balance(df, FL.LABEL).first()
    positives = out.where(F.col(FL.LABEL) == 1).count()
    assert abs(positives - bal["negatives"]) <= bal["positives"]


def test_oversample_random_reaches_parity(spark, small):
    prep = FL.labelled(spark, small)
    df = prep.df.select(FL.KEY, FL.LABEL)
    out = R.oversample_random(df, FL.LABEL, seed=3)
    bal = R.class_balance(df, FL.LABEL).first()
    assert out.where(F.col(FL.LABEL) == 0).count() == bal["negatives"]
    assert out.where(F.col(FL.LABEL) == 1).count() > 0.8 * bal["negatives"]
    assert {tuple(r) for r in out.collect()} == {tuple(r) for r in R.oversample_random(df, FL.LABEL, seed=3).collect()}


def test_random_split_is_complete_and_disjoint(spark, small):
    df = FL.raw_flights(spark, small).select(FL.KEY).withColumn("rid", F.monotonically_increasing_id())
    out = R.split_random(df, seed=5).collect()
    assert len(out) == df.count()
    assert len({r["rid"] for r in out}) == len(out)


def test_no_record_on_both_sides(spark, small):
    prep = FL.labelled(spark, small)
    features = D.list_features(spark, small, prep, "with_actuals")
    data = D.prepare_datasets(prep, features)
    train_keys = {r[0] for r in data.train.select(FL.KEY).distinct().collect()}
    test_keys = {r[0] for r in data.test.select(FL.KEY).distinct().collect()}
    assert not train_keys & test_keys
    assert data.train.columns == [FL.KEY, *features, "label"]


def test_scores_ignore_scaling(spark, small):
    prep = FL.labelled(spark, small)
    cols = ["DepTime", "Distance", "TaxiOut"]
    df = prep.df.select(FL.LABEL, *cols)
    scaled = df.select(FL.LABEL, *[(F.col(c) * 7.5 + 3).alias(c) for c in cols])
    f1 = {r["feature"]: r["score"] for r in S.fisher_scores(df, FL.LABEL, cols).collect()}
    f2 = {r["feature"]: r["score"] for r in S.fisher_scores(scaled, FL.LABEL, cols).collect()}
    r1 = {r["feature"]: r["correlation"] for r in S.label_correlations(df, FL.LABEL, cols).collect()}
    r2 = {r["feature"]: r["correlation"] for r in S.label_correlations(scaled, FL.LABEL, cols).collect()}
    for c in cols:
        assert f2[c] == pytest.approx(f1[c], rel=1e-9)
        assert r2[c] == pytest.approx(r1[c], rel=1e-9)


def test_correlation_pairs_match_numpy(spark, small):
    import numpy as np

    prep = FL.labelled(spark, small)
    cols = ["DepTime", "Distance", "TaxiOut", "Year"]
    df = prep.df.select(*cols)
    pairs = {(r["feature_a"], r["feature_b"]): r["correlation"] for r in S.correlation_pairs(df, cols).collect()}
    data = np.array([[float(v) for v in r] for r in df.collect()])
    expect = np.corrcoef(data[:, :3].T)
    for i, a in enumerate(cols[:3]):
        for j, b in enumerate(cols[:3]):
            assert pairs[(a, b)] == pytest.approx(expect[i, j], abs=1e-9)
    assert pairs[("Year", "Year")] is None and pairs[("Year", "DepTime")] is None


@pytest.mark.parametrize("scorer", ["fisher_scores", "mad_scores", "label_correlations", "class_moments"])
def test_scorers_scan_once_without_python(spark, small, scorer):
    prep = FL.labelled(spark, small)
    df = getattr(S, scorer)(prep.df, FL.LABEL, prep.numeric)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("Relation [") == 1
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical
