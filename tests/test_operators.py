"""Small hand-checkable cases for the operators."""

from __future__ import annotations

import math
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from flightsift.operators import clean as C
from flightsift.operators import encode as E
from flightsift.operators import metrics as V
from flightsift.operators import sampling as R
from flightsift.operators import selection as S

# made up for the test: a hand-checkable miniature of the flight table
TINY = [
    (1, "AA", 900, -5, 100, 2020, 0),
    (2, "AA", 1000, 0, 200, 2020, 0),
    (3, "DL", 1100, 10, 300, 2020, 0),
    (4, "DL", 1200, 15, 400, 2020, 0),
    (5, "UA", 1300, -2, 500, 2020, 0),
    (6, "AA", 1400, 30, 600, 2020, 0),
    (7, "UA", None, None, 200, 2020, 1),
    (8, None, None, None, 400, 2020, 1),
]
TINY_SCHEMA = "row_id int, carrier string, dep int, delay int, dist int, yr int, y int"
NUMERIC = ["dep", "delay", "dist", "yr"]


@pytest.fixture(scope="module")
def tiny(spark):
    return C.fill_missing(spark.createDataFrame(TINY, TINY_SCHEMA))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_fill_missing_by_type(tiny):
    rows = {r["row_id"]: r for r in tiny.collect()}
    assert rows[8]["carrier"] == "unknown"
    assert rows[7]["dep"] == 0 and rows[8]["delay"] == 0


def test_fill_keeps_nan_and_booleans(spark):
    df = spark.createDataFrame([(None, float("nan"), None, None)],
                               "d double, e double, b bigint, flag boolean")
    row = C.fill_missing(df).first()
    assert row["d"] == 0.0 and math.isnan(row["e"]) and row["b"] == 0 and row["flag"] is None


def test_encode_label_maps_null_to_zero(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "c boolean")
    assert [r["c"] for r in C.encode_label(df, "c").collect()] == [1, 0, 0]


def test_encode_label_rejects_other_values(spark):
    df = spark.createDataFrame([(0,), (2,)], "c int")
    with pytest.raises(Exception):
        C.encode_label(df, "c").collect()


def test_clamp_edge_values(spark):
    df = spark.createDataFrame([(-2.0,), (float("nan"),), (float("inf"),), (float("-inf"),), (None,), (3.0,)],
                               "x double")
    out = [r["x"] for r in C.clamp_non_negative(df, ["x"]).collect()]
    assert out == [0.0, 0.0, float("inf"), 0.0, 0.0, 3.0]
    finite = [r["x"] for r in C.clamp_finite(df, ["x"]).collect()]
    assert finite == [0.0, 0.0, 0.0, 0.0, 0.0, 3.0]


def test_stray_columns_match_whole_names(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "_c0 int, _city int, x int, _c62x int")
    assert C.drop_stray_columns(df).columns == ["_city", "x", "_c62x"]


def test_column_roles(tiny):
    roles = C.column_roles(tiny, "y", exclude=["row_id"])
    assert roles.categorical == ["carrier"]
    assert roles.numeric == NUMERIC
    assert roles.keys == ["row_id"]


def test_fisher_scores_by_hand(tiny):
    scores = as_dict(S.fisher_scores(tiny, "y", NUMERIC), "feature", "score")
    assert set(scores) == {"dep", "delay", "dist"}
    assert scores["dep"] == pytest.approx(37.785714, rel=1e-6)
    assert scores["delay"] == pytest.approx(0.367816, rel=1e-5)
    assert scores["dist"] == pytest.approx(0.045455, rel=1e-4)


def test_fisher_single_row_class_is_empty(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 0), (3.0, 0)], "x double, y int")
    assert S.fisher_scores(df, "y", ["x"]).count() == 0


def test_mad_scores_by_hand(tiny):
    scores = as_dict(S.mad_scores(tiny, "y", NUMERIC), "feature", "score")
    assert scores == pytest.approx({"dep": 862.75, "delay": 8.0, "dist": 337.25, "yr": 2019.75})


def test_label_correlations_by_hand(tiny):
    r = as_dict(S.label_correlations(tiny, "y", NUMERIC), "feature", "correlation")
    assert r["dep"] == pytest.approx(-0.958611, rel=1e-5)
    assert r["delay"] == pytest.approx(-0.315244, rel=1e-5)
    assert r["dist"] == pytest.approx(-0.137361, rel=1e-5)
    assert r["yr"] is None


def test_chi_square_by_hand(tiny):
    scores = {r["feature"]: r for r in S.chi_square_scores(tiny, "y", ["carrier"], NUMERIC).collect()}
    expect = {"carrier_index": (5.3333, 3, 0.148954), "dep": (8.0, 6, 0.238103),
              "delay": (4.4444, 5, 0.487351), "dist": (2.6667, 5, 0.751212), "yr": (0.0, 0, 1.0)}
    for name, (stat, dof, p) in expect.items():
        assert scores[name]["statistic"] == pytest.approx(stat, abs=1e-4)
        assert scores[name]["dof"] == dof
        assert scores[name]["p_value"] == pytest.approx(p, abs=1e-6)


def test_chi_square_rank_rules(tiny):
    scores = S.chi_square_scores(tiny, "y", ["carrier"], NUMERIC)
    by_p = S.chi_square_select(scores, 1, "p_value").first()
    by_stat = S.chi_square_select(scores, 1, "statistic").first()
    assert by_p["feature"] == "carrier_index"
    assert by_stat["feature"] == "dep"


def test_chi_square_tie_goes_to_earlier_column(spark):
    df = spark.createDataFrame([(i % 2, i % 2, i % 2) for i in range(400)], "a int, b int, y int")
    scores = S.chi_square_scores(df, "y", [], ["b", "a"])
    top = S.chi_square_select(scores, 1, "p_value").collect()
    assert [r["feature"] for r in top] == ["b"]


def test_chi_square_matches_mllib(spark, tiny):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import ChiSquareTest

    vec = VectorAssembler(inputCols=NUMERIC, outputCol="v").transform(tiny.withColumn("y", F.col("y").cast("double")))
    ml = ChiSquareTest.test(vec, "v", "y").first()
    ours = {r["feature"]: r for r in S.chi_square_scores(tiny, "y", [], NUMERIC).collect()}
    for i, name in enumerate(NUMERIC):
        assert ours[name]["statistic"] == pytest.approx(ml["statistics"][i], abs=1e-9)
        assert ours[name]["dof"] == ml["degreesOfFreedom"][i]
        assert ours[name]["p_value"] == pytest.approx(ml["pValues"][i], abs=1e-9)


def test_category_order_and_skip(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), ("B",)], "s string")
    fitted = E.fit_categories(df, ["s"], invalid="skip")
    order = [r["value"] for r in fitted.dictionary.orderBy("category_index").collect()]
    assert order == ["c", "B", "a", "b"]
    assert fitted.transform(df).count() == 5


def test_tiny_carrier_index(tiny):
    fitted = E.fit_categories(tiny, ["carrier"])
    order = [r["value"] for r in fitted.dictionary.orderBy("category_index").collect()]
    assert order == ["AA", "DL", "UA", "unknown"]


def test_keep_gives_unseen_its_own_index_per_column(spark):
    train = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y")], "p string, q string")
    test = spark.createDataFrame([("z", "z"), ("a", "y")], "p string, q string")
    out = E.fit_categories(train, ["p", "q"]).transform(test).orderBy("p").collect()
    assert [(r["p_index"], r["q_index"]) for r in out] == [(0.0, 1.0), (3.0, 2.0)]


def test_shuffle_join_path_matches_broadcast_path(spark):
    rows = [(f"v{i % 37}", f"w{i % 11}") for i in range(500)]
    df = spark.createDataFrame(rows, "p string, q string")
    small = E.fit_categories(df, ["p", "q"])
    large = E.fit_categories(df, ["p", "q"], broadcast_max_values=5)
    a = sorted(tuple(r) for r in small.transform(df).collect())
    b = sorted(tuple(r) for r in large.transform(df).select(*small.transform(df).columns).collect())
    assert a == b


@pytest.mark.parametrize("mode", ["keep", "skip"])
def test_a_huge_column_leaves_small_ones_in_memory(spark, mode):
    rows = [(f"id{i % 70}" if i % 3 else "hot", "xyz"[i % 3], None if i % 5 else "w") for i in range(300)]
    df = spark.createDataFrame(rows, "huge string, small string, sparse string")
    other = df.union(spark.createDataFrame([("new", "x", "w"), (None, "y", "w"), ("id3", "new", "w")], df.schema))
    whole = E.fit_categories(df, df.columns)
    split = E.fit_categories(df, df.columns, broadcast_max_values=20)
    assert split.carried_values() == {"huge": 16, "small": 3, "sparse": 1}
    out = split.transform(other, mode)
    assert out.columns == whole.transform(other, mode).columns
    assert sorted(map(str, out.collect())) == sorted(map(str, whole.transform(other, mode).collect()))
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def test_a_value_missing_from_a_huge_column_is_an_error(spark):
    df = spark.createDataFrame([(f"id{i}",) for i in range(30)], "huge string")
    split = E.fit_categories(df, ["huge"], "error", broadcast_max_values=7)
    assert split.transform(df).count() == 30
    with pytest.raises(Exception, match="unseen or NULL value in huge: new"):
        split.transform(spark.createDataFrame([("new",)], df.schema)).collect()


def test_correlation_from_counts_equals_that_of_encoded_rows(spark):
    rows = [("abcdefg"[i * i % 7], None if i % 4 == 0 else "uv"[i % 2], "same", float(i % 11), int(i * i % 7 < 3))
            for i in range(500)]
    df = spark.createDataFrame(rows, "a string, b string, c string, x double, y int")
    texts = ["a", "b", "c"]
    by_row = S.label_correlations(E.index_categories(df, texts), "y", ["x"] + [E.index_name(c) for c in texts])
    by_count = S.label_correlations(df, "y", ["x"], texts)
    expected = {r["feature"]: r for r in by_row.collect()}
    for r in by_count.collect():
        assert r["rank"] == expected[r["feature"]]["rank"]
        assert r["correlation"] == pytest.approx(expected[r["feature"]]["correlation"], abs=1e-12)
    assert expected["c_index"]["correlation"] is None


def test_random_oversampling_does_not_depend_on_the_layout(spark):
    rows = [(i, 0) for i in range(6000)] + [(i // 2, 1) for i in range(40)] + [(-1, 1)] * 2400
    df = spark.createDataFrame(rows, "k int, y int")
    sample = R.oversample_random(df, "y", seed=5).groupBy("k", "y").count()
    other = R.oversample_random(df.repartition(7).orderBy(F.desc("k")), "y", seed=5).groupBy("k", "y").count()
    found = {(r["k"], r["y"]): r["count"] for r in sample.collect()}
    assert found == {(r["k"], r["y"]): r["count"] for r in other.collect()}
    ratio = 6000 / 2440
    assert abs(found[-1, 1] - 2400 * ratio) < 5 * (2400 * ratio) ** 0.5  # equal rows are drawn independently


def test_rare_positives_are_drawn_to_parity(spark):
    df = spark.range(40_000).selectExpr("id", "int(id < 20) y")
    positives = R.oversample_random(df, "y").where("y = 1").count()
    assert abs(positives - 39_980) < 5 * 39_980 ** 0.5


def test_class_balance_and_weights(tiny):
    bal = R.class_balance(tiny, "y").first()
    assert (bal["negatives"], bal["positives"], bal["ratio"]) == (6, 2, 3.0)
    weights = {r["y"]: r["weight"] for r in R.class_weights(tiny, "y").collect()}
    assert weights == {0: 0.25, 1: 0.75}


def test_oversample_without_positives_is_unchanged(spark):
    df = spark.createDataFrame([(i, 0) for i in range(10)], "k int, y int")
    assert R.oversample_keyed(df, "y", "k").count() == 10
    assert R.oversample_random(df, "y").count() == 10


def test_assemble_rejects_nan(spark):
    df = spark.createDataFrame([(1.0, float("nan"))], "a double, b double")
    with pytest.raises(Exception):
        E.assemble_features(df, ["a", "b"]).collect()


def test_tied_scores(spark):
    rows = [(1, .9, 1), (1, .6, 1), (0, .6, 1), (1, .4, 0), (0, .3, 0), (0, .1, 0), (0, .1, 0)]
    pred = spark.createDataFrame(rows, "label int, score double, prediction int").withColumn("g", F.lit(1))
    auc = V.roc_auc(pred, ["g"], "label", "score").first()["auc"]
    assert auc == pytest.approx(0.875)
    report = V.binary_report(pred, ["g"], "label", "score", "prediction").first()
    assert (report["tp"], report["fp"], report["fn"], report["tn"]) == (2, 1, 1, 3)
    assert report["accuracy"] == pytest.approx(5 / 7)
    assert report["precision"] == pytest.approx(2 / 3)
    assert report["recall"] == pytest.approx(2 / 3)
    assert report["f1"] == pytest.approx(2 / 3)


def test_published_confusion_matrix(spark):
    counts = spark.createDataFrame([(1416647, 303, 16, 1415887)], "tp bigint, fp bigint, fn bigint, tn bigint")
    row = V.with_rates(counts).first()
    assert row["accuracy"] == pytest.approx(0.999887392674, abs=1e-12)
    assert row["precision"] == pytest.approx(0.999786160415, abs=1e-12)
    assert row["recall"] == pytest.approx(0.999988705853, abs=1e-12)
    assert row["f1"] == pytest.approx(0.999887422877, abs=1e-12)


def test_no_predicted_positives_and_one_class(spark):
    none = spark.createDataFrame([(0, 0), (1, 0)], "label int, prediction int").withColumn("g", F.lit(1))
    row = V.with_rates(V.confusion_counts(none, ["g"], "label", "prediction")).first()
    assert (row["precision"], row["recall"], row["f1"]) == (0.0, 0.0, 0.0)
    one = spark.createDataFrame([(0, 0, 0.1), (0, 1, 0.9)], "label int, prediction int, score double") \
        .withColumn("g", F.lit(1))
    report = V.binary_report(one, ["g"], "label", "score", "prediction").first()
    assert (report["tp"], report["fp"], report["fn"], report["tn"]) == (0, 1, 0, 1)
    assert report["auc"] is None


def test_nonredundant_greedy():
    ranked = [("a", 0.9), ("b", 0.8), ("c", 0.7)]
    pairs = {("b", "a"): 0.95, ("c", "a"): 0.1, ("c", "b"): 0.99}
    assert [f for f, _ in S.nonredundant_picks(ranked, pairs, k=30, threshold=0.9)] == ["a", "c"]
    assert [f for f, _ in S.nonredundant_picks(ranked, pairs, k=30, threshold=1.0)] == ["a", "b", "c"]


def test_distributed_dictionary_rank_matches_window(spark, monkeypatch):
    rows = [(f"v{i % 53}",) for i in range(2000)] + [(f"u{i}",) for i in range(40)]
    df = spark.createDataFrame(rows, "s string")
    window = {r["value"]: r["category_index"] for r in E.fit_categories(df, ["s"]).dictionary.collect()}
    monkeypatch.setattr(E, "WINDOW_MAX_VALUES", 10)
    spread = {r["value"]: r["category_index"] for r in E.fit_categories(df, ["s"]).dictionary.collect()}
    assert window == spread
    assert sorted(window.values()) == [float(i) for i in range(93)]


@pytest.mark.parametrize("value", [float("nan"), float("inf")])
def test_variance_of_a_class_without_finite_values_is_nan(spark, value):
    df = spark.createDataFrame([(0, value), (0, value), (1, 2.0), (1, 2.0)], "y int, x double")
    found = {r["label"]: r["variance"] for r in S.class_moments(df, "y", ["x"]).collect()}
    assert math.isnan(found[0]) and found[1] == 0.0


def test_correlation_does_not_depend_on_scale(spark):
    df = spark.createDataFrame([(float(i), i % 7 * 1e-13, 5.0) for i in range(50)], "a double, b double, c double")
    found = {(r[0], r[1]): r[2] for r in S.correlation_pairs(df, ["a", "b", "c"]).collect()}
    large = {(r[0], r[1]): r[2] for r in S.correlation_pairs(df.withColumn("b", F.col("b") * 1e13), ["a", "b", "c"]).collect()}
    assert found["a", "b"] == pytest.approx(large["a", "b"]) and found["a", "b"] is not None
    assert found["c", "c"] is None
