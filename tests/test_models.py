"""Model sanity: leakage shows in AUC, naive Bayes matches its closed form, folds cover training rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from flightsift.operators import clean as C
from flightsift.operators import metrics as V
from flightsift.operators import models as M
from flightsift.operators import sampling as R
from flightsift.plans import datasets as D
from flightsift.plans import flights as FL

LABELLED_ORDERS = """
SELECT row_id,
       CAST(month(o_orderdate) AS INT)                          AS order_month,
       CAST(floor(o_totalprice / 10000) AS INT)                 AS price_band,
       CASE WHEN row_id % 23 <> 0 THEN c_acctbal END            AS balance,
       CASE WHEN o_orderpriority = '1-URGENT' THEN 1 ELSE 0 END AS urgent,
       CASE WHEN NOT hit THEN CAST(30 + row_id % 300 AS INT) END AS duration,
       CASE WHEN hit THEN 1 ELSE 0 END                          AS label
FROM (SELECT o_orderkey AS row_id, o.*, c.*,
             (o_totalprice > 400000 AND o_orderpriority = '1-URGENT')
               OR o_orderkey % 47 = 0 AS hit
      FROM orders o JOIN customer c ON o_custkey = c_custkey) j
"""
BASE = ["urgent", "order_month", "price_band", "balance"]


@pytest.fixture(scope="module")
def orders_split(spark, data_root):
    folder = f"{data_root}/sf0.01"
    spark.read.parquet(f"{folder}/orders.parquet").createOrReplaceTempView("orders")
    spark.read.parquet(f"{folder}/customer.parquet").createOrReplaceTempView("customer")
    df = C.fill_missing(spark.sql(LABELLED_ORDERS))
    df = C.clamp_finite(df, BASE + ["duration"])
    train, test = R.train_test_split(df, key="row_id", seed=42)
    train = R.class_weights(train, "label").coalesce(1).cache()
    return train, test.coalesce(1).cache()


def _auc(train, test, kind, features):
    weight = "weight" if kind == "logistic" else None
    model = M.fit_classifier(train, kind, features, "label", weight)
    scored = M.predict(model, test, kind, keep=["label"]).withColumn("g", F.lit(1))
    return V.roc_auc(scored, ["g"], "label", "score").first()["auc"]


def test_leaking_column_gives_perfect_separation(orders_split):
    train, test = orders_split
    tasks = []
    for kind in M.KINDS:
        tasks.append(lambda kind=kind: (kind, _auc(train, test, kind, BASE + ["duration"]),
                                        _auc(train, test, kind, BASE)))
    for kind, with_leak, without in M.run_parallel(tasks, 6):
        assert with_leak >= 0.95, kind
        assert without < with_leak, kind
        assert 0.5 <= without <= 0.95, kind


@pytest.mark.parametrize("kind", ["logistic", "forest"])
def test_packed_rows_give_the_same_model(orders_split, kind):
    train, test = orders_split
    packed = M.with_columns(M.with_vectors(train, BASE), BASE)
    scores = []
    for rows in (train, packed):
        model = M.fit_classifier(rows, kind, BASE, "label")
        scores += [[tuple(r) for r in M.predict(model, side, kind, keep=["row_id"]).orderBy("row_id").limit(50).collect()]
                   for side in (test, M.with_vectors(test, BASE))]
    assert all(found == scores[0] for found in scores)


def test_naive_bayes_matches_mllib(spark):
    rows = [(1.0, 0.0, 3.0, 1), (2.0, 1.0, 0.0, 0), (0.0, 4.0, 1.0, 1), (5.0, 2.0, 2.0, 0), (1.0, 1.0, 1.0, 0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, label int")
    features = ["a", "b", "c"]
    params = M.naive_bayes_parameters(df, features, "label").collect()
    model = M.fit_classifier(df.withColumn("label", F.col("label").cast("double")), "naive_bayes",
                             features, "label").stages[-1]
    pi = model.pi.toArray()
    theta = model.theta.toArray()
    for r in params:
        assert r["log_prior"] == pytest.approx(pi[r["label"]], abs=1e-12)
        assert r["log_weight"] == pytest.approx(theta[r["label"], r["position"]], abs=1e-12)
    raw, score = M.naive_bayes_score([p.asDict() for p in params], features)
    ours = [r["score"] for r in df.select(score.alias("score")).collect()]
    mllib = [float(r["probability"][1]) for r in model.transform(
        M.make_pipeline("naive_bayes", features, "label").getStages()[0].transform(df)).collect()]
    for a, b in zip(ours, mllib):
        assert a == pytest.approx(b, abs=1e-9)
    assert all(0.0 <= s <= 1.0 and not math.isnan(s) for s in ours)


def test_cross_validation_folds_cover_training_rows(orders_split):
    train, _ = orders_split
    folded = R.assign_folds(train, "row_id").cache()
    cv = M.cross_validate(folded, "tree", BASE + ["duration"], "label", "fold")
    folds = cv.folds.collect()
    assert sorted(r["fold"] for r in folds) == [0, 1, 2, 3, 4]
    assert sum(r["rows_held_out"] for r in folds) == folded.count()
    assert all(r["auc"] >= 0.95 for r in folds)


def test_grid_is_expanded():
    assert M.expand_grid({"a": [1, 2], "b": [3]}) == [{"a": 1, "b": 3}, {"a": 2, "b": 3}]
    assert M.expand_grid(None) == [{}]


def test_compare_classifiers(orders_split):
    train, test = orders_split
    metrics, scored = M.compare_classifiers(train, test, BASE + ["duration"], "label",
                                            kinds=("tree", "naive_bayes"), weight="weight")
    rows = {r["classifier"]: r for r in metrics.collect()}
    assert set(rows) == {"DecisionTreeClassifier", "NaiveBayes"}
    n = test.count()
    for r in rows.values():
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == n
    assert scored.where("classifier = 'NaiveBayes'").count() == n


def test_cross_validation_ranks_each_fold_on_its_own(orders_split):
    train, _ = orders_split
    folded = R.assign_folds(train, "row_id").cache()
    features = BASE  # with the leaking column any depth is perfect, so none is best
    found = M.cross_validate_all(folded, ("tree", "naive_bayes"), features, "label", "fold",
                                 grids={"tree": {"maxDepth": [1, 5]}})
    assert set(found) == {"tree", "naive_bayes"} and len(found["tree"].grid_scores) == 2
    assert found["tree"].best_params == {"maxDepth": 5}
    for kind, cv in found.items():
        for r in cv.folds.collect():
            model = M.fit_classifier(folded.where(F.col("fold") != r["fold"]), kind, features, "label", **cv.best_params)
            alone = M.predict(model, folded.where(F.col("fold") == r["fold"]), kind, keep=["label"])
            expected = V.roc_auc(alone.withColumn("g", F.lit(1)), ["g"], "label", "score").first()
            assert r["auc"] == pytest.approx(expected["auc"], abs=1e-12)


def test_fitted_encoder_applies_to_other_tables(spark):
    from flightsift.operators import encode as E

    train = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 3.0)], "s string, x double")
    test = spark.createDataFrame([("b", 5.0), ("zz", 6.0)], "s string, x double")
    encoder = E.fit_encoder(train, ["s"], ["x"])
    out = E.features_as_array(encoder.transform(test)).orderBy("x").collect()
    assert [list(r["features"]) for r in out] == [[1.0, 5.0], [2.0, 6.0]]


def test_naive_bayes_knows_a_class_that_training_lacks(spark):
    df = spark.createDataFrame([(0, 1.0, 3.0), (0, 2.0, 2.0)], "label int, a double, b double")
    found = {(r["label"], r["feature"]): r for r in M.naive_bayes_parameters(df, ["a", "b"], "label").collect()}
    assert len(found) == 4
    assert found[0, "a"]["log_prior"] == pytest.approx(math.log(3 / 4)) and found[1, "a"]["log_prior"] == pytest.approx(math.log(1 / 4))
    assert found[1, "b"]["log_weight"] == pytest.approx(math.log(1 / 2))
    score = M.naive_bayes_score([r.asDict() for r in found.values()], ["a", "b"])[1]
    assert all(0 <= r[0] < 0.5 for r in df.select(score).collect())


def test_naive_bayes_folds_equal_separate_fits(spark):
    data = spark.range(600).select(
        (F.col("id") % 3).cast("int").alias("fold"), (F.col("id") * 7919 % 13 > 8).cast("int").alias("label"),
        (F.col("id") * 7919 % 13 + F.col("id") % 5).cast("double").alias("a"), (F.col("id") * 31 % 17).cast("double").alias("b"))
    found = M.cross_validate(data, "naive_bayes", ["a", "b"], "label", "fold", folds=3, grid={"smoothing": [0.5, 2.0]})
    for params, mean in found.grid_scores:
        fits = [M.fit_classifier(data.where(F.col("fold") != f), "naive_bayes", ["a", "b"], "label", **params) for f in range(3)]
        scored = [M.predict(m, data.where(F.col("fold") == f), "naive_bayes", ["fold", "label"]) for f, m in enumerate(fits)]
        auc = V.roc_auc(scored[0].union(scored[1]).union(scored[2]), ["fold"], "label", F.round("score", 12)).collect()
        assert mean == pytest.approx(sum(r["auc"] for r in auc) / 3, abs=1e-3)
        own = M.naive_bayes_without_fold(M.fold_sums(data, ["a", "b"], "label", "fold"), ["a", "b"], 0, **params)
        theta = fits[0].stages[-1].theta.toArray()
        assert [p["log_weight"] for p in own] == pytest.approx([*theta[0], *theta[1]], abs=1e-12)


def test_counted_copies_stand_for_repeated_rows(spark):
    rows = [(i, float(i * 7 % 11), float(i * 5 % 13), int(i * 7 % 11 + i % 4 > 7), i % 3, 1 + i % 3) for i in range(90)]
    counted = spark.createDataFrame(rows, f"id int, a double, b double, label int, fold int, {R.COPIES} int").coalesce(1)
    plain = R.repeated(counted)
    assert plain.count() == sum(r[-1] for r in rows)
    assert R.class_counts(counted, "label").first() == R.class_counts(plain, "label").first()
    both = [R.class_weights(df, "label").cache() for df in (counted, plain)]
    models = [M.fit_all(train, ["a", "b"], "label", M.KINDS, "weight") for train in both]
    for kind in M.KINDS:
        found = [[r["score"] for r in M.predict(fitted[kind], counted, kind, keep=["id"]).orderBy("id").collect()]
                 for fitted in models]
        assert found[0] == pytest.approx(found[1], rel=0.01, abs=0.01), kind
    folds = [M.cross_validate_all(train, ("tree", "naive_bayes"), ["a", "b"], "label", "fold", folds=3) for train in both]
    for kind in folds[0]:
        one, other = ([tuple(r) for r in found[kind].folds.orderBy("fold").collect()] for found in folds)
        assert [r[:2] for r in one] == [r[:2] for r in other]
        assert [r[2] for r in one] == pytest.approx([r[2] for r in other])


def test_counted_training_tables_hold_the_same_copies(spark, small):
    prep = FL.labelled(spark, small)
    for mode in D.MODES:
        plain, test = D.prepare_frames(prep, ["Distance"], mode)
        counted, same_test = D.prepare_frames(prep, ["Distance"], mode, counted=True)
        assert counted.count() < plain.count()
        assert sorted(map(tuple, R.repeated(counted).collect())) == sorted(map(tuple, plain.collect()))
        assert test.count() == same_test.count()
