"""Reports, stages on CSV files and joint evaluation, on small rows that the tests make up."""

from __future__ import annotations

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from flightsift.operators import metrics as V
from flightsift.operators import profile as P
from flightsift.plans import experiments, reports
from flightsift.sources import files

NAMES = ["first.feature", "label", "Cancelled"]


def test_difference_test_equals_brute_force(spark, tmp_path):
    scores = [("r", c, i, i % 2, 0.0, 0.5, float((i * k) % 3 == 0)) for k, c in enumerate("abc", 1) for i in range(60) if i % (k + 3)]
    rows = spark.createDataFrame(scores + scores[:40], "run_id string, classifier string, record_id bigint, label int, "
                                 "raw_score double, probability double, prediction double")
    rows.write.parquet(f"{tmp_path}/model_scores.parquet")
    found = {(r.classifier_a, r.classifier_b): r for r in reports.classifier_difference_test(spark, str(tmp_path)).collect()}
    right = {c: {s[2]: s[6] == s[3] for s in scores if s[1] == c} for c in "abc"}
    assert set(found) == set(combinations("abc", 2))
    for (a, b), r in found.items():
        both = right[a].keys() & right[b].keys()
        x, y = (sum(one[i] > other[i] for i in both) for one, other in ((right[a], right[b]), (right[b], right[a])))
        assert (r.records, r.only_a_right, r.only_b_right) == (len(both), x, y)
        assert r.p_value == pytest.approx(math.erfc(math.sqrt((x - y)**2 / max(1, x + y) / 2)), abs=1e-12)


@pytest.mark.parametrize("distinct", [1500, 1999, 4321])
def test_binned_area_cuts_whole_runs(spark, distinct):
    rows = spark.range(3 * distinct).select(F.lit(1).alias("g"), (F.col("id") % distinct).cast("double").alias("s"),
                                            (F.xxhash64("id") % distinct < F.col("id") % distinct).cast("int").alias("y"))
    exact = V.roc_auc(rows, ["g"], "y", "s").first().auc
    binned = V.roc_auc_binned(rows, ["g"], "y", "s").first().auc
    assert binned == pytest.approx(exact, abs=1e-12 if distinct < 2000 else 0.005)


def test_drift_of_an_empty_table_is_unknown(spark):
    some = spark.createDataFrame([("a", 1.0)], "s string, x double")
    for before, after in ((some, some.limit(0)), (some.limit(0), some)):
        assert {(r.distance, r.new_share) for r in P.feature_drift(before, after, ["s"], ["x"]).collect()} == {(None, None)}


def test_a_failed_pair_leaves_the_target_free(spark, tmp_path):
    good = spark.range(3)
    bad = good.select(F.raise_error(F.lit("broken")).cast("int").alias("x"))
    write = lambda df, path: df.write.parquet(path)
    with pytest.raises(Exception, match="broken"):
        files.write_together({"train": good, "test": bad}, f"{tmp_path}/pair", write)
    files.write_together({"train": good, "test": good}, f"{tmp_path}/pair", write)
    assert spark.read.parquet(f"{tmp_path}/pair/test").count() == 3


def test_selectors_share_one_split(spark, small, tmp_path):
    found = experiments.compare_selectors_job(spark, small, str(tmp_path)).collect()
    assert len({(r.selector, r.classifier) for r in found}) == len(found) == 24
    assert len({(r.tp + r.fn, r.fp + r.tn) for r in found}) == 1
