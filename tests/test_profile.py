"""Feature health, drift and decision thresholds agree with plain Python over small tables."""

from __future__ import annotations

import math

import pytest

from flightsift.operators import metrics as V
from flightsift.operators import profile as P

SCHEMA = "name string, zero int, five int, amount double"


def test_health_counts_faults_and_finds_constants(spark):
    nan, inf = float("nan"), float("inf")
    df = spark.createDataFrame([("unknown", 0, 5, nan), (None, None, None, nan), ("unknown", 0, 5, nan)], SCHEMA)
    found = {r["feature"]: tuple(r)[1:] for r in P.feature_health(df, ["name"], ["zero", "five", "amount"]).collect()}
    assert found == {"name_index": (1, 0, 0, True), "zero": (1, 0, 0, True), "five": (1, 0, 0, False),
                     "amount": (0, 3, 0, True)}
    signed = spark.createDataFrame([("", 0, 0, 0.0), ("", 0, 0, -0.0)], SCHEMA)
    assert all(r["constant"] for r in P.feature_health(signed, ["name"], ["amount"]).collect())
    odd = spark.createDataFrame([("a", 0, 0, inf), ("A", 0, 0, -inf), ("a", 0, 0, None)], SCHEMA)
    found = {r["feature"]: tuple(r)[1:] for r in P.feature_health(odd, ["name"], ["amount"]).collect()}
    assert found == {"name_index": (0, 0, 0, False), "amount": (1, 0, 2, False)}
    empty = P.feature_health(odd.limit(0), ["name"], ["amount"]).collect()
    assert [tuple(r)[1:] for r in empty] == [(0, 0, 0, True)] * 2


def _drift(before, after):
    return {r["feature"]: (r["distance"], r["new_share"])
            for r in P.feature_drift(before, after, ["name"], ["amount"]).collect()}


def test_drift_matches_hand_counts(spark):
    nan = float("nan")
    before = spark.createDataFrame([("a", 0, 0, 1.0), ("a", 0, 0, 2.0), ("b", 0, 0, 3.0), ("b", 0, 0, nan)], SCHEMA)
    after = spark.createDataFrame([("a", 0, 0, 3.0), ("c", 0, 0, 4.0)], SCHEMA)
    assert _drift(before, after) == {"name_index": (0.5, 0.5), "amount": (0.5, 0.5)}
    assert {k: v[0] for k, v in _drift(after, before).items()} == {"name_index": 0.5, "amount": 0.5}
    assert _drift(before, before) == {"name_index": (0.0, 0.0), "amount": (0.0, 0.0)}
    assert _drift(before, after.limit(0)) == {"name_index": (None, None), "amount": (None, None)}


def _best(rows):
    positives = sum(y for y, _ in rows)
    precision_sum, seen, best = 0.0, 0.0, None
    for t in sorted({s for _, s in rows}, reverse=True):
        tp = sum(1 for y, s in rows if s >= t and y)
        fp = sum(1 for y, s in rows if s >= t and not y)
        precision, recall = tp / (tp + fp), tp / positives
        precision_sum += precision * (recall - seen)
        seen = recall
        f1 = 2 * tp / (tp + fp + positives)
        if best is None or f1 > best[-1]:
            best = (t, precision, recall, f1)
    return (precision_sum, *best)


def test_thresholds_match_a_scan_over_all_scores(spark):
    groups = {"mixed": [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.4), (1, 0.4), (0, 0.1)], "all": [(1, 0.2), (1, 0.2)],
              "tied": [(1, 3.0), (0, 2.0), (0, 1.5), (1, 1.0)]}
    rows = [(g, y, s) for g, pairs in groups.items() for y, s in pairs] + [("none", 0, 0.5), ("mixed", 1, None)]
    pred = spark.createDataFrame(rows, "g string, label int, score double")
    for table in (pred, pred.union(pred)):
        found = {r["g"]: tuple(r)[1:] for r in V.decision_thresholds(table, ["g"], "label", "score").collect()}
        assert set(found) == set(groups)
        for g, pairs in groups.items():
            assert found[g] == pytest.approx(_best(pairs), abs=1e-12), g
            assert not math.isnan(found[g][0])
