"""A ranking that follows deliveries equals one ranking of all flights at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightsift.plans import live_ranking, scoring
from flightsift.sources import tables


def ranked(found):
    return sorted(tuple(r) for r in found.collect())


COLUMNS = ["record_id", "Cancelled", "Year", "Month", "Distance", "DepDelay", "CRSDepTime", "Airline", "Operating_Airline", "Origin"]


def test_deliveries_add_up_to_one_ranking(spark, small, tmp_path):
    history, later = (t(spark, small).select(COLUMNS) for t in (tables.flight_records, tables.later_flight_records))
    both, inbox, target = (str(tmp_path / name) for name in ("both", "inbox", "target"))
    history.unionByName(later).dropDuplicates(["record_id"]).write.parquet(f"{both}/flight_records.parquet")
    expected = ranked(scoring.feature_ranking_comparison(spark, both))

    deliver = lambda flights: flights.coalesce(1).write.mode("append").parquet(inbox)
    early = F.col("record_id") % 3 == 0
    deliver(later.where(~early))
    first = ranked(live_ranking.follow_deliveries(history, inbox, target))
    deliver(later.where(~early))  # sent again
    deliver(later.where(early))
    deliver(history.limit(50))
    last = ranked(live_ranking.follow_deliveries(history, inbox, target, max_files=1))
    assert last == expected and len(first) == len(last)
    again = live_ranking.follow_deliveries(history, inbox, target)  # nothing new
    assert ranked(again) == expected
    steps = spark.read.parquet(f"{target}/{live_ranking.ANY_DELIVERY}/ranking").where("feature = 'Year'").orderBy("delivery")
    assert [r.fisher_rank is None for r in steps.collect()] == [True, False, False, False, False]


def test_a_delivery_is_counted_once_if_the_stream_forgot_it(spark, small, tmp_path):
    history = tables.flight_records(spark, small).select(COLUMNS)
    live_ranking.count_delivery(history, str(tmp_path), 0)
    for _ in range(2):
        live_ranking.count_delivery(tables.later_flight_records(spark, small).select(COLUMNS), str(tmp_path), 1)
    counts = spark.read.parquet(f"{tmp_path}/000000001/counts").where("feature = 'Year'")
    ids = spark.read.parquet(f"{tmp_path}/{live_ranking.ANY_DELIVERY}/ids")
    assert counts.agg(F.sum(F.col("n0") + F.col("n1"))).first()[0] == ids.count() == ids.distinct().count()


def test_only_copies_of_flights_move(spark):
    made_up = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d"), (None, "d")]
    flights = spark.createDataFrame(made_up, "record_id long, Airline string")
    for most in (0, 10):  # all rows move, or only those with a repeated id
        found = live_ranking.one_of_each(flights, most)
        assert found.columns == flights.columns
        assert sorted(r.Airline for r in found.collect()) == ["a", "b", "c", "d"]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Union") or "Union" in plan.splitlines()[1]
