"""Jobs on later flights and on a caller's CSV export keep their laws."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from flightsift.plans import datasets, experiments, flights as FL, new_flights, scoring
from flightsift.sources import files, tables


def test_arrivals_are_scored_once_also_after_a_restart(spark, small):
    root = tempfile.mkdtemp(prefix="arrivals-")
    flights = tables.later_flight_records(spark, small)
    new_flights.save_scorer(spark, small, f"{root}/scorer")

    def arrive(rows, target):
        rows.write.mode("append").parquet(f"{root}/{target}-in")
        found = new_flights.score_arrivals(spark, f"{root}/{target}-in", f"{root}/scorer", f"{root}/{target}")
        return sorted(tuple(r) for r in found.select("record_id", "score", "prediction").collect())

    early = F.col("record_id") % 2 == 0
    arrive(flights.where(early), "parts")
    arrive(flights, "parts")
    in_parts = arrive(flights.where(~early), "parts")
    whole = arrive(flights.withColumn("Cancelled", ~F.col("Cancelled")), "whole")
    assert in_parts == whole
    assert [r[0] for r in whole] == sorted(r[0] for r in flights.select("record_id").distinct().collect())


def test_later_periods_count_every_flight(spark, small):
    found = experiments.later_period_evaluation_job(spark, small).collect()
    assert len({(r["mode"], r["classifier"], r["period"]) for r in found}) == len(found)
    later = FL.cleaned_later_flights(spark, small)
    expected = {tuple(r) for r in later.groupBy(F.date_format("FlightDate", "yyyy-MM")).agg(
        F.count("*"), F.count_if("Cancelled")).collect()}
    for mode in datasets.MODES:
        for classifier in {r["classifier"] for r in found}:
            months = {(r["period"], r["flights"], r["cancelled"]) for r in found
                      if (r["mode"], r["classifier"]) == (mode, classifier) and r["period"] != "test"}
            assert months == expected


def test_experiment_from_csv(spark, small):
    root = tempfile.mkdtemp(prefix="csv-experiment-")
    files.write_csv(tables.flight_records(spark, small), f"{root}/export")
    found = experiments.experiment_from_csv(spark, f"{root}/export", f"{root}/out").collect()
    copies = datasets.prepare_datasets_before_split_query(spark, small).where("side = 'test'")
    sizes = {r["label"]: r["n"] for r in copies.groupBy("label").agg(F.sum("copies").alias("n")).collect()}
    assert len(found) == 6
    assert {(r["fn"] + r["tp"], r["fp"] + r["tn"]) for r in found} == {(sizes[1], sizes[0])}
    assert os.path.isdir(f"{root}/out/evaluation/confusion")
    with pytest.raises(AnalysisException, match="exists"):
        experiments.experiment_from_csv(spark, f"{root}/export", f"{root}/out")


def test_reduced_table_holds_the_selected_features(spark, small):
    reduced = scoring.chi_square_reduced_table(spark, small)
    chosen = [r["feature"] for r in scoring.chi_square_select(spark, small).orderBy("position").collect()]
    assert reduced.count() == FL.raw_flights(spark, small).count()
    assert reduced.where((F.size("selected_features") != len(chosen))
                         | F.exists("selected_features", lambda x: x.isNull())).count() == 0
    column = chosen.index("Distance") if "Distance" in chosen else len(chosen) - 1
    source = FL.labelled(spark, small).df.select("record_id", F.col(chosen[column]).cast("double").alias("v"))
    mine = reduced.select("record_id", F.col("selected_features")[column].alias("v"))
    assert mine.exceptAll(source).count() == 0
