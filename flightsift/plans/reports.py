"""Reports on scored flights: calibration, errors by segment, and whether two classifiers differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stats import chi_square_p_value
from ..operators import metrics as V
from ..sources import tables
from .evaluation import GROUP, default_score

CALIBRATION_BINS = 10
SEGMENTS = ("Operating_Airline", "Origin", "Month")


def calibration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted probabilities against cancelled shares in ten equal bins, per run and classifier.

    Rows without a probability between 0 and 1 are left out, so a classifier
    that only gives margins does not appear.
    """
    p = F.col("probability")
    scored = tables.model_scores(spark, folder).where((p >= 0) & (p <= 1))
    bin_of = F.least(F.floor(p * CALIBRATION_BINS), F.lit(CALIBRATION_BINS - 1)).cast("int")
    return scored.groupBy(*GROUP, bin_of.alias("bin")).agg(
        F.count("*").alias("flights"), F.avg(p).alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("cancelled_share"),
        F.avg((p - F.col("label")) * (p - F.col("label"))).alias("squared_error"))


def classifier_difference_test(spark: SparkSession, folder: str) -> DataFrame:
    """McNemar's test of every two classifiers of a run, on the flights that both scored.

    Copies of a scored flight count once. A flight's classifiers are gathered in
    one row (a handful), so no pair of flights is ever formed.
    """
    right = F.struct("classifier", (F.col("prediction") == F.col("label")).alias("right"))
    flights = tables.model_scores(spark, folder).groupBy("run_id", "record_id").agg(F.collect_set(right).alias("all"))
    pairs = (flights.select("run_id", "all", F.explode("all").alias("a"))
             .select("run_id", "a", F.explode(F.filter("all", lambda b: b["classifier"] > F.col("a.classifier"))).alias("b")))
    counts = pairs.groupBy("run_id", F.col("a.classifier").alias("classifier_a"), F.col("b.classifier").alias("classifier_b")).agg(
        F.count("*").alias("records"), F.count_if(F.expr("a.right and not b.right")).alias("only_a_right"),
        F.count_if(F.expr("b.right and not a.right")).alias("only_b_right"))
    gap, either = F.col("only_a_right") - F.col("only_b_right"), F.col("only_a_right") + F.col("only_b_right")
    tested = counts.withColumn("statistic", F.coalesce(F.try_divide((gap * gap).cast("double"), either), F.lit(0.0)))
    return tested.withColumn("p_value", chi_square_p_value(F.col("statistic"), F.lit(1.0)))


def segment_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missed cancellations, false alarms and ROC area by airline, origin airport and month.

    Copies of scores and flights count once; scores without a flight are left out.
    """
    scored = (tables.model_scores(spark, folder).select(*GROUP, "record_id", "label", "prediction", default_score().alias("score"))
              .dropDuplicates([*GROUP, "record_id"]))
    flights = tables.flight_records(spark, folder).select("record_id", *SEGMENTS).dropDuplicates(["record_id"])
    segments = F.explode(F.array(*[F.struct(F.lit(s).alias("dimension"), F.col(s).cast("string").alias("value")) for s in SEGMENTS]))
    rows = (scored.join(flights, "record_id").withColumn("segment", segments)
            .select(*GROUP, "segment.dimension", "segment.value", "label", "prediction", "score"))
    group = [*GROUP, "dimension", "value"]
    counts = V.confusion_counts(rows, group, "label", "prediction")
    auc = V.roc_auc(rows, group, "label", "score").select(*group, "auc")
    return counts.join(auc, group, "left").select(
        *group, F.expr("tp + fp + fn + tn").alias("flights"), F.expr("tp + fn").alias("cancelled"),
        F.col("fn").alias("missed"), F.col("fp").alias("false_alarms"), V.recall_expr().alias("recall"), "auc")
