"""Evaluation jobs over scored test flights (``model_scores``) and saved confusion counts.

``model_scores`` holds one row per (run, classifier, scored test row);
repeated rows are real copies (oversampled test rows) and are counted.
The default score is the class-1 probability, or the raw output where a
classifier has no probability (LinearSVC's margin).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as V
from ..session import fresh_output_dir
from ..sources import tables

GROUP = ["run_id", "classifier"]


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return tables.model_scores(spark, folder)


def default_score():
    return F.coalesce(F.col("probability"), F.col("raw_score"))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC area per run and classifier on the probability (margin for LinearSVC)."""
    return V.roc_auc(_scores(spark, folder), GROUP, "label", default_score())


def roc_auc_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC area per run and classifier on the raw output."""
    return V.roc_auc(_scores(spark, folder), GROUP, "label", F.col("raw_score"))


def decision_threshold_report(spark: SparkSession, folder: str) -> DataFrame:
    """Average precision per run and classifier, and the threshold with the best F1."""
    return V.decision_thresholds(_scores(spark, folder), GROUP, "label", default_score())


def roc_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area from at most 1,000 score bins on the raw output."""
    return V.roc_auc_binned(_scores(spark, folder), GROUP, "label", F.col("raw_score"), V.NUM_BINS)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """True and false positive rates at every distinct score threshold."""
    return V.roc_curve(_scores(spark, folder), GROUP, "label", default_score())


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """tp, fp, fn, tn per run and classifier."""
    return V.confusion_counts(_scores(spark, folder), GROUP, "label", "prediction")


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of test flights predicted correctly."""
    counts = V.confusion_counts(_scores(spark, folder), GROUP, "label", "prediction")
    return counts.select(*GROUP, V.accuracy_expr().alias("accuracy"))


def precision_recall_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 of the cancelled class."""
    counts = V.confusion_counts(_scores(spark, folder), GROUP, "label", "prediction")
    return counts.select(*GROUP, V.precision_expr().alias("precision"),
                         V.recall_expr().alias("recall"), V.f1_expr().alias("f1"))


def metrics_from_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall and F1 recomputed from saved confusion counts."""
    saved = tables.confusion_counts(spark, folder)
    counts = saved.select(*GROUP, *[F.col(c.upper()).cast("bigint").alias(c)
                                    for c in ("tp", "fp", "fn", "tn")]).dropDuplicates()
    return V.with_rates(counts).select(*GROUP, "tp", "fp", "fn", "tn", "accuracy", "precision",
                                       "recall", "f1")


def classifier_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One metric row per run and classifier; writes a confusion table per classifier."""
    report = V.binary_report(_scores(spark, folder), GROUP, "label", default_score(), "prediction").cache()
    root = target or fresh_output_dir(spark, "classifier_report")
    (report.select(*GROUP, "tp", "fp", "fn", "tn").repartition("classifier")
     .write.mode("overwrite").partitionBy("classifier").parquet(f"{root}/confusion"))
    report.write.mode("overwrite").parquet(f"{root}/metrics")
    result = spark.read.parquet(f"{root}/metrics")
    report.unpersist()
    return result


def score_choice_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How much each ROC area changes when raw outputs replace probabilities."""
    scores = _scores(spark, folder)
    prob = V.roc_auc(scores, GROUP, "label", default_score()).select(
        *GROUP, F.col("auc").alias("auc_probability"))
    raw = V.roc_auc(scores, GROUP, "label", F.col("raw_score")).select(*GROUP, F.col("auc").alias("auc_raw"))
    joined = prob.join(raw, GROUP, "full")
    return joined.select(*GROUP, "auc_probability", "auc_raw",
                         (F.col("auc_raw") - F.col("auc_probability")).alias("gap"))
