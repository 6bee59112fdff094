"""Reading the Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    Column pruning and filters reach the Parquet scan, because everything
    downstream is declarative; the scan splits by row groups, so large inputs
    read in parallel without any extra shuffle.
    """
    return spark.read.parquet(table_path(folder, name))


def flight_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_records")


def later_flight_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "later_flight_records")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_scores")


def feature_lists(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/feature_lists.parquet")


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/confusion_counts.parquet")
