"""Cleaning jobs over the raw flight table.

Each function takes a session and the folder holding the Parquet tables and
returns a DataFrame; the job variants also write their result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import clean as C
from ..session import fresh_output_dir
from . import flights as FL

NULLABLE_OUTPUT = [
    "record_id", "Cancelled", "DepTime", "DepDelayMinutes", "DepDelay", "ArrTime",
    "ArrDelayMinutes", "AirTime", "CRSElapsedTime", "ActualElapsedTime", "Tail_Number",
    "DepDel15", "DepartureDelayGroups", "TaxiOut", "WheelsOff", "WheelsOn", "TaxiIn",
    "ArrDelay", "ArrDel15", "ArrivalDelayGroups", "DivAirportLandings",
]
"""The key and the flight columns the feed delivers with NULLs."""

CLAMP_OUTPUT = [
    "record_id", "CRSDepTime", "DepDelay", "ArrDelay", "DepartureDelayGroups",
    "ArrivalDelayGroups", "AirTime", "TaxiOut", "TaxiIn", "Distance", "Cancelled",
]
"""Signed, NaN-holding and infinite columns that show what clamping does."""


def write_cleaned(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the cleaned table as Parquet; fails when ``path`` exists."""
    df.write.mode(mode).parquet(path)


def clean_flights_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Drop stray columns, fill NULLs by type, write the cleaned table and read it back."""
    cleaned = FL.cleaned_flights(spark, folder)
    path = target or fresh_output_dir(spark, "cleaned_flights")
    write_cleaned(cleaned, path)
    return spark.read.parquet(path).select(*NULLABLE_OUTPUT)


def drop_stray_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table without blank-header columns, listed column by column (positions from 1)."""
    result = C.drop_stray_columns(FL.raw_flights(spark, folder))
    return spark.createDataFrame(C.schema_table_rows(result, first_position=1),
                                 "position int, column_name string, data_type string")


def fill_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs replaced by type over every raw column, stray ones included."""
    filled = C.fill_missing(FL.raw_flights(spark, folder))
    return filled.select(*NULLABLE_OUTPUT, "_c62")


def encode_label(spark: SparkSession, folder: str) -> DataFrame:
    """record_id and the 0/1 label of every raw row."""
    df = FL.raw_flights(spark, folder)
    return C.encode_label(df, FL.LABEL, output=FL.LABEL_OUTPUT).select(FL.KEY, FL.LABEL_OUTPUT)


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """The role of every raw column: label, key, stray, categorical, numeric or ignored."""
    df = FL.raw_flights(spark, folder)
    roles = FL.roles_of(df)
    rows = [(i, f.name, f.dataType.simpleString(), roles.roles[f.name])
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, role string")


def _clamped(spark: SparkSession, folder: str, finite: bool) -> DataFrame:
    df = FL.cleaned_flights(spark, folder)
    numeric = FL.roles_of(df).numeric
    return C.clamp_non_negative(df, numeric, finite=finite).select(*CLAMP_OUTPUT)


def clamp_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Negative, NULL, NaN and -Infinity numeric features set to 0; +Infinity kept."""
    return _clamped(spark, folder, finite=False)


def clamp_finite(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric features clamped to finite values of at least 0."""
    return _clamped(spark, folder, finite=True)
