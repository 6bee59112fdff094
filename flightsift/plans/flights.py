"""The flight table's conventions, shared by every job.

The raw table is ``flight_records``: one row per scheduled flight, keyed by
``record_id`` (re-sent rows repeat it), labelled by the boolean ``Cancelled``.
The cleaned table drops stray blank-header columns and fills NULLs by type;
``label`` is the 0/1 form of ``Cancelled`` (NULL counts as 0).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators import clean as C
from ..sources import tables

LABEL = "Cancelled"
KEY = "record_id"
LABEL_OUTPUT = "label"
SEED = 42


@dataclass
class Prepared:
    """A cleaned flight table with its 0/1 label and column roles."""

    df: DataFrame
    categorical: list[str]
    numeric: list[str]
    label: str = LABEL


def raw_flights(spark: SparkSession, folder: str) -> DataFrame:
    return tables.flight_records(spark, folder)


def cleaned_flights(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean(raw_flights(spark, folder))


def cleaned_later_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights of the months after the training year, cleaned alike."""
    return C.clean(tables.later_flight_records(spark, folder))


def roles_of(df: DataFrame) -> C.ColumnRoles:
    return C.column_roles(df, LABEL, exclude=[KEY])


def labelled(spark: SparkSession, folder: str) -> Prepared:
    """Cleaned flights with ``Cancelled`` replaced by its int 0/1 form."""
    df = cleaned_flights(spark, folder)
    roles = roles_of(df)
    return Prepared(C.encode_label(df, LABEL), roles.categorical, roles.numeric)


def labelled_frame(df: DataFrame) -> Prepared:
    """The same preparation for a cleaned flight table already in hand."""
    roles = roles_of(df)
    return Prepared(C.encode_label(df, LABEL), roles.categorical, roles.numeric)
