"""Feature lists and table hand-off: validation, projection, text export and CSV round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import selection as S
from ..session import fresh_output_dir
from ..sources import files, tables
from . import flights as FL
from . import scoring

ROUND_TRIP_OUTPUT = ["record_id", "FlightDate", "Cancelled", "CRSDepTime", "Distance", "AirTime",
                     "ArrDelay", "Tail_Number", "OriginCityName", "DestCityName"]


def resolvable_names(spark: SparkSession, cleaned: DataFrame) -> DataFrame:
    """(feature, kind) for every name a feature list may use against ``cleaned``."""
    roles = FL.roles_of(cleaned)
    names = S.resolvable_features(cleaned, FL.LABEL, FL.KEY, roles.categorical, roles.numeric)
    return spark.createDataFrame(sorted(names.items()), "feature string, kind string")


def list_problems(lists: DataFrame, names: DataFrame) -> DataFrame:
    """(list_name, position, feature, problem) for unknown and repeated entries."""
    joined = lists.join(F.broadcast(names), "feature", "left")
    first = Window.partitionBy("list_name", "feature").orderBy("position")
    marked = joined.withColumn("__nth", F.row_number().over(first))
    problem = (F.when(F.col("kind").isNull(), F.lit("unknown"))
               .when(F.col("__nth") > 1, F.lit("duplicate")))
    return marked.select("list_name", "position", "feature", problem.alias("problem")) \
        .where(F.col("problem").isNotNull())


def validate_feature_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Feature-list entries that the cleaned flight table cannot provide, or that repeat."""
    cleaned = FL.cleaned_flights(spark, folder)
    return list_problems(tables.feature_lists(spark, folder), resolvable_names(spark, cleaned))


def list_entries(lists: DataFrame, name: str) -> list[str]:
    """The features of one list in position order (a list is at most a few hundred names)."""
    rows = lists.where(F.col("list_name") == name).orderBy("position").select("feature").collect()
    return [r["feature"] for r in rows]


def project_list(prep: FL.Prepared, encoded: DataFrame, entries: list[str]) -> DataFrame:
    """Key, the resolved entries in order, then the label as ``label``."""
    names = S.resolvable_features(prep.df, FL.LABEL, FL.KEY, prep.categorical, prep.numeric)
    features = S.resolve_feature_list(entries, names, FL.LABEL)
    return S.project_selected(encoded, features, FL.LABEL, FL.KEY, label_output=FL.LABEL_OUTPUT)


def project_selected_features(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned, encoded flights projected onto the list 'with_actuals', label last."""
    prep = FL.labelled(spark, folder)
    entries = list_entries(tables.feature_lists(spark, folder), "with_actuals")
    encoded, _ = scoring.encoded(prep)
    return project_list(prep, encoded, entries)


def export_feature_lists(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every list as a text file, one name per line, and read the lines back.

    Line numbers come from the order rows are read within each file: a list
    file is far below the split size, so it is read whole and in order.
    """
    lists = tables.feature_lists(spark, folder)
    root = target or fresh_output_dir(spark, "feature_lists")
    files.write_feature_lists(lists, root)
    lines = spark.read.text(root + "/*").select(
        F.col("value").alias("feature"), F.input_file_name().alias("__file"),
        F.monotonically_increasing_id().alias("__order"))
    name = F.url_decode(F.regexp_extract(F.col("__file"), r"list_name=([^/]*)/", 1))
    in_file = Window.partitionBy("__file").orderBy("__order")
    return lines.select(name.alias("list_name"), F.row_number().over(in_file).cast("int").alias("line_no"),
                        "feature")


def csv_round_trip(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the cleaned flights as headed CSV and read them back with the cleaned schema."""
    cleaned = FL.cleaned_flights(spark, folder)
    path = target or fresh_output_dir(spark, "cleaned_csv")
    files.write_csv(cleaned, path)
    back = files.read_csv(spark, path, schema=cleaned.schema)
    return back.select(*ROUND_TRIP_OUTPUT)
