"""Headed CSV and plain-text hand-off between stages.

CSV is how separate applications pass tables to each other: a folder of part
files, each with the header line. Reading infers the types once (or takes a
schema), writing fails when the target exists unless told to overwrite.
A CSV round trip is not lossless: the writer trims outer white space of
strings and an empty string reads back as NULL.

Feature lists are written as text, one name per line, exactly as given.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.clean import quoted


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a headed CSV file or folder of part files; infer types unless ``schema`` is given."""
    reader = spark.read.option("header", "true").option("mode", "FAILFAST")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


ROWS_PER_COMPRESSED_FILE = 250_000
"""Most rows of a compressed CSV file, which only one task can read."""


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", compressed: bool = False) -> None:
    """Write a headed CSV folder; the default mode fails when ``path`` exists.

    ``compressed`` files (gzip) suit large tables, whose numbers take several times the room as text.
    """
    writer = df.write.mode(mode).option("header", "true")
    if compressed:
        writer = writer.option("compression", "gzip").option("maxRecordsPerFile", ROWS_PER_COMPRESSED_FILE)
    writer.csv(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder stands at ``path``, in whatever file system it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(place)


def write_together(tables: dict[str, DataFrame], target: str, write: Callable[[DataFrame, str], None]) -> None:
    """Write several tables under ``target``, which must not exist, so that all appear or none.

    They are written beside it and renamed at the end. A crash before that leaves
    ``target`` free for another run.
    """
    spark = next(iter(tables.values())).sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(target).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if store.exists(path(target)):
        raise FileExistsError(target)
    staged = f"{target.rstrip('/')}.unfinished-{uuid.uuid4().hex[:12]}"
    for name, df in tables.items():
        write(df, f"{staged}/{name}")
    if store.exists(path(target)) or not store.rename(path(staged), path(target)):
        raise FileExistsError(target)


def inferred_types(df: DataFrame) -> DataFrame:
    """(position, column_name, inferred_type) of a table's schema, positions from 0."""
    spark = df.sparkSession
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, inferred_type string")


def write_lines(df: DataFrame, path: str, order_col: str, text_col: str, mode: str = "errorifexists") -> None:
    """Write ``text_col`` as one text file, one line per row in ``order_col`` order."""
    df.orderBy(quoted(order_col)).select(quoted(text_col).alias("value")).coalesce(1) \
        .write.mode(mode).text(path)


def write_feature_lists(lists: DataFrame, root: str, list_col: str = "list_name",
                        order_col: str = "position", feature_col: str = "feature",
                        mode: str = "errorifexists") -> None:
    """Write one text file per list under ``root/<list_col>=<name>``, lines in ``order_col`` order.

    One job writes every list: rows are partitioned by list and sorted within
    each partition, so a list never needs more than one task's worth of
    names and no list is collected to the driver.
    """
    ordered = lists.select(quoted(list_col).alias(list_col), quoted(order_col).alias(order_col),
                           quoted(feature_col).alias("value"))
    ordered = ordered.repartition(F.col(list_col)).sortWithinPartitions(list_col, order_col)
    ordered.drop(order_col).write.mode(mode).partitionBy(list_col).text(root)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files back: (line string, file string, line_no int) in file order."""
    df = spark.read.text(path).withColumn("file", F.input_file_name())
    return df.withColumnRenamed("value", "line")
