"""Feature rankings that follow the deliveries of new flights.

After each delivery a numbered folder appears with three tables: the record ids that the delivery added,
the counts per value and class of all flights so far, and the ranking drawn from them. The history is
number 0. The next delivery needs only these tables, never the flights behind them. A folder appears whole
or not at all, and a delivery whose folder is there is not counted again, so a job that was stopped can go on.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean as C
from ..operators import counted
from ..operators import selection as S
from ..operators.encode import index_name
from ..session import ensure_checkpoint_dir, fresh_output_dir
from ..sources import files, tables
from ..streaming import scoring as ST
from . import flights as FL
from . import scoring

DIGITS = 9
ANY_DELIVERY = "[0-9]" * DIGITS


MOST_LOOKED_UP = 2_000_000
"""Most repeated record ids that are looked up in memory, where they take about 100 MB."""


def one_of_each(flights: DataFrame, most: int = MOST_LOOKED_UP) -> DataFrame:
    """One row of each record; rows without an id count as one record.

    Few records are sent twice, so only the ids move to find them, and then only the rows that
    share one. With more than ``most`` repeated ids, all rows move.
    """
    key = F.col(FL.KEY)
    again = flights.where(key.isNotNull()).groupBy(key.alias("again")).count().where("count > 1").select("again").checkpoint()
    if again.count() > most:
        return flights.dropDuplicates([FL.KEY])
    marked = flights.join(F.broadcast(again), key == F.col("again"), "left")
    copied = key.isNull() | F.col("again").isNotNull()
    return marked.where(~copied).union(marked.where(copied).dropDuplicates([FL.KEY])).drop("again")


def _unseen(flights: DataFrame, target: str) -> DataFrame:
    """One row of each record that no earlier delivery held.

    Ids are stored in order, so only those between the delivery's smallest and largest are read.
    """
    known = flights.sparkSession.read.parquet(f"{target}/{ANY_DELIVERY}/ids").withColumnRenamed(FL.KEY, "known")
    low, high = flights.agg(F.min(FL.KEY), F.max(FL.KEY)).first()
    near = known.where(F.col("known").between(low, high) | F.col("known").isNull())
    return one_of_each(flights).join(near, F.col(FL.KEY).eqNullSafe(F.col("known")), "left_anti")


def count_delivery(flights: DataFrame, target: str, number: int) -> None:
    """Add delivery ``number`` of raw flights to the counts under ``target`` and write the new ranking.

    Rows with the same record id count once, also across deliveries; so do all rows without one.
    """
    spark = flights.sparkSession
    folder = f"{target}/{number:0{DIGITS}}"
    if files.exists(spark, folder):  # it was counted before the stream could note its progress
        return
    ensure_checkpoint_dir(spark)
    fresh = _unseen(flights, target) if number else one_of_each(flights)
    prep = FL.labelled_frame(C.clean(fresh.persist(StorageLevel.DISK_ONLY)))
    counts = S.value_class_counts(prep.df, FL.LABEL, prep.categorical, prep.numeric)
    if number:
        counts = counted.add_counts(spark.read.parquet(f"{target}/{number - 1:0{DIGITS}}/counts"), counts)
    counts = counts.checkpoint()
    ranks = counted.feature_ranks(counts, [index_name(c) for c in prep.categorical], prep.numeric)
    ids = fresh.select(FL.KEY).repartitionByRange(FL.KEY).sortWithinPartitions(FL.KEY)
    ranking = scoring.with_methods(ranks).withColumn("delivery", F.lit(number))
    files.write_together({"ids": ids, "counts": counts, "ranking": ranking}, folder, lambda df, path: df.write.parquet(path))
    fresh.unpersist()


def follow_deliveries(history: DataFrame, source: str, target: str, max_files: int = 100) -> DataFrame:
    """The ranking after all flights of ``history`` and those delivered under ``source`` so far.

    A later call with the same ``target`` counts only what has arrived since. ``max_files`` are counted at a time.
    """
    spark = history.sparkSession
    count_delivery(history, target, 0)
    stream = ST.read_flights(spark, source, spark.read.parquet(source).schema, max_files)
    (stream.writeStream.foreachBatch(lambda flights, batch: count_delivery(flights, target, batch + 1))
     .option("checkpointLocation", f"{target}/progress").trigger(availableNow=True).start().awaitTermination())
    rankings = spark.read.parquet(f"{target}/{ANY_DELIVERY}/ranking")
    return rankings.where(F.col("delivery") == rankings.agg(F.max("delivery")).scalar()).drop("delivery")


def refresh_feature_ranking_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rank the features of all flights, then keep the ranking current while the later flights arrive as a stream."""
    # streams take a folder or a pattern; the pattern also fits a table stored as a single file
    source = tables.table_path(folder, "later_flight_records") + "*"
    return follow_deliveries(tables.flight_records(spark, folder), source, target or fresh_output_dir(spark, "live_ranking"))
