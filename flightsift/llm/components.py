"""Connected components of a link table, with every step a join or an aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightsift.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Give each id in ``links(a, b)`` the smallest id that it reaches: rows ``(id, component_id)``.

    Ids without a link to another id do not appear. Links are rewired towards ever smaller ids
    until each id points straight at its smallest one. Each pass is written to the shared
    checkpoint folder, so a lost executor costs one pass at most. A hub's links stay single rows,
    which the joins can split; nothing gathers them.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pointers = (links.where("a <> b")
                .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                .distinct().checkpoint())
    before = None
    while True:
        state = pointers.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return pointers.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
        before = state
        # Higher neighbours of an id move to its smallest neighbour (or to itself, if that is smaller).
        both = pointers.union(pointers.select("low", "high")).toDF("id", "other")
        least = both.groupBy("id").agg(F.min("other").alias("m")).select("id", F.least("id", "m").alias("m"))
        moved = (both.join(least, "id").where("other > id")
                 .select(F.col("other").alias("high"), F.col("m").alias("low")).distinct())
        # Then an id and its lower neighbours all move to the smallest of them.
        least = moved.groupBy("high").agg(F.min("low").alias("m"))
        pointers = (moved.join(least, "high").where("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
                    .union(least.select("high", "m")).distinct().checkpoint())
