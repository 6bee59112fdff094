"""Features of a row from the days before it, such as recent rates of its airport."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .clean import quoted


def recent_rates(df: DataFrame, date: str, event: Column, by: dict[str, str], days: int = 7) -> DataFrame:
    """Add, for each ``{new column: code column}``, the event's share among rows of the same code in the last days.

    Only the ``days`` days before a row's own date count, so the row's event and
    those of its day never enter; NULL if there was no row. Rows are counted
    per code and day first, so the window runs over days, however many rows a
    code has.
    """
    for name, code in by.items():
        past = Window.partitionBy("__code").orderBy("__day").rangeBetween(-days, -1)
        daily = df.groupBy(quoted(code).alias("__code"), F.unix_date(quoted(date)).alias("__day")).agg(
            F.count_if(event).alias("__events"), F.count("*").alias("__rows"))
        rates = daily.select("__code", "__day", F.try_divide(F.sum("__events").over(past).cast("double"),
                                                             F.sum("__rows").over(past)).alias(name))
        df = (df.join(rates, quoted(code).eqNullSafe(F.col("__code")) & F.unix_date(quoted(date)).eqNullSafe(F.col("__day")), "left")
              .drop("__code", "__day"))
    return df
