"""Profiles of feature columns: faults in one table, and drift between two periods.

Both unpivot the features into (feature, value) cells inside the scan and
aggregate them grouped by feature, so a value that fills most rows moves one
row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .clean import FRACTIONAL_TYPES, NUMBER_FILL, TEXT_FILL, quoted
from .metrics import prefix_sums
from .selection import chi_square_features


def _named(df: DataFrame, features: list[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(f,) for f in features], "feature string")


def feature_health(df: DataFrame, categorical: list[str], numeric: list[str]) -> DataFrame:
    """(feature, nulls, nans, infinities, constant) of each feature of an unfilled table.

    ``constant`` tells whether all rows agree once NULLs are filled by type:
    the smallest and largest 64-bit hash of the filled values are then equal.
    The hash is one-to-one for numbers, takes NaN as one value and -0.0 as 0.0.
    A table without rows has constant features without faults.
    """
    def cell(name: str, source: str) -> Column:
        value, kind = quoted(source), df.schema[source].dataType
        filler = F.lit(TEXT_FILL) if isinstance(kind, T.StringType) else F.lit(NUMBER_FILL).cast(kind)
        fault = F.when(value.isNull(), "null")
        if isinstance(kind, FRACTIONAL_TYPES):
            fault = fault.when(F.isnan(value), "nan").when(F.abs(value) == float("inf"), "infinity")
        return F.struct(fault.alias("fault"), F.xxhash64(F.coalesce(value, filler)).alias("hash")).alias(name)

    features = chi_square_features(df, categorical, numeric)
    names = [name for name, _, _ in features]
    cells = df.select(*[cell(name, source) for name, source, _ in features]).unpivot([], names, "feature", "cell")
    found = cells.groupBy("feature").agg(
        F.count_if(F.col("cell.fault") == "null").alias("nulls"),
        F.count_if(F.col("cell.fault") == "nan").alias("nans"),
        F.count_if(F.col("cell.fault") == "infinity").alias("infinities"),
        (F.min("cell.hash") == F.max("cell.hash")).alias("constant"))
    return (_named(df, names).join(found, "feature", "left")
            .fillna(0, ["nulls", "nans", "infinities"]).fillna(True, ["constant"]))


def feature_drift(before: DataFrame, after: DataFrame, categorical: list[str],
                  numeric: list[str]) -> DataFrame:
    """(feature, distance, new_share): how far each feature moved from ``before`` to ``after``.

    ``distance`` is the total variation distance of a text feature and the
    Kolmogorov-Smirnov distance of a numeric one (NaN above +Infinity);
    ``new_share`` is the share of later rows whose value did not occur before.
    Both are NULL when a table has no rows.
    """
    n0 = before.agg(F.count(F.lit(1))).scalar()
    n1 = after.agg(F.count(F.lit(1))).scalar()

    def counted(kind: T.DataType, names: dict[str, str]) -> DataFrame:
        rows = [df.select(F.lit(later).alias("later"),
                          *[quoted(source).cast(kind).alias(name) for name, source in names.items()])
                for df, later in ((before, False), (after, True))]
        cells = rows[0].unionByName(rows[1]).unpivot(["later"], list(names), "feature", "value")
        return cells.groupBy("feature", "value").agg(F.count_if(~F.col("later")).alias("n0"),
                                                     F.count_if("later").alias("n1"))

    features = chi_square_features(before, categorical, numeric)
    text = {name: source for name, source, i in features if i < len(categorical)}
    numbers = {name: source for name, source, i in features if i >= len(categorical)}
    new_rows = F.sum(F.when(F.col("n0") == 0, F.col("n1")).otherwise(0))
    new_share = F.when(n0 > 0, F.try_divide(new_rows, n1)).alias("new_share")
    found = []
    if text:
        # whole-number products keep equal shares at a distance of exactly 0
        whole = "decimal(18,0)"
        gain = F.col("n1").cast(whole) * n0.cast(whole) - F.col("n0").cast(whole) * n1.cast(whole)
        moved = F.sum(F.greatest(gain, F.lit(0))).cast("double")
        found.append(counted(T.StringType(), text).groupBy("feature").agg(
            F.try_divide(moved, n0.cast("double") * n1.cast("double")).alias("distance"), new_share))
    if numbers:
        ranked = prefix_sums(counted(T.DoubleType(), numbers), ["feature"], "value", ["n0", "n1"])
        gap = F.abs(F.try_divide(F.col("below_n0") + F.col("n0"), n0)
                    - F.try_divide(F.col("below_n1") + F.col("n1"), n1))
        found.append(ranked.groupBy("feature").agg(F.max(gap).alias("distance"), new_share))
    drift = found[0] if len(found) == 1 else found[0].unionByName(found[1])
    return _named(before, [name for name, _, _ in features]).join(drift, "feature", "left")
