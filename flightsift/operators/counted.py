"""Feature scores from counts per value and class, without the rows behind them.

How often each value of a feature occurs in each class is all that chi-square, correlation, Fisher score
and mean absolute difference need. Counts of separate deliveries add up, so a ranking can follow new
rows without the old ones being read again. The table has one row for each distinct value of each feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .encode import rank_dictionary
from .selection import chi_square_from_counts, chi_square_select, rank_features, rounded


def add_counts(*parts: DataFrame) -> DataFrame:
    """One table of counts for the rows of all ``parts``, each as ``value_class_counts`` gives it."""
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    return total.groupBy("feature", "value").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def _numbers(counts: DataFrame, categorical: list[str]) -> DataFrame:
    """(feature, is_text, x, n0, n1): each value as a number, text by its category index."""
    text = F.col("feature").isin(categorical)
    named = counts.where(text).select(F.col("feature").alias("column_name"), F.col("value.text").alias("value"),
                                      (F.col("n0") + F.col("n1")).alias("frequency"), "n0", "n1")
    largest = named.groupBy("column_name").count().agg(F.max("count")).first()[0]
    ranked = rank_dictionary(named, largest).select(F.col("column_name").alias("feature"), F.lit(True).alias("is_text"),
                                                    F.col("category_index").alias("x"), "n0", "n1")
    return ranked.unionByName(counts.where(~text).select("feature", F.lit(False).alias("is_text"),
                                                         F.col("value.number").alias("x"), "n0", "n1"))


def _over_rows(value: Column, rows: Column) -> Column:
    """The sum of ``value`` over ``rows`` rows each; a value without rows adds nothing, even if it isn't finite."""
    return F.coalesce(F.sum(F.when(rows > 0, value * rows)), F.lit(0.0))


def feature_scores(counts: DataFrame, categorical: list[str]) -> DataFrame:
    """(feature, correlation, fisher, mad) from counts; ``categorical`` names the text features among them.

    Correlation is NULL for a constant feature or one with values that aren't finite. Fisher score and
    mean absolute difference are NULL for text features, the Fisher score also where the variances within
    the classes are 0 or unknown.
    """
    x, n0, n1 = F.col("x"), F.col("n0"), F.col("n1")
    cells = _numbers(counts, categorical)
    seen = lambda rows: F.when(rows > 0, x)
    means = cells.groupBy("feature").agg(
        F.sum(n0).alias("c0"), F.sum(n1).alias("c1"), (F.min(x) != F.max(x)).alias("varies"),
        F.try_divide(_over_rows(x, n0 + n1), F.sum(n0 + n1)).alias("m"),
        *[F.try_divide(_over_rows(x, n), F.sum(n)).alias(f"m{i}") for i, n in enumerate((n0, n1))],
        *[(F.min(seen(n)) == F.max(seen(n))).alias(f"same{i}") for i, n in enumerate((n0, n1))],
        F.try_divide(_over_rows(F.abs(x), n0) + _over_rows(F.abs(x - 1), n1), F.sum(n0 + n1)).alias("mad"))
    gap = lambda mean: x - F.col(mean)
    sums = (cells.join(F.broadcast(means), "feature")  # a row for each feature
            .groupBy("feature", "is_text", *means.columns[1:]).agg(
                _over_rows(gap("m") * gap("m"), n0 + n1).alias("xx"), _over_rows(gap("m"), n1).alias("xy"),
                *[_over_rows(gap(f"m{i}") * gap(f"m{i}"), n).alias(f"s{i}") for i, n in enumerate((n0, n1))]))
    c0, c1 = F.col("c0"), F.col("c1")
    r = F.try_divide(F.col("xy"), F.sqrt(F.col("xx") * c0 * c1 / (c0 + c1)))
    variance = lambda i, c: F.when(c > 1, F.when(F.col(f"same{i}"), 0.0).otherwise(F.col(f"s{i}") / (c - 1)))
    within = variance(0, c0) + variance(1, c1)
    fisher = F.when(within > 0, F.pow(F.col("m1") - F.col("m0"), 2) / within)
    finite = lambda score: F.when(~F.isnan(score) & (F.abs(score) != float("inf")), rounded(score))
    number = ~F.col("is_text")
    return sums.select("feature", F.when(F.col("varies"), finite(r)).alias("correlation"),
                       F.when(number, finite(fisher)).alias("fisher"), F.when(number, rounded(F.col("mad"))).alias("mad"))


def feature_ranks(counts: DataFrame, categorical: list[str], numeric: list[str]) -> DataFrame:
    """(feature, chi_rank, corr_rank, fisher_rank, mad_rank), each NULL where its method gives no score.

    ``categorical`` and ``numeric`` name the features of ``counts`` in their order. Chi-square ties go to
    the earlier feature, others to the first by name.
    """
    totals = counts.groupBy("feature").agg(F.sum("n0").alias("c0"), F.sum("n1").alias("c1"))
    c0, c1 = (totals.agg(F.max(c)).scalar() for c in ("c0", "c1"))
    chi = chi_square_select(chi_square_from_counts(counts, categorical + numeric, c0, c1), None)
    ranks = feature_scores(counts, categorical).withColumn("correlation", F.abs("correlation"))
    for name, score in {"corr_rank": "correlation", "fisher_rank": "fisher", "mad_rank": "mad"}.items():
        ranks = rank_features(ranks, [F.col(score).desc(), F.col("feature").asc()], name, F.col(score).isNotNull())
    return chi.select("feature", F.col("rank").alias("chi_rank")).join(
        ranks.select("feature", "corr_rank", "fisher_rank", "mad_rank"), "feature", "left")
