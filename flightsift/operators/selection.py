"""Feature scoring and selection.

Every scorer aggregates the whole input once and reshapes the small result:

* ``class_moments``, ``fisher_scores``, ``class_gap_scores``, ``mad_scores``
  and ``label_correlations`` unpivot the features to (feature, value) cells
  in the scan's pipeline and aggregate them grouped by feature (and class),
  with partial aggregation on every partition, so the shuffle carries one
  row per feature and partition.
* ``chi_square_scores`` unpivots the features to (feature, value) cells and
  counts them per class with map-side combining, so the shuffle carries one
  row per distinct (feature, value) per partition, however hot a value is.
* ``correlation_matrix`` uses MLlib's distributed Gramian (a tree aggregation
  of d x d partial sums); only the d x d matrix reaches the driver.

Ranks are taken with ``row_number`` over score tables that hold one row per
feature, never over input rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.stats import chi_square_p_value
from ..session import ensure_checkpoint_dir
from .clean import quoted
from .encode import VectorAssembler, index_name, rank_dictionary

P_VALUE_FLOOR = 1e-300
"""p-values below this count as 0 (they underflow in any double-based tail)."""

_INF = float("inf")


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def rank_features(df: DataFrame, order: list[Column], name: str = "rank",
                  rank_when: Column | None = None) -> DataFrame:
    """Rank the rows of a small score table (one row per feature)."""
    if rank_when is None:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    eligible = F.coalesce(rank_when, F.lit(False))
    w = Window.orderBy(F.when(eligible, 0).otherwise(1), *order)
    return df.withColumn(name, F.when(eligible, F.row_number().over(w)).cast("int"))


def rounded(score: Column, digits: int = 12) -> Column:
    """A score to so many digits: features with the same values then tie, in whatever order they were summed."""
    return F.format_string(f"%.{digits - 1}e", score).cast("double")


def _cells(df: DataFrame, cols: list[str], ids: dict[str, Column] | None = None) -> DataFrame:
    """(ids..., feature, x): one row per input row and feature, x the value as a double.

    Aggregating these cells grouped by feature keeps a few small buffers per
    group, so the aggregation stays inside whole-stage code generation; one
    wide aggregate with buffers for every feature would exceed the generated
    code's field limit and run interpreted. The unpivot is a narrow step, and
    the partial aggregation after it leaves one row per feature and partition.
    """
    ids = ids or {}
    frame = df.select(*[e.alias(k) for k, e in ids.items()],
                      *[quoted(c).cast("double").alias(c) for c in cols])
    return frame.unpivot(ids=list(ids), values=list(cols), variableColumnName="feature",
                         valueColumnName="x")


def _class_long(df: DataFrame, label: str, cols: list[str]) -> DataFrame:
    """(feature, label, rows, mean, variance) for each feature and class present.

    The variance of a class whose values are all equal is exactly 0, which a
    merged variance can miss by rounding. Values that are all NaN or all infinite have none.
    """
    cells = _cells(df, cols, {"label": quoted(label).cast("int")})
    x = F.col("x")
    variance = F.when((F.count(x) >= 2) & (F.min(x) == F.max(x)) & _finite(F.min(x)), F.lit(0.0)).otherwise(F.var_samp(x))
    return cells.groupBy("feature", "label").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(x).alias("mean"), variance.alias("variance"))


def _class_stats(df: DataFrame, label: str, cols: list[str]) -> DataFrame:
    """Per feature: class sizes n0, n1, class means m0, m1, sample variances v0, v1."""
    long = _class_long(df, label, cols)

    def pick(value: str, k: int) -> Column:
        return F.max(F.when(F.col("label") == k, F.col(value)))

    wide = long.groupBy("feature").agg(
        F.coalesce(pick("rows", 0), F.lit(0)).alias("n0"), F.coalesce(pick("rows", 1), F.lit(0)).alias("n1"),
        pick("mean", 0).alias("m0"), pick("mean", 1).alias("m1"),
        pick("variance", 0).alias("v0"), pick("variance", 1).alias("v1"))
    return wide


def class_moments(df: DataFrame, label: str, cols: list[str]) -> DataFrame:
    """(feature, label, rows, mean, variance) for each feature and each class present.

    Variance has divisor rows - 1 and is NULL for a class with fewer than two rows.
    """
    return _class_long(df, label, cols)


def fisher_scores(df: DataFrame, label: str, cols: list[str]) -> DataFrame:
    """(feature, score, rank): ``(m1 - m0)^2 / (v1 + v0)``, highest first.

    A feature is omitted when ``v1 + v0`` is not positive (even a perfect
    separator), when a variance is undefined, or when the score is not finite.
    """
    stats = _class_stats(df, label, cols)
    denom = F.col("v0") + F.col("v1")
    score = F.try_divide(F.pow(F.col("m1") - F.col("m0"), 2), denom)
    scored = stats.select("feature", F.when(denom > 0, score).alias("score"))
    kept = scored.where(F.col("score").isNotNull() & _finite(F.col("score")))
    return rank_features(kept, [F.col("score").desc(), F.col("feature").asc()])


def class_gap_scores(df: DataFrame, label: str, cols: list[str]) -> DataFrame:
    """(feature, score, rank): ``|m1 - m0|``; NULL (and unranked) when a class is empty."""
    stats = _class_stats(df, label, cols)
    gap = F.when((F.col("n0") > 0) & (F.col("n1") > 0), F.abs(F.col("m1") - F.col("m0")))
    scored = stats.select("feature", gap.alias("score"))
    return rank_features(scored, [F.col("score").desc(), F.col("feature").asc()],
                         rank_when=F.col("score").isNotNull())


def mad_scores(df: DataFrame, label: str, cols: list[str]) -> DataFrame:
    """(feature, score, rank): the mean over rows of ``|x - label|``, largest first.

    NaN ranks above every number, as Spark orders it.
    """
    cells = _cells(df, cols, {"__y": quoted(label).cast("double")})
    scored = cells.groupBy("feature").agg(F.avg(F.abs(F.col("x") - F.col("__y"))).alias("score"))
    return rank_features(scored, [F.col("score").desc(), F.col("feature").asc()])


def _varies(c: Column) -> Column:
    """True when a column takes at least two values (exact, unlike a rounded variance)."""
    return F.min(c) != F.max(c)


def _pearson(x: Column, y: Column) -> Column:
    """Pearson's r as an aggregate; NULL when undefined or not finite, clipped to [-1, 1].

    A constant column is detected exactly (its minimum equals its maximum):
    Spark's merged variance of a constant column can be a rounding residue
    rather than 0.
    """
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    defined = _varies(x) & _varies(y) & _finite(r)
    return F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def _category_correlations(df: DataFrame, label: str, categorical: list[str]) -> DataFrame:
    """(feature, correlation) of text columns' category indices with a 0/1 label, from the counts of each value.

    Sums over distinct values, weighted by their rows, replace sums over rows, so no row is encoded.
    NULL has the index after the last value.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = (_value_counts_by_class(df, label, categorical, {c: index_name(c) for c in categorical}, "string")
              .select(F.col("feature").alias("column_name"), "value", (F.col("n0") + F.col("n1")).alias("frequency"), "n1")
              .checkpoint())
    totals = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("values"), F.sum("frequency").alias("rows"),
                                               F.sum("n1").alias("positives"))
    ranked = rank_dictionary(counts, totals.agg(F.max("values")).first()[0])
    i, n, n1 = F.col("category_index"), F.col("rows"), F.col("positives")
    means = ranked.groupBy("column_name").agg((F.sum(i * F.col("frequency")) / F.sum("frequency")).alias("mean"))
    gap = i - F.col("mean")
    sums = (ranked.join(F.broadcast(means), "column_name").groupBy("column_name")  # one row per column
            .agg(F.sum(gap * gap * F.col("frequency")).alias("xx"), F.sum(gap * F.col("n1")).alias("xy"))
            .join(F.broadcast(totals), "column_name"))
    r = F.try_divide(F.col("xy"), F.sqrt(F.col("xx") * n1 * (n - n1) / n))
    return sums.select(F.col("column_name").alias("feature"),
                       F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))


def label_correlations(df: DataFrame, label: str, cols: list[str], categorical: list[str] = ()) -> DataFrame:
    """(feature, correlation, abs_correlation, rank) against the label, by |r|.

    ``cols`` are numeric. Text columns in ``categorical`` count by their category
    index and are reported under its name; the label must then be 0 or 1.
    Rank 1 is the largest |r|, ties by feature name; NULL r gets NULL rank.
    """
    parts = []
    if cols:
        cells = _cells(df, cols, {"__y": quoted(label).cast("double")})
        parts.append(cells.groupBy("feature").agg(_pearson(F.col("x"), F.col("__y")).alias("correlation")))
    if categorical:
        parts.append(_category_correlations(df, label, list(categorical)))
    scored = reduce(DataFrame.unionByName, parts).withColumn("abs_correlation", F.abs("correlation"))
    return rank_features(scored, [F.col("abs_correlation").desc(), F.col("feature").asc()],
                         rank_when=F.col("correlation").isNotNull())


def _column_summary(df: DataFrame, cols: list[str]) -> dict[str, Row]:
    """For each column its count, smallest and largest value and non-finite values, from one aggregation."""
    x = F.col("x")
    summary = _cells(df, cols).groupBy("feature").agg(
        F.count_if(~_finite(x)).alias("bad"), F.min(x).alias("low"), F.max(x).alias("high"), F.count(x).alias("n"))
    return {r["feature"]: r for r in summary.collect()}


def _health(summary: Row) -> str:
    if summary["bad"]:
        return "not_finite"
    return "constant" if summary["n"] < 2 or summary["low"] == summary["high"] else "ok"


def column_health(df: DataFrame, cols: list[str]) -> dict[str, str]:
    """For each column: 'ok', 'constant' or 'not_finite', from one aggregation."""
    summary = _column_summary(df, cols)
    return {c: _health(summary[c]) for c in cols}


def correlation_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """(feature_a, feature_b, correlation) for every ordered pair, diagonal included.

    r is NULL for a constant or non-finite column, on the diagonal too.
    Columns that pass that check are brought to the range 0 to 1, which leaves r
    as it is but keeps columns of tiny spread apart from constants, and go
    through MLlib's Pearson correlation.
    """
    spark = df.sparkSession
    # the check and MLlib's two passes (column means, then the centred Gramian) all read the kept numbers
    numbers = df.select(*[quoted(c).cast("double").alias(c) for c in cols]).persist(StorageLevel.MEMORY_AND_DISK)
    summary = _column_summary(numbers, cols)
    good = [c for c in cols if _health(summary[c]) == "ok"]

    def scaled(c: str) -> Column:
        low, high = summary[c]["low"] / 2, summary[c]["high"] / 2  # halves, since the difference may overflow
        return ((quoted(c) / 2 - low) / (high - low)).alias(c)

    matrix = None
    if good:
        vec = VectorAssembler(inputCols=good, outputCol="__features", handleInvalid="keep")
        assembled = vec.transform(numbers.select(*map(scaled, good))).select("__features")
        matrix = Correlation.corr(assembled, "__features", "pearson").first()[0].toArray()
    numbers.unpersist()
    where = {c: i for i, c in enumerate(good)}
    rows = []
    for a in cols:
        for b in cols:
            r = None
            if a in where and b in where:
                v = float(matrix[where[a], where[b]])
                if math.isfinite(v):
                    r = max(-1.0, min(1.0, v))
                if a == b and r is not None:
                    r = 1.0
            rows.append((a, b, r))
    schema = T.StructType([T.StructField("feature_a", T.StringType()),
                           T.StructField("feature_b", T.StringType()),
                           T.StructField("correlation", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def correlation_square(pairs: DataFrame, cols: list[str]) -> DataFrame:
    """The long correlation table as a square table: one row and one column per feature."""
    return (pairs.groupBy("feature_a").pivot("feature_b", cols).agg(F.first("correlation"))
            .withColumnRenamed("feature_a", "feature"))


def nonredundant_picks(ranked: list[tuple[str, float]], pair_r: dict[tuple[str, str], float | None],
                       k: int = 30, threshold: float = 0.9) -> list[tuple[str, float]]:
    """Greedy choice over features in rank order, skipping any too correlated with a kept one."""
    kept: list[tuple[str, float]] = []
    for feature, r in ranked:
        if len(kept) >= k:
            break
        blocked = False
        for other, _ in kept:
            v = pair_r.get((feature, other))
            if v is not None and abs(v) > threshold:
                blocked = True
                break
        if not blocked:
            kept.append((feature, r))
    return kept


def label_correlations_nonredundant(df: DataFrame, label: str, cols: list[str], k: int = 30,
                                    threshold: float = 0.9) -> DataFrame:
    """Up to ``k`` features by |r| with the label, none with |r| above ``threshold`` to a kept one.

    Both correlation summaries are computed on the cluster; the greedy pass
    runs over the d x d summary, never over input rows.
    """
    spark = df.sparkSession
    ranked_df = label_correlations(df, label, cols).where(F.col("rank").isNotNull())
    ranked = [(r["feature"], r["correlation"]) for r in ranked_df.orderBy("rank").collect()]
    pairs = correlation_pairs(df, [f for f, _ in ranked])
    pair_r = {(r["feature_a"], r["feature_b"]): r["correlation"] for r in pairs.collect()}
    kept = nonredundant_picks(ranked, pair_r, k, threshold)
    rows = [(f, r, abs(r), i + 1) for i, (f, r) in enumerate(kept)]
    return spark.createDataFrame(
        rows, "feature string, correlation double, abs_correlation double, pick int")


def chi_square_features(df: DataFrame, categorical: list[str], numeric: list[str]) -> list[tuple[str, str, int]]:
    """(reported name, source column, vector position): categorical first, then numeric."""
    named = [(index_name(c), c) for c in categorical] + [(c, c) for c in numeric]
    return [(name, src, i) for i, (name, src) in enumerate(named)]


def _value_counts_by_class(df: DataFrame, label: str, cols: list[str], reported: dict[str, str],
                           value_type: str) -> DataFrame:
    y = quoted(label)
    frame = df.select(y.alias("__y"), *[quoted(c).cast(value_type).alias(reported[c]) for c in cols])
    cells = frame.unpivot(ids=["__y"], values=[reported[c] for c in cols],
                          variableColumnName="feature", valueColumnName="value")
    return cells.groupBy("feature", "value").agg(
        F.count_if(F.col("__y") == 0).alias("n0"), F.count_if(F.col("__y") == 1).alias("n1"))


def value_class_counts(df: DataFrame, label: str, categorical: list[str], numeric: list[str]) -> DataFrame:
    """(feature, value, n0, n1): rows of each class per distinct value of text and numeric features, from one scan.

    Each value is carried as a (text, number) pair with one side NULL, so text
    and numeric features share one unpivot; numbers keep their own equality
    (NaN is one value, -0.0 equals 0.0) instead of a text form.
    """
    y = quoted(label)
    reported = {source: name for name, source, _ in chi_square_features(df, categorical, numeric)}
    pair = "struct<text: string, number: double>"

    def carried(c: str, is_text: bool) -> Column:
        text = quoted(c).cast("string") if is_text else F.lit(None).cast("string")
        number = F.lit(None).cast("double") if is_text else quoted(c).cast("double")
        return F.struct(text.alias("text"), number.alias("number")).cast(pair).alias(reported[c])

    frame = df.select(y.alias("__y"), *[carried(c, True) for c in categorical],
                      *[carried(c, False) for c in numeric])
    names = [reported[c] for c in categorical + numeric]
    cells = frame.unpivot(ids=["__y"], values=names, variableColumnName="feature", valueColumnName="value")
    return cells.groupBy("feature", "value").agg(
        F.count_if(F.col("__y") == 0).alias("n0"), F.count_if(F.col("__y") == 1).alias("n1"))


def chi_square_scores(df: DataFrame, label: str, categorical: list[str], numeric: list[str]) -> DataFrame:
    """(feature, position, statistic, dof, p_value) of Pearson's independence test.

    Every distinct value of a feature is a category (NaN is one value), with
    ``statistic = sum (O - E)^2 / E`` over all values and both classes, zero
    cells included, ``dof = (values - 1) * (classes present - 1)`` and
    ``p_value = Q(dof / 2, statistic / 2)``; below ``P_VALUE_FLOOR`` it is 0.
    Categorical features are reported as ``<name>_index``.
    """
    # every feature has the same class sizes, so they come from the label column alone
    c0, c1 = (df.agg(F.count_if(quoted(label) == c)).scalar() for c in (0, 1))
    names = [name for name, _, _ in chi_square_features(df, categorical, numeric)]
    return chi_square_from_counts(value_class_counts(df, label, categorical, numeric), names, c0, c1)


def chi_square_from_counts(cells: DataFrame, features: list[str], c0: Column, c1: Column) -> DataFrame:
    """:func:`chi_square_scores` of counts per value, given the features in order and the size of each class."""
    rows = (F.col("n0") + F.col("n1")).cast("double")

    def cell(observed: str, total: Column) -> Column:
        expected = rows * total.cast("double") / (c0 + c1).cast("double")
        return F.when(total > 0, F.pow(F.col(observed) - expected, 2) / expected).otherwise(0.0)

    stats = cells.groupBy("feature").agg(F.count(F.lit(1)).alias("values"),
                                         F.sum(cell("n0", c0) + cell("n1", c1)).alias("statistic"))
    classes = (c0 > 0).cast("int") + (c1 > 0).cast("int")
    dof = ((F.col("values") - 1) * (classes - 1)).cast("bigint")
    stats = stats.select("feature", F.when(dof > 0, rounded(F.col("statistic"))).otherwise(0.0).alias("statistic"),
                         dof.alias("dof"))
    p = chi_square_p_value(F.col("statistic"), F.col("dof"))
    positions = cells.sparkSession.createDataFrame([(name, i) for i, name in enumerate(features)],
                                                   "feature string, position int")
    out = stats.join(F.broadcast(positions), "feature").select(
        "feature", "position", "statistic", "dof", p.alias("p_value"))
    return out.select("feature", "position", "statistic", "dof",
                      F.when(F.col("p_value") < P_VALUE_FLOOR, 0.0).otherwise(F.col("p_value"))
                      .alias("p_value"))


def chi_square_select(scores: DataFrame, k: int = 30, rank_by: str = "p_value") -> DataFrame:
    """Rank chi-square scores and keep the ``k`` best, with the rank column.

    ``rank_by='p_value'`` orders by p ascending, ties by smaller position (the
    classic selector's rule); ``rank_by='statistic'`` by statistic descending.
    """
    if rank_by == "p_value":
        order = [F.col("p_value").asc(), F.col("position").asc()]
    elif rank_by == "statistic":
        order = [F.col("statistic").desc(), F.col("position").asc()]
    else:
        raise ValueError("rank_by must be 'p_value' or 'statistic'")
    ranked = rank_features(scores, order)
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def category_class_counts(df: DataFrame, label: str, cols: list[str]) -> DataFrame:
    """(feature, value, negatives, positives) for each value of each text column."""
    counts = _value_counts_by_class(df, label, cols, {c: c for c in cols}, "string")
    return counts.select("feature", "value", F.col("n0").alias("negatives"),
                         F.col("n1").alias("positives"))


def resolvable_features(df: DataFrame, label: str, key: str | None,
                        categorical: list[str], numeric: list[str]) -> dict[str, str]:
    """Feature-list names a table can provide: numeric columns, the label and ``<S>_index``."""
    names = {c: "numeric" for c in numeric if c != key}
    names[label] = "label"
    for c in categorical:
        names[index_name(c)] = "categorical"
    return names


def resolve_feature_list(entries: list[str], resolvable: dict[str, str], label: str) -> list[str]:
    """The projected features of a list: label entries dropped; unknown or repeated entries fail."""
    unknown = [e for e in entries if e not in resolvable]
    if unknown:
        raise ValueError(f"feature list names columns the table lacks: {unknown}")
    seen, out = set(), []
    for e in entries:
        if e in seen:
            raise ValueError(f"feature list repeats {e!r}")
        seen.add(e)
        if e != label:
            out.append(e)
    return out


def project_selected(df: DataFrame, features: list[str], label: str, key: str | None = None,
                     label_output: str | None = None) -> DataFrame:
    """Keep ``key``, then ``features`` in order, then the label last."""
    cols = ([quoted(key)] if key else []) + [quoted(f) for f in features]
    cols.append(quoted(label).alias(label_output or label))
    return df.select(*cols)


def null_rates_by_class(df: DataFrame, label: str, cols: list[str], leak_share: float = 0.99,
                        other_share: float = 0.01) -> DataFrame:
    """(feature, cancelled_rows, other_rows, null_share_positive, null_share_negative, leaks).

    A column that is NULL for nearly every positive row and almost no negative
    row reveals the label as soon as NULLs are filled with a constant;
    ``leaks`` marks it (positive share at least ``leak_share``, negative share
    at most ``other_share``). One scan: NULL flags are unpivoted and counted
    per feature.
    """
    y = quoted(label)
    frame = df.select(y.alias("__y"), *[quoted(c).isNull().cast("int").alias(c) for c in cols])
    cells = frame.unpivot(ids=["__y"], values=list(cols), variableColumnName="feature",
                          valueColumnName="is_null")
    counts = cells.groupBy("feature").agg(
        F.count_if(F.col("__y") == 1).alias("positive_rows"),
        F.count_if(F.col("__y") == 0).alias("negative_rows"),
        F.count_if((F.col("__y") == 1) & (F.col("is_null") == 1)).alias("__pos_nulls"),
        F.count_if((F.col("__y") == 0) & (F.col("is_null") == 1)).alias("__neg_nulls"))
    pos = F.try_divide(F.col("__pos_nulls").cast("double"), F.col("positive_rows"))
    neg = F.try_divide(F.col("__neg_nulls").cast("double"), F.col("negative_rows"))
    out = counts.select("feature", "positive_rows", "negative_rows", pos.alias("null_share_positive"),
                        neg.alias("null_share_negative"))
    leaks = F.coalesce((F.col("null_share_positive") >= leak_share) &
                       (F.col("null_share_negative") <= other_share), F.lit(False))
    return out.withColumn("leaks", leaks)
