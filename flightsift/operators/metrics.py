"""Evaluation of scored rows: confusion counts, rates, exact and binned ROC area.

Counting metrics are one grouped aggregation. The ROC operators need, for
every distinct score, how many rows of each class score below it: a prefix
sum over sorted scores. An unpartitioned (or per-classifier) window would put
a whole group into one task, so the prefix sums are computed in the
distributed way instead:

1. rows are first counted per (group, score), so ties and repeated rows
   collapse with map-side combining;
2. the counted cells are range-partitioned on (group, score); each range is
   a bucket, and buckets are ordered like the scores they hold. The bucket
   ids are checkpointed to the shared checkpoint folder, because range
   bounds come from sampling and must not change between the two uses below
   or when a lost task is recomputed;
3. a window inside each (group, bucket) gives the local prefix, a window over
   the per-bucket totals (at most ``buckets`` rows per group) gives each
   bucket's offset, and a broadcast join of those offsets adds them up. Ranges
   are contiguous in (group, score), so the offsets table has at most
   ``buckets + groups`` rows; groups are a handful (runs times classifiers,
   folds, dictionary columns), never records.

Every step is balanced by construction, so one classifier holding most of
the rows does not create a straggler.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .clean import quoted
from .sampling import copies_of

NUM_BINS = 1000


def prefix_sums(cells: DataFrame, group_cols: list[str], order_col: str, value_cols: list[str],
                buckets: int | None = None) -> DataFrame:
    """Add ``below_<v>``: the sum of ``v`` over rows of the same group with smaller ``order_col``.

    ``cells`` must hold at most one row per (group, order value).
    """
    spark = cells.sparkSession
    n = buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                       spark.sparkContext.defaultParallelism)
    ensure_checkpoint_dir(spark)
    ranged = cells.repartitionByRange(n, *[F.col(g) for g in group_cols], F.col(order_col)) \
        .withColumn("__bucket", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy(*group_cols, "__bucket").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.select(
        "*", *[F.coalesce(F.sum(v).over(local), F.lit(0)).alias(f"__local_{v}") for v in value_cols])
    totals = ranged.groupBy(*group_cols, "__bucket").agg(
        *[F.sum(v).alias(f"__total_{v}") for v in value_cols])
    earlier = Window.partitionBy(*group_cols).orderBy("__bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "__bucket",
        *[F.coalesce(F.sum(f"__total_{v}").over(earlier), F.lit(0)).alias(f"__offset_{v}")
          for v in value_cols])
    joined = with_local.join(F.broadcast(offsets), [*group_cols, "__bucket"])
    keep = [c for c in cells.columns]
    return joined.select(
        *keep, *[(F.col(f"__offset_{v}") + F.col(f"__local_{v}")).alias(f"below_{v}")
                 for v in value_cols])


def score_cells(pred: DataFrame, group_cols: list[str], label: str, score: Column | str) -> DataFrame:
    """(group..., score, n0, n1): rows per distinct score and class, copies counted; NULL scores left out."""
    s = F.col(score) if isinstance(score, str) else score
    y = quoted(label)
    scored = pred.select(*[quoted(g).alias(g) for g in group_cols], y.alias("__y"), s.alias("score"),
                         copies_of(pred).cast("bigint").alias("__n"))
    rows = lambda c: F.sum(F.when(F.col("__y") == c, F.col("__n")).otherwise(0))
    return scored.where(F.col("score").isNotNull() & F.col("__y").isNotNull()).groupBy(
        *group_cols, "score").agg(rows(0).alias("n0"), rows(1).alias("n1"))


def _class_totals(cells: DataFrame, group_cols: list[str]) -> DataFrame:
    return cells.groupBy(*group_cols).agg(F.sum("n0").alias("negatives"), F.sum("n1").alias("positives"))


def roc_auc(pred: DataFrame, group_cols: list[str], label: str, score: Column | str) -> DataFrame:
    """(group..., positives, negatives, auc): exact ROC area, tied scores counting half.

    ``auc = sum over positives of (negatives scoring lower + half the negatives
    scoring equal) / (positives * negatives)``; NULL when a class is absent.
    """
    cells = score_cells(pred, group_cols, label, score)
    ranked = prefix_sums(cells, group_cols, "score", ["n0"])
    wins = ranked.groupBy(*group_cols).agg(
        F.sum(F.col("n1").cast("double") * (F.col("below_n0") + F.col("n0") * 0.5)).alias("__wins"),
        F.sum("n0").alias("negatives"), F.sum("n1").alias("positives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("__wins") / (F.col("positives").cast("double") * F.col("negatives")))
    return wins.select(*group_cols, F.col("positives").cast("bigint").alias("positives"),
                       F.col("negatives").cast("bigint").alias("negatives"), auc.alias("auc"))


def roc_curve(pred: DataFrame, group_cols: list[str], label: str, score: Column | str) -> DataFrame:
    """(group..., threshold, tpr, fpr) at every distinct score.

    ``tpr`` and ``fpr`` are the shares of label-1 and label-0 rows scoring at
    least the threshold; a rate is NULL when its class is absent.
    """
    cells = score_cells(pred, group_cols, label, score)
    ranked = prefix_sums(cells, group_cols, "score", ["n0", "n1"])
    joined = ranked.join(F.broadcast(_class_totals(ranked, group_cols)), group_cols)
    tp = F.col("positives") - F.col("below_n1")
    fp = F.col("negatives") - F.col("below_n0")
    return joined.select(
        *group_cols, F.col("score").alias("threshold"),
        F.try_divide(tp.cast("double"), F.col("positives")).alias("tpr"),
        F.try_divide(fp.cast("double"), F.col("negatives")).alias("fpr"))


def decision_thresholds(pred: DataFrame, group_cols: list[str], label: str, score: Column | str) -> DataFrame:
    """(group..., average_precision, best_threshold, precision, recall, f1) of class 1.

    A row is predicted positive when it scores at least the threshold. The best
    threshold is the distinct score with the highest F1, ties to the higher
    score. Groups without a scored positive row are left out.
    """
    ranked = prefix_sums(score_cells(pred, group_cols, label, score), group_cols, "score", ["n0", "n1"])
    totals = _class_totals(ranked, group_cols).where(F.col("positives") > 0)
    tp = F.col("positives") - F.col("below_n1")
    predicted = tp + F.col("negatives") - F.col("below_n0")
    at = ranked.join(F.broadcast(totals), group_cols).select(
        *group_cols, "score", (F.col("n1") / F.col("positives")).alias("gain"), (tp / predicted).alias("precision"),
        (tp / F.col("positives")).alias("recall"), (2 * tp / (predicted + F.col("positives"))).alias("f1"))
    best = F.max(F.struct("f1", "score", "precision", "recall")).alias("best")
    found = at.groupBy(*group_cols).agg(F.sum(F.col("precision") * F.col("gain")).alias("average_precision"), best)
    return found.select(*group_cols, "average_precision", F.col("best.score").alias("best_threshold"),
                        "best.precision", "best.recall", "best.f1")


def roc_auc_binned(pred: DataFrame, group_cols: list[str], label: str, score: Column | str,
                   num_bins: int = NUM_BINS) -> DataFrame:
    """(group..., auc) from a ROC curve of roughly ``num_bins`` points.

    Distinct scores are sorted from high to low and cut into runs of
    ``floor(distinct / num_bins)`` consecutive values; each run adds one point
    and the area is the trapezoid sum from (0, 0). With under twice ``num_bins``
    distinct scores every score is its own run and the area is exact.
    """
    cells = score_cells(pred, group_cols, label, score).withColumn("__one", F.lit(1))
    ranked = prefix_sums(cells, group_cols, "score", ["__one"])
    sizes = ranked.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__distinct"))
    run = F.greatest(F.lit(1), F.floor(F.col("__distinct") / F.lit(float(num_bins))))
    rank_desc = F.col("__distinct") - 1 - F.col("below___one")
    binned = ranked.join(F.broadcast(sizes), group_cols).withColumn("__bin", F.floor(rank_desc / run))
    per_bin = binned.groupBy(*group_cols, "__bin").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    upto = Window.partitionBy(*group_cols).orderBy("__bin").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_bin.groupBy(*group_cols).agg(F.sum("n0").alias("negatives"), F.sum("n1").alias("positives"))
    curve = per_bin.select(*group_cols, "__bin", "n0", "n1",
                           F.sum("n0").over(upto).alias("fp"), F.sum("n1").over(upto).alias("tp"))
    curve = curve.join(totals, group_cols)
    fpr = F.try_divide(F.col("fp").cast("double"), F.col("negatives"))
    tpr = F.try_divide(F.col("tp").cast("double"), F.col("positives"))
    prev_fpr = F.try_divide((F.col("fp") - F.col("n0")).cast("double"), F.col("negatives"))
    prev_tpr = F.try_divide((F.col("tp") - F.col("n1")).cast("double"), F.col("positives"))
    area = curve.groupBy(*group_cols, "negatives", "positives").agg(
        F.sum((fpr - prev_fpr) * (tpr + prev_tpr) / 2.0).alias("__area"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("__area"))
    return area.select(*group_cols, auc.alias("auc"))


def confusion_counts(pred: DataFrame, group_cols: list[str], label: str, prediction: str) -> DataFrame:
    """(group..., tp, fp, fn, tn) as bigint, zeros included; NULL label or prediction not counted."""
    y, p = quoted(label), quoted(prediction)
    return pred.groupBy(*[quoted(g) for g in group_cols]).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))


def _zero_if_undefined(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator), F.lit(0.0))


def accuracy_expr() -> Column:
    total = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return F.try_divide((F.col("tp") + F.col("tn")).cast("double"), total)


def precision_expr() -> Column:
    return _zero_if_undefined(F.col("tp"), F.col("tp") + F.col("fp"))


def recall_expr() -> Column:
    return _zero_if_undefined(F.col("tp"), F.col("tp") + F.col("fn"))


def f1_expr() -> Column:
    p, r = precision_expr(), recall_expr()
    return _zero_if_undefined(2.0 * p * r, p + r)


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and f1 (class 1) to a table of tp, fp, fn, tn."""
    return counts.withColumns({"accuracy": accuracy_expr(), "precision": precision_expr(),
                               "recall": recall_expr(), "f1": f1_expr()})


def binary_report(pred: DataFrame, group_cols: list[str], label: str, score: Column | str,
                  prediction: str) -> DataFrame:
    """(group..., auc, accuracy, precision, recall, f1, tp, fp, fn, tn) in one table."""
    counts = with_rates(confusion_counts(pred, group_cols, label, prediction))
    auc = roc_auc(pred, group_cols, label, score).select(*group_cols, "auc")
    joined = counts.join(auc, group_cols, "left")
    return joined.select(*group_cols, "auc", "accuracy", "precision", "recall", "f1",
                         "tp", "fp", "fn", "tn")
