"""Train and test tables for one feature list.

Two orders are supported:

``train_only`` (the default, leak-free)
    split on the record key first; fit the category encoding on training rows
    only and apply it to both sides, keeping unseen values; project the list;
    oversample training rows only (keyed, ratio over training rows).

``before_split`` (the classic order, which leaks duplicates)
    fit the encoding on all rows; project; oversample all rows (keyed); send
    copy j of a record to train when the keyed uniform of ``'<key>:<j>'`` is
    below the train fraction, so copies of one record land on both sides.

Both write the two tables as Parquet under the session's shared output
folder and return them read back, which cuts the lineage before the
iterative model fits and makes every fit read the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keyed import keyed_uniform
from ..operators import encode as E
from ..operators import sampling as R
from ..operators import selection as S
from ..operators.clean import quoted
from ..session import fresh_output_dir
from ..sources import files, tables
from . import flights as FL
from . import lists as L

MODES = ("train_only", "before_split")


@dataclass
class Datasets:
    train: DataFrame
    test: DataFrame
    features: list[str]
    path: str


def _categorical_needed(features: list[str], categorical: list[str]) -> list[str]:
    wanted = set(features)
    return [c for c in categorical if E.index_name(c) in wanted]


ROWS_PER_PARTITION = 500_000
"""Most rows per partition of a training table (about 128 MB of features)."""
MIN_ROWS_PER_PARTITION = 25_000
"""Fewest rows worth a task of their own: iterative learners pay for every task in every iteration."""


def sized_for_fits(train: DataFrame, fits: int = 1) -> DataFrame:
    """``train`` in partitions that let ``fits`` concurrent fits share the session's cores.

    A single fit gets a partition per core, unless they would hold too few rows.
    """
    rows = train.count()
    cores = train.sparkSession.sparkContext.defaultParallelism
    wanted = max(1, -(-rows // ROWS_PER_PARTITION), min(cores // fits, rows // MIN_ROWS_PER_PARTITION))
    return train.coalesce(wanted) if wanted <= train.rdd.getNumPartitions() else train.repartition(wanted)


def _write_pair(spark: SparkSession, train: DataFrame, test: DataFrame, path: str,
                features: list[str]) -> Datasets:
    files.write_together({"train": train, "test": test}, path, lambda df, part: df.write.parquet(part))
    return Datasets(spark.read.parquet(f"{path}/train"), spark.read.parquet(f"{path}/test"), features, path)


def fit_encoding(prep: FL.Prepared, features: list[str], mode: str = "train_only",
                 seed: int = FL.SEED) -> E.CategoryDictionary:
    """The categories of the listed text features, from the rows that ``mode`` lets an encoding see."""
    rows = R.train_test_split(prep.df, key=FL.KEY, seed=seed)[0] if mode == "train_only" else prep.df
    return E.fit_categories(rows, _categorical_needed(features, prep.categorical), invalid="keep")


def prepare_frames(prep: FL.Prepared, features: list[str], mode: str = "train_only",
                   seed: int = FL.SEED, encoding: E.CategoryDictionary | None = None,
                   counted: bool = False) -> tuple[DataFrame, DataFrame]:
    """(train, test) plans: record_id, ``features`` in order, int ``label`` last.

    With ``counted`` the copies of a training row come as one row, and their number follows in ``sampling.COPIES``.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    df = prep.df
    encoding = encoding or fit_encoding(prep, features, mode, seed)
    if mode == "train_only":
        train, test = R.train_test_split(df, key=FL.KEY, seed=seed)
        train_p = S.project_selected(encoding.transform(train), features, FL.LABEL, FL.KEY,
                                     label_output=FL.LABEL_OUTPUT)
        test_p = S.project_selected(encoding.transform(test), features, FL.LABEL, FL.KEY,
                                    label_output=FL.LABEL_OUTPUT)
        oversample = R.oversample_counted if counted else R.oversample_keyed
        return oversample(train_p, FL.LABEL_OUTPUT, FL.KEY, seed), test_p
    projected = S.project_selected(encoding.transform(df), features, FL.LABEL, FL.KEY,
                                   label_output=FL.LABEL_OUTPUT)
    copies = R.oversample_keyed(projected, FL.LABEL_OUTPUT, FL.KEY, seed, copy_column="__copy")
    def in_train(copy):
        copy_key = F.concat(quoted(FL.KEY).cast("string"), F.lit(":"), copy.cast("string"))
        return keyed_uniform("split", seed, copy_key) < R.TRAIN_FRACTION
    sided = copies.withColumn("__train", in_train(F.col("__copy")))
    cols = [FL.KEY, *features, FL.LABEL_OUTPUT]
    test = sided.where(~F.col("__train")).select(*cols)
    if not counted:
        return sided.where(F.col("__train")).select(*cols), test
    rows = R.oversample_counted(projected, FL.LABEL_OUTPUT, FL.KEY, seed)
    kept = F.size(F.filter(F.sequence(F.lit(1), F.col(R.COPIES)), in_train))
    return rows.withColumn(R.COPIES, kept).where(F.col(R.COPIES) > 0).select(*cols, R.COPIES), test


def prepare_datasets(prep: FL.Prepared, features: list[str], mode: str = "train_only",
                     seed: int = FL.SEED, encoding: E.CategoryDictionary | None = None,
                     target: str | None = None, counted: bool = False) -> Datasets:
    """Build, write and read back the train and test tables of one feature list.

    They go to ``target`` (default: a fresh folder), which must not exist; both appear or none.
    ``counted`` is that of :func:`prepare_frames`.
    """
    spark = prep.df.sparkSession
    train, test = prepare_frames(prep, features, mode, seed, encoding, counted)
    return _write_pair(spark, train, test, target or fresh_output_dir(spark, f"datasets-{mode}"), features)


def list_features(spark: SparkSession, folder: str, prep: FL.Prepared, list_name: str) -> list[str]:
    """The projected features of a named list; unknown or repeated entries fail."""
    entries = L.list_entries(tables.feature_lists(spark, folder), list_name)
    names = S.resolvable_features(prep.df, FL.LABEL, FL.KEY, prep.categorical, prep.numeric)
    return S.resolve_feature_list(entries, names, FL.LABEL)


def usable_lists(spark: SparkSession, folder: str, prep: FL.Prepared) -> dict[str, list[str]]:
    """The projected features of every list without unknown or repeated entries, by list name."""
    lists = tables.feature_lists(spark, folder)
    problems = L.list_problems(lists, L.resolvable_names(spark, FL.cleaned_flights(spark, folder)))
    usable = lists.select("list_name").distinct().join(problems, "list_name", "left_anti").orderBy("list_name")
    return {r["list_name"]: list_features(spark, folder, prep, r["list_name"]) for r in usable.collect()}


def copies_by_side(data: Datasets) -> DataFrame:
    """(side, record_id, label, copies) over both tables."""
    sides = (data.train.withColumn("side", F.lit("train"))
             .unionByName(data.test.withColumn("side", F.lit("test"))))
    return sides.groupBy("side", FL.KEY, FL.LABEL_OUTPUT).agg(F.count(F.lit(1)).alias("copies")) \
        .select("side", FL.KEY, F.col(FL.LABEL_OUTPUT).alias("label"), "copies")


def _prepared_query(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    prep = FL.labelled(spark, folder)
    features = list_features(spark, folder, prep, "with_actuals")
    return copies_by_side(prepare_datasets(prep, features, mode))


def prepare_datasets_query(spark: SparkSession, folder: str) -> DataFrame:
    """Leak-free train and test tables for the list 'with_actuals', as copies per record and side."""
    return _prepared_query(spark, folder, "train_only")


def prepare_datasets_before_split_query(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test tables in the classic order (oversample, then split), as copies per record."""
    return _prepared_query(spark, folder, "before_split")


def leakage_summary(data: Datasets, mode: str) -> DataFrame:
    """One row: test records, positive test records, test records also in training, their share."""
    test = data.test.groupBy(FL.KEY).agg(F.max(FL.LABEL_OUTPUT).alias("__label"))
    train_keys = data.train.select(FL.KEY).distinct().withColumn("__in_train", F.lit(1))
    joined = test.join(train_keys, FL.KEY, "left")
    out = joined.agg(F.count(F.lit(1)).alias("test_records"),
                     F.count_if(F.col("__label") == 1).alias("test_positive_records"),
                     F.count_if(F.col("__in_train") == 1).alias("leaked_records"))
    return out.select(F.lit(mode).alias("mode"), "test_records", "test_positive_records",
                      "leaked_records",
                      F.try_divide(F.col("leaked_records").cast("double"), F.col("test_records"))
                      .alias("leaked_share"))


def split_leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How many test flights have a copy in training, in each preparation order."""
    prep = FL.labelled(spark, folder)
    features = list_features(spark, folder, prep, "with_actuals")
    parts = [leakage_summary(prepare_datasets(prep, features, mode), mode) for mode in MODES]
    return parts[0].unionByName(parts[1])


def rebalance_split_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """For each usable list: encode, project, Poisson-oversample, then split 70/30; write both tables.

    This is the oversample-then-split order with random draws; it leaks
    copies of positive flights into test, which the leakage audit measures.
    """
    prep = FL.labelled(spark, folder)
    encoding = E.fit_categories(prep.df, prep.categorical, invalid="keep")
    encoded = encoding.transform(prep.df)
    root = target or fresh_output_dir(spark, "rebalance_split")
    results = None
    for list_name, features in usable_lists(spark, folder, prep).items():
        projected = S.project_selected(encoded, features, FL.LABEL, FL.KEY, label_output=FL.LABEL_OUTPUT)
        sampled = R.oversample_random(projected, FL.LABEL_OUTPUT, FL.SEED)
        side = F.when(F.rand(FL.SEED) < R.TRAIN_FRACTION, "train").otherwise("test")
        path = f"{root}/{list_name}"  # one write: two runs of a random plan could disagree on a row's side
        sampled.withColumn("side", side).write.mode("errorifexists").partitionBy("side").parquet(path)
        data = Datasets(spark.read.parquet(f"{path}/side=train"), spark.read.parquet(f"{path}/side=test"), features, root)
        part = copies_by_side(data).withColumn("list_name", F.lit(list_name))
        results = part if results is None else results.unionByName(part)
    return results.select("list_name", "side", FL.KEY, "label", "copies")
