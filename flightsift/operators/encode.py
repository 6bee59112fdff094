"""Feature encoding: category dictionaries, category indices and feature vectors.

A category dictionary maps every distinct value of a text column to a
frequency and an index: 0.0 for the most frequent value, 1.0 for the next,
ties ordered by value in binary (UTF-8 byte) order, so ``'B'`` precedes
``'a'``. Values are compared exactly.

The dictionary is fitted with one scan: the text columns are unpivoted to
(column_name, value) pairs and counted with a partial (map-side) aggregation,
so a hot value never moves more than one row per partition. Indices come from
a window over the counted dictionary, whose size is the number of distinct
values, not the number of rows.

Applying a dictionary looks up common values in memory and joins only the rare
ones. Up to ``broadcast_max_values`` values in all, the most frequent of each
column, are handed to MLlib's ``StringIndexerModel``, which looks each row up in
a hash map shipped with the tasks. Small columns fit whole and need no shuffle,
whatever the size of the others. Of a column with more values, the rest is
joined by value; rows with common values pass that join without a key and are
spread over all tasks. A hot value that the dictionary lacks is left to adaptive
execution to split. The nominal metadata is removed, so learners treat indices
as ordered numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from .clean import quoted
from .metrics import prefix_sums

INDEX_SUFFIX = "_index"
BROADCAST_MAX_VALUES = 200_000
INVALID_MODES = ("keep", "skip", "error")


def index_name(column: str) -> str:
    return column + INDEX_SUFFIX


def value_counts(df: DataFrame, cols: list[str], drop_nulls: bool = False) -> DataFrame:
    """(column_name, value, frequency) for every distinct value of each column."""
    pairs = df.select(*[quoted(c).cast("string").alias(c) for c in cols]).unpivot(
        ids=[], values=cols, variableColumnName="column_name", valueColumnName="value")
    if drop_nulls:
        pairs = pairs.where(F.col("value").isNotNull())
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))


WINDOW_MAX_VALUES = 1_000_000
"""Largest dictionary ranked by one window task; larger ones are ranked across range partitions."""


def rank_dictionary(counts: DataFrame, largest: int | None = None) -> DataFrame:
    """Add category_index to (column_name, value, frequency, ...): frequency descending, then value.

    A NULL value comes last, so its index is the number of other values.

    A window per column ranks dictionaries of up to ``WINDOW_MAX_VALUES``
    values in one task each. When ``largest`` (the biggest column's number of
    values) exceeds that, each value's index is the count of values ranked
    before it, computed as a distributed prefix sum over range partitions.
    """
    order = [F.col("value").isNull().alias("n"), (-F.col("frequency")).alias("f"), F.col("value").alias("v")]
    if largest is None or largest <= WINDOW_MAX_VALUES:
        window = Window.partitionBy("column_name").orderBy(*order)
        return counts.withColumn("category_index", (F.row_number().over(window) - 1).cast("double"))
    keyed = counts.withColumn("__order", F.struct(*order)).withColumn("__one", F.lit(1))
    ranked = prefix_sums(keyed, ["column_name"], "__order", ["__one"])
    return ranked.select(*counts.columns, F.col("below___one").cast("double").alias("category_index"))


@dataclass
class CategoryDictionary:
    """A fitted encoding: the dictionary table and the number of values per column."""

    columns: list[str]
    dictionary: DataFrame
    sizes: dict[str, int]
    invalid: str = "keep"
    broadcast_max_values: int = BROADCAST_MAX_VALUES

    def transform(self, df: DataFrame, invalid: str | None = None) -> DataFrame:
        """Add ``<column>_index`` for every fitted column.

        ``keep`` gives an unseen or NULL value the index equal to the number of
        known values; ``skip`` drops such rows; ``error`` fails the job.
        """
        mode = invalid or self.invalid
        if mode not in INVALID_MODES:
            raise ValueError(f"invalid must be one of {INVALID_MODES}")
        carried = self.carried_values()
        labels = self.labels(carried)
        out = df.drop(*[index_name(c) for c in self.columns])
        # one single-column model per column: the multi-column model gives every
        # column the first column's label count as its index for unseen values
        for c in self.columns:
            whole = carried[c] == self.sizes.get(c, 0)
            model = StringIndexerModel.from_labels(labels[c], inputCol=c, outputCol=index_name(c),
                                                   handleInvalid=mode if whole else "keep")
            out = model.transform(out).withMetadata(index_name(c), {})
            if not whole:
                out = self._index_rare(out, c, carried[c], mode)
        return out

    def carried_values(self) -> dict[str, int]:
        """How many values of each column travel with the tasks: all of small columns, an equal share of others."""
        carried, left = {}, self.broadcast_max_values
        by_size = sorted(self.columns, key=lambda c: self.sizes.get(c, 0))
        for i, c in enumerate(by_size):
            carried[c] = min(self.sizes.get(c, 0), left // (len(by_size) - i))
            left -= carried[c]
        return carried

    def _index_rare(self, df: DataFrame, column: str, carried: int, mode: str) -> DataFrame:
        """Replace the index ``carried``, which stands for all values that are not carried, by the value's own.

        Rows that need no lookup have a NULL key and are spread by a hash of the row.
        """
        target, value = index_name(column), quoted(column).cast("string")
        index = quoted(target)
        row = [quoted(f.name) for f in df.schema if isinstance(f.dataType, AtomicType)]
        sought = (index == carried) & value.isNotNull()
        lookup = (self.dictionary.where((F.col("column_name") == column) & (F.col("category_index") >= carried))
                  .select(F.col("value").alias("__value"), F.xxhash64("value").alias("__place"),
                          F.col("category_index").alias("__index")))
        joined = df.join(lookup, (F.when(sought, value) == F.col("__value"))
                         & (F.when(sought, F.xxhash64(value)).otherwise(F.xxhash64(*row)) == F.col("__place")), "left")
        found = F.when(index < carried, index).otherwise(F.col("__index"))
        if mode == "keep":
            found = F.coalesce(found, F.lit(float(self.sizes[column])))
        elif mode == "error":
            found = F.coalesce(found, F.raise_error(F.concat(
                F.lit(f"unseen or NULL value in {column}: "), F.coalesce(value, F.lit("NULL")))).cast("double"))
        else:
            joined = joined.where(found.isNotNull())
        return joined.select(*[quoted(c) for c in df.columns if c != target], found.alias(target))

    def labels(self, carried: dict[str, int]) -> dict[str, list[str]]:
        """The first ``carried[column]`` values of each column in index order."""
        if not hasattr(self, "_labels"):
            self._labels = {}
        missing = [c for c in carried if len(self._labels.get(c, [])) != carried[c]]
        if missing:
            wanted = F.lit(False)
            for c in missing:
                wanted |= (F.col("column_name") == c) & (F.col("category_index") < carried[c])
            grouped: dict[str, list[tuple[float, str]]] = {c: [] for c in missing}
            for r in self.dictionary.where(wanted).select("column_name", "value", "category_index").collect():
                grouped[r["column_name"]].append((r["category_index"], r["value"]))
            for c in missing:
                self._labels[c] = [v for _, v in sorted(grouped[c])]
        return {c: self._labels.get(c, []) for c in carried}

    def save(self, path: str) -> None:
        """Write the dictionary to ``path``, which must not exist."""
        self.dictionary.write.mode("errorifexists").parquet(path)


def load_categories(spark: SparkSession, path: str) -> CategoryDictionary:
    """The encoding that ``CategoryDictionary.save`` wrote."""
    dictionary = spark.read.parquet(path)
    sizes = {r["column_name"]: r["count"] for r in dictionary.groupBy("column_name").count().collect()}
    return CategoryDictionary(sorted(sizes), dictionary, sizes)


def fit_categories(df: DataFrame, cols: list[str], invalid: str = "keep",
                   broadcast_max_values: int = BROADCAST_MAX_VALUES) -> CategoryDictionary:
    """Fit a category dictionary on ``cols`` of ``df``.

    NULL is not a value: in every mode the dictionary is fitted on non-NULL
    values. The dictionary is cached, and the per-column sizes (one small row
    per column) are the only thing collected to the driver.
    """
    if invalid not in INVALID_MODES:
        raise ValueError(f"invalid must be one of {INVALID_MODES}")
    if not cols:
        empty = df.sparkSession.createDataFrame(
            [], "column_name string, value string, frequency bigint, category_index double")
        return CategoryDictionary([], empty, {}, invalid, broadcast_max_values)
    counts = value_counts(df, cols, drop_nulls=True).cache()
    sizes = {r["column_name"]: int(r["n"]) for r in
             counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    dictionary = rank_dictionary(counts, max(sizes.values(), default=0)).cache()
    dictionary.count()
    counts.unpersist()
    return CategoryDictionary(list(cols), dictionary, sizes, invalid, broadcast_max_values)


def index_categories(df: DataFrame, cols: list[str], invalid: str = "keep",
                     fit_on: DataFrame | None = None) -> DataFrame:
    """Add ``<column>_index`` for each of ``cols``, fitted on ``fit_on`` (default: ``df``)."""
    encoding = fit_categories(fit_on if fit_on is not None else df, cols, invalid)
    return encoding.transform(df)


def assemble_features(df: DataFrame, cols: list[str], output: str = "features",
                      handle_invalid: str = "error") -> DataFrame:
    """Pack ``cols`` into one MLlib vector column, in the given order.

    With ``handle_invalid='error'`` a NULL or NaN element fails the job.
    """
    assembler = VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid=handle_invalid)
    return assembler.transform(df)


def features_as_array(df: DataFrame, column: str = "features") -> DataFrame:
    """Replace a vector column by an ``array<double>`` column."""
    return df.withColumn(column, vector_to_array(F.col(column)))


@dataclass
class FeatureEncoder:
    """A fitted encoding of a table: category indices, then one vector of features in order.

    Fitted once (for instance on training rows) and applied to any table with
    the same columns; unseen text values get their own index (``keep``).
    """

    categories: CategoryDictionary
    features: list[str]
    output: str = "features"

    def transform(self, df: DataFrame) -> DataFrame:
        indexed = self.categories.transform(df)
        return assemble_features(indexed, self.features, self.output)


def fit_encoder(df: DataFrame, categorical: list[str], numeric: list[str], output: str = "features",
                invalid: str = "keep") -> FeatureEncoder:
    """Fit category indices on ``df``; the vector holds the indices, then the numeric columns."""
    categories = fit_categories(df, categorical, invalid)
    return FeatureEncoder(categories, [index_name(c) for c in categorical] + list(numeric), output)
