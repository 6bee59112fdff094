"""Encoding jobs: category dictionaries, category indices and feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean as C
from ..operators import encode as E
from ..operators import sampling as R
from . import flights as FL


def _index_output(df: DataFrame, categorical: list[str]) -> DataFrame:
    return df.select(FL.KEY, *[E.index_name(c) for c in categorical])


def category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct value of each text column of the cleaned flights, with frequency and index."""
    df = FL.cleaned_flights(spark, folder)
    categorical = FL.roles_of(df).categorical
    return E.fit_categories(df, categorical).dictionary.select(
        "column_name", "value", "frequency", "category_index")


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Each text column of the cleaned flights replaced by its category index."""
    df = FL.cleaned_flights(spark, folder)
    categorical = FL.roles_of(df).categorical
    return _index_output(E.index_categories(df, categorical), categorical)


def index_categories_skip_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Index the unfilled text columns, dropping rows with a NULL text value."""
    df = C.drop_stray_columns(FL.raw_flights(spark, folder))
    categorical = FL.roles_of(df).categorical
    return _index_output(E.index_categories(df, categorical, invalid="skip"), categorical)


def apply_encoder_keep_unseen(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the encoding on training flights and index the test flights, unseen values kept."""
    df = FL.cleaned_flights(spark, folder)
    categorical = FL.roles_of(df).categorical
    train, test = R.train_test_split(df, key=FL.KEY, seed=FL.SEED)
    encoding = E.fit_categories(train, categorical, invalid="keep")
    return _index_output(encoding.transform(test), categorical)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Indices of the text columns, then every numeric feature, as one array per row."""
    df = FL.cleaned_flights(spark, folder)
    roles = FL.roles_of(df)
    clamped = C.clamp_non_negative(df, roles.numeric)
    indexed = E.index_categories(clamped, roles.categorical)
    cols = [E.index_name(c) for c in roles.categorical] + roles.numeric
    vectors = E.assemble_features(indexed.select(FL.KEY, *[F.col(c).cast("double") for c in cols]),
                                  cols, output="features")
    return E.features_as_array(vectors.select(FL.KEY, "features"))
