"""Feature scoring jobs: which flight features separate cancelled flights from the rest.

Fisher, MAD and class-gap scores rank the numeric columns; chi-square and
correlation also rank the text columns through their category indices
(reported as ``<name>_index``). The record key is never a feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean as C
from ..operators import encode as E
from ..operators import profile as P
from ..operators import selection as S
from ..operators.history import recent_rates
from ..session import fresh_output_dir
from ..sources import files, tables
from . import flights as FL

TOP_K = 30


def encoded(prep: FL.Prepared, categorical: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """The prepared table with ``<S>_index`` columns, and the index column names."""
    cols = prep.categorical if categorical is None else categorical
    encoding = E.fit_categories(prep.df, cols)
    return encoding.transform(prep.df), [E.index_name(c) for c in cols]


def class_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample variance of each numeric feature within each class."""
    prep = FL.labelled(spark, folder)
    return S.class_moments(prep.df, FL.LABEL, prep.numeric)


def fisher_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fisher score of each numeric feature, best first."""
    prep = FL.labelled(spark, folder)
    return S.fisher_scores(prep.df, FL.LABEL, prep.numeric)


def mad_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute difference between each numeric feature and the label, largest first."""
    prep = FL.labelled(spark, folder)
    return S.mad_scores(prep.df, FL.LABEL, prep.numeric)


def class_gap_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute gap between the class means of each numeric feature."""
    prep = FL.labelled(spark, folder)
    return S.class_gap_scores(prep.df, FL.LABEL, prep.numeric)


def _write_ranking(spark: SparkSession, ranking: DataFrame, name: str, target: str | None) -> DataFrame:
    path = target or fresh_output_dir(spark, name)
    ranking.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def fisher_score_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rank numeric features by Fisher score and write the ranking."""
    return _write_ranking(spark, fisher_scores(spark, folder), "fisher_scores", target)


def mad_score_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rank numeric features by mean absolute difference and write the ranking."""
    return _write_ranking(spark, mad_scores(spark, folder), "mad_scores", target)


def label_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every encoded feature with the label, ranked by |r|."""
    prep = FL.labelled(spark, folder)
    return S.label_correlations(prep.df, FL.LABEL, prep.numeric, prep.categorical)


def label_correlations_nonredundant(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 30 features most correlated with the label, none redundant with a kept one."""
    prep = FL.labelled(spark, folder)
    df, index_cols = encoded(prep)
    return S.label_correlations_nonredundant(df, FL.LABEL, index_cols + prep.numeric,
                                             k=TOP_K, threshold=0.9)


def matrix_columns(prep: FL.Prepared) -> tuple[DataFrame, list[str]]:
    df, index_cols = encoded(prep)
    return df, index_cols + prep.numeric + [FL.LABEL]


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r for every ordered pair of encoded features, the label included."""
    prep = FL.labelled(spark, folder)
    df, cols = matrix_columns(prep)
    return S.correlation_pairs(df, cols)


def correlation_matrix_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the square correlation matrix and the 30 features most correlated with the label."""
    prep = FL.labelled(spark, folder)
    df, cols = matrix_columns(prep)
    pairs = S.correlation_pairs(df, cols).cache()
    root = target or fresh_output_dir(spark, "correlation")
    files.write_csv(S.correlation_square(pairs, cols), f"{root}/matrix")
    top = (pairs.where((F.col("feature_b") == FL.LABEL) & (F.col("feature_a") != FL.LABEL)
                       & F.col("correlation").isNotNull())
           .select(F.col("feature_a").alias("feature"), "correlation",
                   F.abs("correlation").alias("abs_correlation"))
           .orderBy(F.col("abs_correlation").desc(), F.col("feature").asc()).limit(TOP_K))
    top.write.mode("errorifexists").parquet(f"{root}/top")
    result = spark.read.parquet(f"{root}/top")
    pairs.unpersist()
    return result


def _chi_scores(prep: FL.Prepared) -> DataFrame:
    return S.chi_square_scores(prep.df, FL.LABEL, prep.categorical, prep.numeric)


def chi_square_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square independence test of every feature against the label."""
    prep = FL.labelled(spark, folder)
    return _chi_scores(prep).select("feature", "statistic", "dof", "p_value")


def chi_square_select(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 features with the smallest chi-square p-value (ties: earlier position)."""
    prep = FL.labelled(spark, folder)
    chosen = S.chi_square_select(_chi_scores(prep), TOP_K, "p_value")
    return chosen.select("feature", "position", "rank", "statistic", "dof", "p_value")


def chi_square_select_by_statistic(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 features with the largest chi-square statistic."""
    prep = FL.labelled(spark, folder)
    chosen = S.chi_square_select(_chi_scores(prep), TOP_K, "statistic")
    return chosen.select("feature", "position", "rank", "statistic", "dof", "p_value")


def chi_square_selection_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Pick 30 features by chi-square p-value and write their names, one per line, in vector order."""
    prep = FL.labelled(spark, folder)
    chosen = S.chi_square_select(_chi_scores(prep), TOP_K, "p_value").select("feature", "position").cache()
    path = target or fresh_output_dir(spark, "chi_square_selection")
    files.write_lines(chosen, path, "position", "feature")
    written = spark.read.text(path).select(F.col("value").alias("feature"))
    result = written.join(chosen, "feature").select("feature", "position")
    return result


def chi_square_reduced_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight's label and its values of the 30 features that chi-square selection keeps."""
    prep = FL.labelled(spark, folder)
    chosen = S.chi_square_select(_chi_scores(prep), TOP_K, "p_value").orderBy("position").select("feature")
    names = [r["feature"] for r in chosen.collect()]
    df, _ = encoded(prep, [c for c in prep.categorical if E.index_name(c) in names])
    values = F.array(*[C.quoted(n).cast("double") for n in names]).alias("selected_features")
    return df.select(FL.KEY, F.col(FL.LABEL).alias(FL.LABEL_OUTPUT), values)


def category_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled and other flights per value of every text column."""
    prep = FL.labelled(spark, folder)
    return S.category_class_counts(prep.df, FL.LABEL, prep.categorical)


def feature_ranking_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature's rank under chi-square, correlation, Fisher and MAD side by side."""
    prep = FL.labelled(spark, folder)
    chi = S.chi_square_select(_chi_scores(prep), None, "p_value").select(
        "feature", F.col("rank").alias("chi_rank"))
    corr = S.label_correlations(prep.df, FL.LABEL, prep.numeric, prep.categorical).select(
        "feature", F.col("rank").alias("corr_rank"))
    fisher = S.fisher_scores(prep.df, FL.LABEL, prep.numeric).select(
        "feature", F.col("rank").alias("fisher_rank"))
    mad = S.mad_scores(prep.df, FL.LABEL, prep.numeric).select(
        "feature", F.col("rank").alias("mad_rank"))
    return with_methods(chi.join(corr, "feature", "left").join(fisher, "feature", "left").join(mad, "feature", "left"))


def with_methods(ranks: DataFrame) -> DataFrame:
    """The four ranks of every feature, and how many of them are among the best 30."""
    columns = ["chi_rank", "corr_rank", "fisher_rank", "mad_rank"]
    methods = sum(F.when(F.col(r) <= TOP_K, 1).otherwise(0) for r in columns)
    return ranks.select("feature", *columns, methods.cast("int").alias("methods"))


def feature_health(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, NaNs and infinities of every raw feature, and whether it is constant once filled."""
    raw = FL.raw_flights(spark, folder)
    roles = FL.roles_of(raw)
    return P.feature_health(raw, roles.categorical, roles.numeric)


def recent_cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight's cancelled shares over the seven days before it, at its airports and airline.

    Flights of both periods count, each record once; a missing label counts as not cancelled.
    """
    columns = [FL.KEY, "FlightDate", "Origin", "Dest", "Operating_Airline", FL.LABEL]
    flights = (tables.flight_records(spark, folder).select(*columns)
               .unionByName(tables.later_flight_records(spark, folder).select(*columns)).dropDuplicates([FL.KEY]))
    by = {"origin_rate": "Origin", "dest_rate": "Dest", "airline_rate": "Operating_Airline"}
    return recent_rates(flights, "FlightDate", F.col(FL.LABEL), by).select(FL.KEY, *by)


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far every feature's distribution moved between the training year and the later flights."""
    before, after = FL.cleaned_flights(spark, folder), FL.cleaned_later_flights(spark, folder)
    roles = FL.roles_of(before)
    return P.feature_drift(before, after, roles.categorical, roles.numeric)


def null_leakage_scan(spark: SparkSession, folder: str) -> DataFrame:
    """For every raw column, its NULL share among cancelled and other flights, and a leak flag.

    The feed leaves post-flight columns NULL when a flight is cancelled, so
    filling NULLs with 0 turns them into a copy of the label. This scan runs
    on the raw table, before cleaning hides the NULLs, and flags such columns
    so they can be excluded from feature lists.
    """
    df = FL.raw_flights(spark, folder)
    labelled_df = C.encode_label(df, FL.LABEL, output="__label")
    cols = [c for c in df.columns if c not in (FL.KEY, FL.LABEL)]
    return S.null_rates_by_class(labelled_df, "__label", cols)
