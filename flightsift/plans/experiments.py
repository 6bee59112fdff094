"""Model jobs: fit, cross-validate and compare the six classifiers.

Every job starts from leak-free train and test tables (see ``datasets``):
features are clamped to finite values of at least 0 (naive Bayes needs
non-negative input, and all six models get the same input), logistic
regression trains with class weights from the training positive rate, and
the scores are evaluated with the exact ROC area (ties counting half) and the
class-1 confusion counts.

Training rows are cached for the duration of a job's fits and released
afterwards; the tables they come from are written Parquet, so a lost
executor recomputes from a short lineage.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keyed import keyed_uniform
from ..operators import clean as C
from ..operators import metrics as V
from ..operators import models as M
from ..operators import sampling as R
from ..operators import selection as S
from ..operators.clean import quoted
from ..operators.importance import permutation_importance
from ..session import fresh_output_dir
from ..sources import files
from . import datasets as D
from . import flights as FL
from . import scoring

LABEL = FL.LABEL_OUTPUT
WEIGHT = "weight"
FOLD = "fold"
ACTUALS_LIST = "with_actuals"
SCHEDULE_LIST = "schedule_place"
PREDICTION_OUTPUT = [FL.KEY, LABEL, "score", "prediction"]


@dataclass
class ModelInputs:
    train: DataFrame
    test: DataFrame
    features: list[str]
    cached: DataFrame

    def release(self) -> None:
        self.cached.unpersist()


def cached_inputs(train: DataFrame, test: DataFrame, features: list[str]) -> ModelInputs:
    """Cache training rows with their feature vectors, which every fit then reads as they are."""
    packed = M.with_vectors(train, features).persist(StorageLevel.MEMORY_AND_DISK)
    return ModelInputs(M.with_columns(packed, features), test, list(features), packed)


def model_inputs(data: D.Datasets, seed: int = FL.SEED, fits: int = M.FIT_PARALLELISM) -> ModelInputs:
    """Clamp features, add class weights and keyed folds to training rows; cache them.

    ``fits`` is the number of fits that will run at once on them.
    """
    train = C.clamp_finite(D.sized_for_fits(data.train, fits), data.features)
    train = R.class_weights(train, LABEL, WEIGHT)
    train = R.assign_folds(train, FL.KEY, seed, R.FOLDS, FOLD)
    return cached_inputs(train, C.clamp_finite(data.test, data.features), data.features)


def inputs_for_list(spark: SparkSession, folder: str, list_name: str = ACTUALS_LIST,
                    mode: str = "train_only", fits: int = M.FIT_PARALLELISM) -> ModelInputs:
    prep = FL.labelled(spark, folder)
    features = D.list_features(spark, folder, prep, list_name)
    return model_inputs(D.prepare_datasets(prep, features, mode, counted=True), fits=fits)


def fit_parallelism(inputs: ModelInputs) -> int:
    """Independent fits of one training table submitted at once."""
    return max(1, min(M.FIT_PARALLELISM, M.fit_budget(inputs.train, inputs.features)))


def weight_for(kind: str) -> str | None:
    return WEIGHT if kind == "logistic" else None


def fit_and_score(inputs: ModelInputs, kind: str, seed: int = FL.SEED) -> DataFrame:
    """Fit one classifier on the training rows and score the test rows."""
    model = M.fit_classifier(inputs.train, kind, inputs.features, LABEL, weight_for(kind), seed)
    return M.predict(model, inputs.test, kind, keep=[FL.KEY, LABEL])


def _fit_query(kind: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        inputs = inputs_for_list(spark, folder, fits=1)
        scored = fit_and_score(inputs, kind)
        path = fresh_output_dir(spark, f"scores-{kind}")
        scored.select(*PREDICTION_OUTPUT).write.parquet(path)
        inputs.release()
        return spark.read.parquet(path)
    run.__name__ = f"fit_{kind}"
    run.__doc__ = (f"Train {M.CLASSIFIER_NAMES[kind]} on the oversampled training flights of list "
                   f"'{ACTUALS_LIST}' and score the test flights.")
    return run


fit_logistic_regression = _fit_query("logistic")
fit_decision_tree = _fit_query("tree")
fit_random_forest = _fit_query("forest")
fit_gbt = _fit_query("gbt")
fit_linear_svc = _fit_query("svc")


def fit_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Closed-form multinomial naive Bayes parameters from the oversampled training flights."""
    inputs = inputs_for_list(spark, folder)
    params = M.naive_bayes_parameters(inputs.train, inputs.features, LABEL)
    path = fresh_output_dir(spark, "naive_bayes")
    params.write.parquet(path)
    inputs.release()
    return spark.read.parquet(path).orderBy("label", "position").select(
        "label", "feature", "log_prior", "log_weight")


def naive_bayes_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Exact class-1 probabilities of the test flights under the closed-form naive Bayes model."""
    inputs = inputs_for_list(spark, folder)
    params = [r.asDict() for r in M.naive_bayes_parameters(inputs.train, inputs.features, LABEL).collect()]
    raw, score = M.naive_bayes_score(params, inputs.features)
    scored = inputs.test.select(FL.KEY, LABEL, raw.alias("raw_score"), score.alias("score"))
    inputs.release()
    return scored.withColumn("prediction", F.when(F.col("score") > 0.5, 1).otherwise(0))


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold AUC of each classifier on training flights, folds keyed by record; then a refit."""
    inputs = inputs_for_list(spark, folder)
    found = M.cross_validate_all(inputs.train, M.KINDS, inputs.features, LABEL, FOLD, WEIGHT)
    inputs.release()
    folds = [cv.folds.select(F.lit(M.CLASSIFIER_NAMES[kind]).alias("classifier"), "fold", "rows_held_out", "auc")
             for kind, cv in found.items()]
    return reduce(DataFrame.unionByName, folds)


def evaluate(scored: DataFrame, group: dict[str, str]) -> DataFrame:
    """Metrics of one scored test table, tagged with ``group`` columns."""
    tagged = scored.select(*[F.lit(v).alias(k) for k, v in group.items()], LABEL, "score", "prediction")
    return V.binary_report(tagged, list(group), LABEL, "score", "prediction")


def train_evaluate_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Cross-validate and refit six classifiers, score the test flights, write confusion and metric tables."""
    return train_and_evaluate(inputs_for_list(spark, folder), target or fresh_output_dir(spark, "train_evaluate"))


def train_and_evaluate(inputs: ModelInputs, root: str) -> DataFrame:
    """The metric table of all classifiers, written under ``root`` with their confusion tables, overwriting."""
    spark = inputs.train.sparkSession
    metrics, _ = M.compare_classifiers(inputs.train, inputs.test, inputs.features, LABEL, M.KINDS,
                                       weight=WEIGHT, fold_col=FOLD)
    metrics.write.mode("overwrite").parquet(f"{root}/metrics")
    written = spark.read.parquet(f"{root}/metrics")
    for kind in M.KINDS:
        name = M.CLASSIFIER_NAMES[kind]
        written.where(F.col("classifier") == name).select("tp", "fp", "fn", "tn") \
            .write.mode("overwrite").parquet(f"{root}/confusion/{kind}")
    inputs.release()
    return written


def experiment_from_csv(spark: SparkSession, source: str, target: str) -> DataFrame:
    """From a headed CSV export to the metric table; each stage reads what the one before it wrote.

    Cleans the export, keeps the 30 features with the smallest chi-square
    p-values, oversamples and splits, then trains and evaluates. The cleaned
    table, the feature names and the train and test tables must not exist yet
    under ``target``; reports are overwritten.
    """
    C.clean(files.read_csv(spark, source)).write.mode("errorifexists").parquet(f"{target}/cleaned")
    prep = FL.labelled_frame(spark.read.parquet(f"{target}/cleaned"))
    scores = S.chi_square_scores(prep.df, FL.LABEL, prep.categorical, prep.numeric)
    files.write_lines(S.chi_square_select(scores, scoring.TOP_K), f"{target}/features", "position", "feature")
    features = [r["value"] for r in spark.read.text(f"{target}/features").collect()]
    data = D.prepare_datasets(prep, features, "before_split", target=f"{target}/datasets")
    return train_and_evaluate(model_inputs(data), f"{target}/evaluation")


def train_evaluate_job_by_list(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Cross-validated and test metrics of six classifiers for every usable feature list, on one split."""
    prep = FL.labelled(spark, folder)
    root = target or fresh_output_dir(spark, "train_evaluate_by_list")
    rows = []
    for list_name, features in D.usable_lists(spark, folder, prep).items():
        if not features:
            continue
        inputs = model_inputs(D.prepare_datasets(prep, features, counted=True))
        found = M.cross_validate_all(inputs.train, M.KINDS, inputs.features, LABEL, FOLD, WEIGHT)
        scored = M.score_all({kind: cv.model for kind, cv in found.items()}, inputs.test, LABEL)
        cv_auc = {M.CLASSIFIER_NAMES[kind]: cv.grid_scores[0][1] for kind, cv in found.items()}
        report = V.binary_report(scored, ["classifier"], LABEL, "score", "prediction").collect()  # a row per classifier
        rows += [{**r.asDict(), "list_name": list_name, "cv_auc": cv_auc[r["classifier"]]} for r in report]
        inputs.release()
    schema = ("list_name string, classifier string, cv_auc double, auc double, accuracy double, precision double, "
              "recall double, f1 double, tp bigint, fp bigint, fn bigint, tn bigint")
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/metrics")
    return spark.read.parquet(f"{root}/metrics")


def later_period_evaluation_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Test metrics within the training year and for each later month, for both preparation orders."""
    prep = FL.labelled(spark, folder)
    later = FL.labelled_frame(FL.cleaned_later_flights(spark, folder)).df
    features = D.list_features(spark, folder, prep, SCHEDULE_LIST)
    root = target or fresh_output_dir(spark, "later_periods")
    parts = []
    for mode in D.MODES:
        encoding = D.fit_encoding(prep, features, mode)
        data = D.prepare_datasets(prep, features, mode, encoding=encoding, counted=True)
        inputs = model_inputs(data)
        month = F.date_format("FlightDate", "yyyy-MM").alias("period")
        months = encoding.transform(later).select(month, *features, F.col(FL.LABEL).alias(LABEL))
        test = data.test.select(F.lit("test").alias("period"), *features, LABEL)
        periods = fresh_output_dir(spark, f"periods-{mode}")
        C.clamp_finite(test.unionByName(months), features).write.parquet(periods)
        def run(kind, mode=mode, inputs=inputs, periods=periods):
            def task():
                model = M.fit_classifier(inputs.train, kind, inputs.features, LABEL, weight_for(kind))
                scored = M.predict(model, spark.read.parquet(periods), kind, keep=["period", LABEL])
                report = V.binary_report(scored, ["period"], LABEL, "score", "prediction")
                return report.select(
                    F.lit(mode).alias("mode"), F.lit(M.CLASSIFIER_NAMES[kind]).alias("classifier"), "period",
                    (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("flights"),
                    (F.col("tp") + F.col("fn")).alias("cancelled"), "auc", "precision", "recall")
            return task
        reports = M.run_parallel([run(kind) for kind in M.KINDS], fit_parallelism(inputs))
        reduce(DataFrame.unionByName, reports).write.mode("overwrite").parquet(f"{root}/{mode}")
        parts.append(spark.read.parquet(f"{root}/{mode}"))
        inputs.release()
    return parts[0].unionByName(parts[1])


def _auc_of(inputs: ModelInputs, kind: str) -> DataFrame:
    scored = fit_and_score(inputs, kind)
    return V.roc_auc(scored.withColumn("classifier", F.lit(M.CLASSIFIER_NAMES[kind])),
                     ["classifier"], LABEL, "score")


def leakage_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Test AUC of each classifier with post-flight columns versus schedule-only columns."""
    root = fresh_output_dir(spark, "leakage_ablation")
    results = {}
    for list_name in (ACTUALS_LIST, SCHEDULE_LIST):
        inputs = inputs_for_list(spark, folder, list_name)
        def run(kind, list_name=list_name, inputs=inputs):
            def task():
                path = f"{root}/{list_name}/{kind}"
                _auc_of(inputs, kind).write.parquet(path)
                return spark.read.parquet(path)
            return task
        parts = M.run_parallel([run(kind) for kind in M.KINDS], fit_parallelism(inputs))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        out.write.parquet(f"{root}/{list_name}/all")
        inputs.release()
        results[list_name] = spark.read.parquet(f"{root}/{list_name}/all")
    actual = results[ACTUALS_LIST].select("classifier", F.col("auc").alias("auc_with_actuals"))
    sched = results[SCHEDULE_LIST].select("classifier", F.col("auc").alias("auc_schedule_only"))
    return actual.join(sched, "classifier", "full")


def duplicate_leakage_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Test metrics when oversampling precedes the split versus training rows only."""
    root = fresh_output_dir(spark, "duplicate_leakage")
    parts = []
    for mode in D.MODES:
        inputs = inputs_for_list(spark, folder, ACTUALS_LIST, mode)
        test_rows = inputs.test.agg(F.count(F.lit(1))).scalar()
        positive_share = inputs.test.agg(F.avg(F.col(LABEL).cast("double"))).scalar()
        def run(kind, mode=mode, inputs=inputs):
            def task():
                scored = fit_and_score(inputs, kind)
                report = evaluate(scored, {"mode": mode, "classifier": M.CLASSIFIER_NAMES[kind]})
                path = f"{root}/{mode}/{kind}"
                report.select("mode", "classifier", "auc", "precision", "recall").write.parquet(path)
                return spark.read.parquet(path)
            return task
        for part in M.run_parallel([run(kind) for kind in M.KINDS], fit_parallelism(inputs)):
            parts.append(part.withColumns({"test_rows": test_rows,
                                           "test_positive_share": positive_share}))
        inputs.release()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("mode", "classifier", "test_rows", "test_positive_share", "auc", "precision", "recall")


SELECTORS = ("chi_square", "correlation", "fisher", "mad")


def select_features(prep: FL.Prepared, selector: str, k: int = scoring.TOP_K) -> list[str]:
    """The ``k`` best features of one selector on ``prep``, as projectable names."""
    df = prep.df
    if selector == "chi_square":
        ranked = S.chi_square_select(S.chi_square_scores(df, FL.LABEL, prep.categorical, prep.numeric),
                                     k, "p_value")
    elif selector == "correlation":
        ranked = S.label_correlations(df, FL.LABEL, prep.numeric, prep.categorical).where(F.col("rank") <= k)
    elif selector == "fisher":
        ranked = S.fisher_scores(df, FL.LABEL, prep.numeric).where(F.col("rank") <= k)
    elif selector == "mad":
        ranked = S.mad_scores(df, FL.LABEL, prep.numeric).where(F.col("rank") <= k)
    else:
        raise ValueError(f"unknown selector {selector!r}")
    return [r["feature"] for r in ranked.orderBy("rank").select("feature").collect()]


def compare_selectors_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Four selectors x six classifiers on one shared keyed split; one metric row each.

    The split is encoded and written once with every feature that any selector
    picks; each selector's fits read only their own columns of it. One pass
    evaluates all 24 classifiers. The comparison must not exist under ``target``.
    """
    prep = FL.labelled(spark, folder)
    train_rows, _ = R.train_test_split(prep.df, key=FL.KEY, seed=FL.SEED)
    train_prep = FL.Prepared(train_rows, prep.categorical, prep.numeric)
    chosen = {selector: select_features(train_prep, selector) for selector in SELECTORS}
    data = D.prepare_datasets(prep, list(dict.fromkeys(f for features in chosen.values() for f in features)), counted=True)
    scored = []
    for selector, features in chosen.items():
        columns = [FL.KEY, *features, LABEL]
        inputs = model_inputs(D.Datasets(data.train.select(*columns, R.COPIES), data.test.select(*columns), features, data.path))
        models = M.fit_all(inputs.train, features, LABEL, M.KINDS, WEIGHT)
        scored.append(M.score_all(models, inputs.test, LABEL).withColumn("selector", F.lit(selector)))
        inputs.release()
    report = V.binary_report(reduce(DataFrame.unionByName, scored), ["selector", "classifier"], LABEL, "score", "prediction")
    path = f"{target or fresh_output_dir(spark, 'compare_selectors')}/comparison"
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


GRIDS = {
    "logistic": {"regParam": [0.0, 0.01]},
    "tree": {"maxDepth": [3, 5]},
    "forest": {"numTrees": [10, 20]},
    "gbt": {"maxDepth": [3, 5]},
    "naive_bayes": {"smoothing": [0.5, 1.0]},
    "svc": {"regParam": [0.0, 0.01]},
}
"""A small grid per classifier around MLlib's defaults."""


def grid_search_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Tune each classifier over a small grid with keyed five-fold CV, refit the best, score test."""
    inputs = inputs_for_list(spark, folder)
    found = M.cross_validate_all(inputs.train, M.KINDS, inputs.features, LABEL, FOLD, WEIGHT, grids=GRIDS)
    inputs.release()
    scored = M.score_all({kind: cv.model for kind, cv in found.items()}, inputs.test, LABEL)
    rows = [(M.CLASSIFIER_NAMES[kind], ", ".join(f"{k}={v}" for k, v in sorted(cv.best_params.items())),
             max((auc for _, auc in cv.grid_scores if auc is not None), default=None)) for kind, cv in found.items()]
    tuned = spark.createDataFrame(rows, "classifier string, best_params string, cv_auc double")
    auc = V.roc_auc(scored, ["classifier"], LABEL, "score").select("classifier", F.col("auc").alias("test_auc"))
    return tuned.join(auc, "classifier", "left")


def learning_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test AUC of each classifier for 10%, 30% and all of the training flights.

    A gap between the two shows overfitting; a test AUC that still rises shows
    that more flights would help. Flights are kept by their record key, so a
    smaller share is part of every larger one. Categories are fitted and rows
    oversampled within the share.
    """
    prep = FL.labelled(spark, folder)
    features = D.list_features(spark, folder, prep, SCHEDULE_LIST)
    train, test = R.train_test_split(prep.df, key=FL.KEY, seed=FL.SEED)
    scored = []
    for percent in (10, 30, 100):
        kept = train.where(keyed_uniform("curve", FL.SEED, quoted(FL.KEY)) < percent / 100)
        encoding = D.fit_encoding(FL.Prepared(kept, prep.categorical, prep.numeric), features, "before_split")
        sides = kept.withColumn("side", F.lit("train")).unionByName(test.withColumn("side", F.lit("test")))
        plain = encoding.transform(sides).select("side", FL.KEY, *features, F.col(FL.LABEL).alias(LABEL))
        path = fresh_output_dir(spark, f"learning-curve-{percent}")
        plain.write.parquet(path)
        plain = spark.read.parquet(path)
        shown = plain.where("side = 'train'").drop("side")
        classes = shown.select(LABEL).distinct().count()
        if classes == 2:
            inputs = model_inputs(D.Datasets(R.oversample_counted(shown, LABEL, FL.KEY, FL.SEED), shown, features, path))
            models = M.fit_all(inputs.train, features, LABEL, M.KINDS, WEIGHT)
            found = M.score_all(models, C.clamp_finite(plain, features), LABEL, keep=["side"])
            inputs.release()
        else:  # nothing to learn from; the flights are still counted
            names = F.array(*map(F.lit, M.CLASSIFIER_NAMES.values()))
            found = plain.select("side", LABEL, F.lit(None).cast("double").alias("score"), F.explode(names).alias("classifier"))
        scored.append(found.select("classifier", F.lit(percent).alias("percent"), "side", LABEL, "score"))
    everything = reduce(DataFrame.unionByName, scored)
    group = ["classifier", "percent"]
    auc = V.roc_auc(everything, [*group, "side"], LABEL, "score")
    of = lambda side: F.max(F.when(F.col("side") == side, F.col("auc"))).alias(f"{side}_auc")
    flights = everything.groupBy(*group).agg(F.count_if(F.col("side") == "train").alias("train_flights"))
    return flights.join(auc.groupBy(*group).agg(of("train"), of("test")), group, "left") \
        .select("classifier", "percent", "train_flights", "train_auc", "test_auc")


def feature_importance_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """How far each classifier's test AUC falls when one schedule feature's values are shuffled among the flights."""
    inputs = inputs_for_list(spark, folder, SCHEDULE_LIST)
    models = M.fit_all(inputs.train, inputs.features, LABEL, M.KINDS, WEIGHT)
    inputs.release()
    path = f"{target or fresh_output_dir(spark, 'feature_importance')}/importance"
    permutation_importance(models, inputs.test, inputs.features, LABEL, FL.KEY, FL.SEED).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
