"""Training and prediction with MLlib's distributed learners.

Six binary classifiers with MLlib's defaults and fixed seeds:

==================  ==========================================================
``logistic``        LogisticRegression, 100 iterations, no regularisation,
                    trained with class weights
``tree``            DecisionTreeClassifier, Gini, depth 5, 32 bins
``forest``          RandomForestClassifier, 20 bootstrapped trees, depth 5
``gbt``             GBTClassifier, 20 rounds, step 0.1, depth 5, logistic loss
``naive_bayes``     multinomial NaiveBayes, smoothing 1 (needs non-negative input)
``svc``             LinearSVC, 100 iterations, no regularisation, margin scores
==================  ==========================================================

Category indices enter the trees as ordered numbers: the feature vector
carries no categorical metadata. Scores are scalar columns: ``score`` is the
class-1 probability (the class-1 margin for ``svc``), ``raw_score`` the
class-1 raw output and ``prediction`` an int.

Training rows can bring their feature vectors along (``with_vectors``). The
learners read their input several times before they iterate, and packing some
thirty columns into a vector costs more than the rest of such a pass.

Training rows may hold equal copies once, with their number in the column
``sampling.COPIES``. A row then weighs as much as its copies, which gives the
learners the same objective in passes over fewer rows. The random forest alone
gets every copy by itself, since it draws its samples from them.

Naive Bayes also has a closed form (``naive_bayes_parameters``), computed with
one grouped aggregation, which makes its parameters checkable exactly.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, NaiveBayes, RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ..session import fresh_output_dir
from .clean import quoted
from .metrics import binary_report, roc_auc
from .sampling import COPIES, copies_of, repeated

SEED = 42
FEATURES = "features"
FIT_PARALLELISM = 6
"""Fits submitted at once by cross-validation and by the comparison jobs."""

KINDS = ("logistic", "tree", "forest", "gbt", "naive_bayes", "svc")
CLASSIFIER_NAMES = {
    "logistic": "LogisticRegression",
    "tree": "DecisionTreeClassifier",
    "forest": "RandomForestClassifier",
    "gbt": "GBTClassifier",
    "naive_bayes": "NaiveBayes",
    "svc": "LinearSVC",
}


def make_classifier(kind: str, label: str, weight: str | None = None, seed: int = SEED,
                    **params):
    """An MLlib estimator with the package defaults; ``params`` override them."""
    common = {"featuresCol": FEATURES, "labelCol": label}
    if kind == "logistic":
        est = LogisticRegression(maxIter=100, regParam=0.0, **common)
    elif kind == "tree":
        est = DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, seed=seed, **common)
    elif kind == "forest":
        est = RandomForestClassifier(numTrees=20, maxDepth=5, maxBins=32, impurity="gini",
                                     featureSubsetStrategy="auto", seed=seed, **common)
    elif kind == "gbt":
        est = GBTClassifier(maxIter=20, stepSize=0.1, maxDepth=5, maxBins=32, lossType="logistic",
                            seed=seed, **common)
    elif kind == "naive_bayes":
        est = NaiveBayes(modelType="multinomial", smoothing=1.0, **common)
    elif kind == "svc":
        est = LinearSVC(maxIter=100, regParam=0.0, fitIntercept=True, **common)
    else:
        raise ValueError(f"unknown classifier kind {kind!r}; use one of {KINDS}")
    if weight:
        est.setWeightCol(weight)
    if params:
        est.setParams(**params)
    return est


def make_pipeline(kind: str, features: list[str], label: str, weight: str | None = None,
                  seed: int = SEED, **params) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="error")
    return Pipeline(stages=[assembler, make_classifier(kind, label, weight, seed, **params)])


def with_vectors(rows: DataFrame, features: list[str]) -> DataFrame:
    """``rows`` with ``features`` packed into the vector column ``FEATURES``, which takes their place.

    Cached in this form, rows are packed once for any number of fits.
    """
    packed = VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="error").transform(rows)
    return packed.drop(*features)


def with_columns(packed: DataFrame, features: list[str]) -> DataFrame:
    """The result of :func:`with_vectors` with ``features`` as columns again (doubles), beside the vector."""
    values = vector_to_array(F.col(FEATURES))
    return packed.select("*", *[values[i].alias(f) for i, f in enumerate(features)])


def fit_classifier(train: DataFrame, kind: str, features: list[str], label: str,
                   weight: str | None = None, seed: int = SEED, **params) -> PipelineModel:
    """Fit one classifier on ``train``; ``weight`` names a row-weight column (logistic only by default).

    If ``train`` has the column ``FEATURES``, it must hold the vectors of ``features``.
    """
    if kind == "forest":
        train = repeated(train)
    elif COPIES in train.columns:
        weighed = F.col(COPIES).cast("double")
        train, weight = train.withColumn(COPIES, weighed * quoted(weight) if weight else weighed), COPIES
    pipeline = make_pipeline(kind, features, label, weight, seed, **params)
    if FEATURES not in train.columns:
        return pipeline.fit(train)
    assembler, classifier = pipeline.getStages()
    return PipelineModel([assembler, classifier.fit(train)])


def predict(model: PipelineModel, df: DataFrame, kind: str, keep: list[str] | None = None) -> DataFrame:
    """Score ``df``: add ``score``, ``raw_score`` and int ``prediction``; keep the listed columns.

    ``prediction`` is 1 when the class-1 probability exceeds 0.5 (the margin
    exceeds 0 for ``svc``), the rule every classifier's own threshold follows.
    """
    out = (model.stages[-1] if FEATURES in df.columns else model).transform(df)
    raw = vector_to_array(F.col("rawPrediction"))[1]
    if kind == "svc":
        score, threshold = raw, 0.0
    else:
        score, threshold = vector_to_array(F.col("probability"))[1], 0.5
    cols = [quoted(c) for c in (keep if keep is not None else df.columns)]
    scored = out.select(*cols, score.alias("score"), raw.alias("raw_score"))
    return scored.withColumn("prediction", F.when(F.col("score") > threshold, 1).otherwise(0))


@dataclass
class CrossValidation:
    """Per-fold held-out results, every grid point's mean AUC and the refitted model."""

    folds: DataFrame
    model: PipelineModel
    best_params: dict
    grid_scores: list[tuple[dict, float | None]]


def expand_grid(grid: dict[str, list] | None) -> list[dict]:
    """Every combination of the listed parameter values ([{}] for no grid)."""
    maps = [{}]
    for name, values in (grid or {}).items():
        maps = [{**m, name: v} for m in maps for v in values]
    return maps


def fit_budget(train: DataFrame, features: list[str], limit: int = FIT_PARALLELISM * 3) -> int:
    """How many fits of ``train`` may run at once, at most ``limit``.

    Each iterative learner caches its own copy of the training instances. All
    copies together may take half of the storage memory that the session's
    executors (in local mode its only process) report.
    """
    context = train.sparkSession.sparkContext
    stores = context._jsc.sc().getExecutorMemoryStatus().values().toSeq()
    memory = sum(stores.apply(i)._1() for i in range(stores.size()))
    copy = max(1, train.count()) * (len(features) + 4) * 8 * 2
    return max(1, min(limit, memory // 2 // copy))


def run_parallel(tasks: list, parallelism: int) -> list:
    """Run independent Spark fits from a thread pool; results in task order.

    Each task submits its own jobs, so small iterative fits overlap instead of
    queueing behind each other's scheduling delays; on a cluster the jobs
    share executors under the session's scheduler.
    """
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def fit_all(train: DataFrame, features: list[str], label: str, kinds: tuple[str, ...] = KINDS, weight: str | None = None,
            seed: int = SEED, parallelism: int = FIT_PARALLELISM) -> dict[str, PipelineModel]:
    """Every classifier fitted on ``train``, as many at once as its size allows."""
    tasks = [lambda kind=kind: fit_classifier(train, kind, features, label, weight if kind == "logistic" else None, seed)
             for kind in kinds]
    return dict(zip(kinds, run_parallel(tasks, min(parallelism, fit_budget(train, features)))))


def cross_validate_all(train: DataFrame, kinds: tuple[str, ...], features: list[str], label: str, fold_col: str,
                       weight: str | None = None, seed: int = SEED, grids: dict[str, dict[str, list]] | None = None,
                       folds: int = 5, parallelism: int = FIT_PARALLELISM * 3) -> dict[str, CrossValidation]:
    """k-fold cross-validation of several classifiers on the folds in ``fold_col``, then refits on every row.

    Folds come from the data (for instance from the record key), so all copies
    of an oversampled record share a fold. For every classifier, grid point and
    fold, a model is fitted on the other folds and scores the held-out fold. All
    held-out scores go to one table, written once, and a single pass ranks them
    for the exact ROC area of each (ties counting half). The grid point with the
    best mean AUC is refitted on all training rows. Fits run concurrently within
    the fit budget; a refit that depends on no fold runs alongside them.
    ``weight`` applies to logistic regression only. Naive Bayes fits no fold: one
    pass over the rows gives the sums of which all its fold models consist.
    """
    spark = train.sparkSession
    root = fresh_output_dir(spark, "held_out_scores")
    grids = {kind: expand_grid((grids or {}).get(kind)) for kind in kinds}
    weights = {kind: weight if kind == "logistic" else None for kind in kinds}

    sums = fold_sums(train, features, label, fold_col) if "naive_bayes" in kinds else None

    def fold_task(kind: str, point: int, fold: int):
        def run():
            held_out, params = train.where(quoted(fold_col) == fold).withColumn(COPIES, copies_of(train)), grids[kind][point]
            if kind == "naive_bayes" and set(params) <= {"smoothing"}:
                model = naive_bayes_without_fold(sums, features, fold, **params)
                held_out = held_out.select(quoted(label), COPIES, naive_bayes_score(model, features)[1].alias("score"))
            else:
                model = fit_classifier(train.where(quoted(fold_col) != fold), kind, features, label, weights[kind], seed, **params)
                held_out = predict(model, held_out, kind, keep=[label, COPIES])
            held_out.select(quoted(label).cast("int").alias("label"), "score", COPIES).write.parquet(f"{root}/kind={kind}/point={point}/fold={fold}")
        return run

    def refit_task(kind: str, point: int = 0):
        return lambda: fit_classifier(train, kind, features, label, weights[kind], seed, **grids[kind][point])

    parallelism = min(parallelism, fit_budget(train, features, parallelism))
    plain = [kind for kind in kinds if len(grids[kind]) == 1]
    tasks = [refit_task(kind) for kind in plain]
    tasks += [fold_task(kind, point, f) for kind in kinds for point in range(len(grids[kind])) for f in range(folds)]
    models = dict(zip(plain, run_parallel(tasks, parallelism)))

    group = ["kind", "point", "fold"]
    scores = spark.read.schema(f"label int, score double, {COPIES} int, kind string, point int, fold int").parquet(root)
    found = {(r["kind"], r["point"], r["fold"]): (r["positives"] + r["negatives"], r["auc"])
             for r in roc_auc(scores, group, "label", "score").collect()}  # a row for each fit
    results = {kind: [[(f, *found.get((kind, point, f), (0, None))) for f in range(folds)] for point in range(len(grids[kind]))]
               for kind in kinds}

    def mean_auc(rows: list[tuple]) -> float | None:
        values = [auc for _, _, auc in rows if auc is not None]
        return sum(values) / len(values) if values else None

    means = {kind: [mean_auc(rows) for rows in results[kind]] for kind in kinds}
    best = {kind: max(range(len(m)), key=lambda i: -1.0 if m[i] is None else m[i]) for kind, m in means.items()}
    tuned = [kind for kind in kinds if kind not in models]
    models |= zip(tuned, run_parallel([refit_task(kind, best[kind]) for kind in tuned], parallelism))
    return {kind: CrossValidation(
        spark.createDataFrame(results[kind][best[kind]], "fold int, rows_held_out bigint, auc double"), models[kind],
        dict(grids[kind][best[kind]]), list(zip(grids[kind], means[kind]))) for kind in kinds}


def cross_validate(train: DataFrame, kind: str, features: list[str], label: str, fold_col: str,
                   weight: str | None = None, seed: int = SEED, grid: dict[str, list] | None = None,
                   folds: int = 5, parallelism: int = FIT_PARALLELISM) -> CrossValidation:
    """:func:`cross_validate_all` for one classifier."""
    return cross_validate_all(train, (kind,), features, label, fold_col, weight, seed, {kind: grid}, folds, parallelism)[kind]


def naive_bayes_parameters(train: DataFrame, features: list[str], label: str,
                           smoothing: float = 1.0) -> DataFrame:
    """(label, feature, position, log_prior, log_weight) of multinomial naive Bayes.

    ``log_prior = ln((n_c + s) / (n + 2 s))`` and
    ``log_weight = ln((S_cj + s) / (S_c + d s))`` with ``S_cj`` the sum of
    feature j over class-c rows and ``S_c`` the sum of all features over them.
    One grouped aggregation; the result has 2 x d rows, also when the training
    rows lack a class, whose counts and sums are then 0.
    """
    d = len(features)
    y, copies = quoted(label), copies_of(train)
    sums = train.groupBy(y.alias("label")).agg(
        F.sum(copies).alias("n_c"),
        *[F.struct(F.lit(i).alias("position"), F.sum(quoted(f).cast("double") * copies).alias("s"))
          .alias(f) for i, f in enumerate(features)])
    seen = sums.unpivot(ids=["label", "n_c"], values=list(features), variableColumnName="feature",
                        valueColumnName="__s")
    both = train.sparkSession.createDataFrame(
        [(c, f, i) for c in (0, 1) for i, f in enumerate(features)], "label int, feature string, position int")
    found = seen.select(F.col("label").cast("int").alias("label"), "feature", "n_c", F.col("__s.s").alias("s_cj"))
    long = both.join(F.broadcast(found), ["label", "feature"], "left").fillna(0, ["n_c", "s_cj"])
    class_totals = long.groupBy("label", "n_c").agg(F.sum("s_cj").alias("s_c"))
    n_total = class_totals.agg(F.sum("n_c")).scalar()
    joined = long.join(class_totals.select("label", "s_c"), "label")
    log_prior = F.log((F.col("n_c") + smoothing) / (n_total + 2 * smoothing))
    log_weight = F.log((F.col("s_cj") + smoothing) / (F.col("s_c") + d * smoothing))
    return joined.select(F.col("label").cast("int").alias("label"), "feature", "position",
                         log_prior.alias("log_prior"), log_weight.alias("log_weight"))


def fold_sums(train: DataFrame, features: list[str], label: str, fold_col: str) -> list[Row]:
    """For each fold and class its number of ``rows`` and the ``sums`` of all features, from one aggregation."""
    copies = copies_of(train)
    return (train.groupBy(quoted(fold_col).alias("fold"), quoted(label).cast("int").alias("label"))
            .agg(F.sum(copies).alias("rows"), F.array(*[F.sum(quoted(f).cast("double") * copies) for f in features]).alias("sums"))
            .collect())  # two rows for each fold


def naive_bayes_without_fold(sums: list[Row], features: list[str], fold: int, smoothing: float = 1.0) -> list[dict]:
    """:func:`naive_bayes_parameters` of the rows outside ``fold``, from :func:`fold_sums`."""
    kept = [r for r in sums if r["fold"] != fold]
    total = sum(r["rows"] for r in kept)
    params = []
    for c in (0, 1):
        own = [r for r in kept if r["label"] == c]
        per_feature = [math.fsum(r["sums"][i] for r in own) for i in range(len(features))]
        prior = math.log((sum(r["rows"] for r in own) + smoothing) / (total + 2 * smoothing))
        everything = math.fsum(per_feature) + len(features) * smoothing
        params += [{"label": c, "feature": f, "log_prior": prior, "log_weight": math.log((s + smoothing) / everything)}
                   for f, s in zip(features, per_feature)]
    return params


def naive_bayes_score(params: list[dict], features: list[str]) -> tuple[Column, Column]:
    """(raw_score, score) columns of a closed-form naive Bayes model.

    ``params`` holds the 2 x d parameter rows (model parameters, collected);
    ``raw_score`` is the class-1 joint log-likelihood and ``score`` the class-1
    probability, computed as a logistic function of the log-likelihood gap so
    that it cannot overflow.
    """
    by_class: dict[int, dict] = {}
    for r in params:
        entry = by_class.setdefault(int(r["label"]), {"prior": float(r["log_prior"]), "w": {}})
        entry["w"][r["feature"]] = float(r["log_weight"])

    def joint(c: int) -> Column:
        entry = by_class[c]
        total = F.lit(entry["prior"])
        for f in features:
            total = total + quoted(f).cast("double") * F.lit(entry["w"][f])
        return total

    j1, j0 = joint(1), joint(0)
    gap = j0 - j1
    score = F.when(gap >= 0, F.exp(-gap) / (1.0 + F.exp(-gap))).otherwise(1.0 / (1.0 + F.exp(gap)))
    return j1, score


def score_all(models: dict[str, PipelineModel], test: DataFrame, label: str, keep: list[str] = ()) -> DataFrame:
    """(classifier, ``keep``..., label, score, prediction) of every model over ``test``, written once.

    The scores land in one table, so one pass can evaluate all classifiers.
    """
    spark = test.sparkSession
    root = fresh_output_dir(spark, "test_scores")
    columns = [*keep, label]

    def task(kind: str, model: PipelineModel):
        return lambda: (predict(model, test, kind, keep=columns).select(*map(quoted, columns), "score", "prediction")
                        .write.parquet(f"{root}/classifier={CLASSIFIER_NAMES[kind]}"))

    run_parallel([task(kind, model) for kind, model in models.items()], FIT_PARALLELISM)
    return spark.read.parquet(root)


def compare_classifiers(train: DataFrame, test: DataFrame, features: list[str], label: str,
                        kinds: tuple[str, ...] = KINDS, weight: str | None = None,
                        fold_col: str | None = None, seed: int = SEED,
                        parallelism: int = FIT_PARALLELISM * 3) -> tuple[DataFrame, DataFrame]:
    """Fit each kind (cross-validated when ``fold_col`` is given), score ``test``, evaluate.

    Returns the metric table (classifier, auc, accuracy, precision, recall, f1,
    tp, fp, fn, tn) and the table of all classifiers' scored test rows. ``weight``
    applies to logistic regression only, as class weights do by default.
    """
    if fold_col:
        found = cross_validate_all(train, kinds, features, label, fold_col, weight, seed, parallelism=parallelism)
        models = {kind: cv.model for kind, cv in found.items()}
    else:
        models = fit_all(train, features, label, kinds, weight, seed, parallelism)
    scored = score_all(models, test, label)
    return binary_report(scored, ["classifier"], label, "score", "prediction"), scored
