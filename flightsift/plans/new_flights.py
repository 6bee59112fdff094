"""Scoring of newly delivered flights with a saved model that knows only the schedule."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ..operators import encode as E
from ..operators import models as M
from ..session import fresh_output_dir
from ..sources import tables
from ..streaming import scoring as ST
from . import datasets as D
from . import experiments as X
from . import flights as FL

KIND = "gbt"


def save_scorer(spark: SparkSession, folder: str, path: str) -> None:
    """Fit gradient-boosted trees on the schedule features; write them and their categories to ``path``."""
    prep = FL.labelled(spark, folder)
    features = D.list_features(spark, folder, prep, X.SCHEDULE_LIST)
    encoding = D.fit_encoding(prep, features)
    inputs = X.model_inputs(D.prepare_datasets(prep, features, encoding=encoding, counted=True), fits=1)
    encoding.save(f"{path}/categories")
    M.fit_classifier(inputs.train, KIND, features, X.LABEL).save(f"{path}/model")
    inputs.release()


def score_arrivals(spark: SparkSession, source: str, scorer: str, target: str) -> DataFrame:
    """Score the flights under ``source`` that no earlier run with this ``target`` has scored.

    The stream's progress and the record ids it has seen are kept under
    ``target``, so a restart neither loses nor repeats a record.
    """
    model = PipelineModel.load(f"{scorer}/model")
    features = model.stages[0].getInputCols()
    stream = ST.read_flights(spark, source, spark.read.parquet(source).schema).dropDuplicates([FL.KEY])
    scored = ST.score_stream(ST.clean_stream(stream, FL.LABEL), model, KIND, features, [FL.KEY],
                             E.load_categories(spark, f"{scorer}/categories"))
    ST.write_stream(scored.drop("raw_score"), f"{target}/scores", f"{target}/progress").awaitTermination()
    return spark.read.parquet(f"{target}/scores")


def score_new_flights_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save a schedule-only model, then score the later flights as a stream, each record once."""
    root = fresh_output_dir(spark, "new_flights")
    save_scorer(spark, folder, f"{root}/scorer")
    # streams take a folder or a pattern; the pattern also fits a table stored as a single file
    source = tables.table_path(folder, "later_flight_records") + "*"
    return score_arrivals(spark, source, f"{root}/scorer", root)
