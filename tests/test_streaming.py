"""Streaming cleaning and scoring give the same rows as the batch path."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from flightsift.operators import encode as E
from flightsift.operators import models as M
from flightsift.operators import clean as C
from flightsift.plans import flights as FL
from flightsift.streaming import scoring as ST


def test_stream_matches_batch(spark, small):
    raw = FL.raw_flights(spark, small)
    prep = FL.labelled(spark, small)
    features = ["DepDelay", "Distance", "Origin_index"]
    encoding = E.fit_categories(prep.df, ["Origin"])
    train = C.clamp_finite(encoding.transform(prep.df), features)
    model = M.fit_classifier(train, "tree", features, FL.LABEL)

    root = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(root, "in")
    raw.write.parquet(source)
    stream = ST.clean_stream(ST.read_flights(spark, source, raw.schema), FL.LABEL)
    scored = ST.score_stream(stream, model, "tree", features, [FL.KEY, FL.LABEL], encoding)
    query = ST.write_stream(scored, os.path.join(root, "out"), os.path.join(root, "ckpt"))
    query.awaitTermination()
    streamed = spark.read.parquet(os.path.join(root, "out"))

    batch = M.predict(model, C.clamp_finite(encoding.transform(prep.df), features), "tree",
                      keep=[FL.KEY, FL.LABEL])
    cols = [FL.KEY, FL.LABEL, "score", "prediction"]
    a = sorted(tuple(r) for r in streamed.select(*cols).collect())
    b = sorted(tuple(r) for r in batch.select(*cols).collect())
    assert a == b
    assert streamed.where(F.col("score").isNull()).count() == 0


def test_seen_ids_are_kept_on_disk(spark, tmp_path):
    spark.range(50).selectExpr("id % 20 id").write.parquet(str(tmp_path / "in"))
    before = spark.conf.get(ST.STATE_STORE)
    stream = ST.read_flights(spark, str(tmp_path / "in"), spark.range(1).schema).dropDuplicates(["id"])
    query = ST.write_stream(stream, str(tmp_path / "out"), str(tmp_path / "progress"))
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20
    kept = query.recentProgress[0]["stateOperators"][0]["customMetrics"]
    assert any(name.startswith("rocksdb") for name in kept)
    assert spark.conf.get(ST.STATE_STORE) == before
