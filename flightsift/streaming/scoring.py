"""Structured Streaming: clean newly arriving flight files and score them with a fitted model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators import clean as C
from ..operators import models as M
from ..operators.encode import CategoryDictionary

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_flights(spark: SparkSession, path: str, schema: StructType, max_files: int = 100) -> DataFrame:
    """A stream of flight rows from Parquet files landing under ``path``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


def clean_stream(stream: DataFrame, label: str) -> DataFrame:
    """The batch cleaning (stray columns, NULL fill) and the 0/1 label, on a stream."""
    return C.encode_label(C.clean(stream), label)


def score_stream(stream: DataFrame, model: PipelineModel, kind: str, features: list[str],
                 keep: list[str], encoding: CategoryDictionary | None = None) -> DataFrame:
    """Index text columns with a fitted dictionary, clamp features, and score each row."""
    rows = encoding.transform(stream, invalid="keep") if encoding is not None else stream
    rows = C.clamp_finite(rows, features)
    return M.predict(model, rows, kind, keep=keep)


def write_stream(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append rows to Parquet under ``path``; ``checkpoint`` must be shared, reliable storage.

    What the stream has to remember, such as the ids it has seen, is kept on the
    executors' disks, so their memory does not limit how many there can be. A
    stream that began with another store keeps that store when it restarts.
    """
    writer = df.writeStream.format("parquet").option("path", path) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf = df.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, DISK_STORE)
    try:
        return writer.start()  # a stream takes its settings when it starts
    finally:
        if before is None:
            conf.unset(STATE_STORE)
        else:
            conf.set(STATE_STORE, before)
