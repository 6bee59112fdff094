"""From raw documents to token ids: drop abuse, copies, repeats and benchmark leaks, then encode.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables,
and returns a DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightsift.llm import bpe, decontamination, simhash, suffix_dedup, toxicity
from flightsift.session import fresh_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model learnt from the labels does not call toxic."""
    raw = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = toxicity.fit(raw, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.score(F.col("text"), model) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id.

    Of rows that repeat an id, one stays. Rows without an id are kept.
    """
    groups = simhash.near_duplicates(docs)
    later = groups.where("doc_id > component_id").select("doc_id").distinct()
    kept = docs.join(later, "doc_id", "left_anti")
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of an earlier one; those of which nothing remains go.

    A character that a cut splits becomes a replacement character.
    """
    cut = suffix_dedup.remove_repeats(docs.withColumn("_has_text", F.isnotnull("text")))
    kept = F.col("kept").cast("string")  # all of the text if nothing went, so the text need not be unpacked as well
    text = F.when(F.col("_has_text"), F.when(F.col("n_removed") == 0, kept).otherwise(F.make_valid_utf8(kept)))
    return (cut.where("n_removed = 0 or octet_length(kept) > 0").withColumn("text", text)
            .withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text")))
            .select(docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.where(F.size(decontamination.overlaps(F.col("text"), benchmark)) == 0)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, their number, and whether decoding gives the text again."""
    made = docs.withColumn("token_ids", bpe.round_trip(F.col("text")))
    same = F.col("token_ids.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return (made.withColumn("round_trip", same).withColumn("token_ids", F.col("token_ids.ids"))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


#: Most documents in an Arrow batch. Spark and its Python workers hold a batch several times over.
BATCH = 1000
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Let tasks exchange at most ``BATCH`` rows at a time with Python, or fewer if the session says so."""
    before = spark.conf.get(BATCH_CONF)
    if not 0 < int(before) <= BATCH:
        spark.conf.set(BATCH_CONF, BATCH)
    try:
        yield
    finally:
        spark.conf.set(BATCH_CONF, before)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_leaks),
    ("byte_level_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written to shared storage and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with small_batches(spark):
        for name, stage in STAGES:
            target = fresh_output_dir(spark, name)
            stage(spark, docs, sf_dir).write.parquet(target)
            docs = spark.read.parquet(target)
    return docs
