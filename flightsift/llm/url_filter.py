"""Rule lists for URLs, matched by hashes of host suffixes and path prefixes.

Each URL is expanded into all expressions that a rule could be written as: a suffix of its host
joined to a prefix of its path. Rules and expressions meet in an equi-join on the first 32 bits of
their SHA-256 digests; the full digests then confirm the match, and the longest rule decides. Each
distinct host and path is judged once, so a popular host is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host, path and verdict of the rules that the page filter applies.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null and for a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules(host, path, verdict)`` hold a host, which also stands for its subdomains, and a path that
    ends in ``/``, which stands for all paths that begin with it. The longest fitting rule decides, of
    two equally long that with the longer host; of two with the same host and path, ``allow`` wins. Where none fits, ``rule`` is null and the
    verdict is ``otherwise``. Columns of ``pages`` that have one of the four names are replaced.
    """
    rules = (rules.groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
             .select(F.concat("host", "path").alias("rule"), "verdict", F.length("path").alias("n"),
                     F.when(~F.col("path").endswith("/"), F.raise_error(F.lit("the path of a rule must end in /"))).alias("bad"))
             .where("bad is null").withColumn("digest", F.sha2("rule", 256)))
    longest = rules.agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]  # longer path prefixes fit no rule
    pages = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).drop("rule", "verdict")
    hosts = F.filter(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("host"))),
                     lambda i: (i == 1) | (F.substring(F.col("host"), i - 1, F.lit(1)) == "."))
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.length("path"), F.lit(longest)))),
                      lambda i: F.substring(F.col("path"), i, F.lit(1)) == "/")
    expressions = (pages.select("host", "path").where("path <> ''").distinct()
                   .select("host", "path", F.explode(hosts).alias("from"), starts.alias("starts"))
                   .select("host", "path", F.substring(F.col("host"), F.col("from"), F.length("host")).alias("suffix"),
                           F.explode("starts").alias("end"))
                   .select("host", "path", F.sha2(F.concat("suffix", F.substring(F.col("path"), F.lit(1), F.col("end"))),
                                                  256).alias("found")))
    short = lambda digest: F.substring(digest, 1, PREFIX_DIGITS)
    judged = (expressions.join(rules, short("found") == short("digest")).where("found = digest")
              .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), -F.col("n"))).alias("best"))
              .select("host", "path", "best.rule", "best.verdict"))
    return (pages.join(judged, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(otherwise))))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for every page's URL."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return (judge(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), rules)
            .select("page_id", "host", "path", "rule", "verdict"))
