"""Merkle manifest of a dataset: one digest for everything, and a proof for every row.

Rows are the leaves. Within each part of the dataset (such as a source) they are put in order, and
every ``FANOUT`` neighbours are hashed into a parent, level by level, until one digest remains; the
parts' digests are joined into a root in the same way. Whoever holds the root can check any single row
with the digests of its siblings, without reading the rest.

A level is a slot pivot: conditional aggregates spread the children of a parent over ``FANOUT`` columns.
Concatenating the columns hashes the parent, and leaving out a child's own column gives its siblings, so
each parent hands them down and the leaves are never joined to anything.

Places in the order come from range partitions and their sizes, so a part that holds most of the rows is
spread over many tasks. Each level is written to shared storage; a lost executor costs a piece of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightsift.session import fresh_output_dir

FANOUT = 16
#: Columns of a document that its leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_slots = [f"slot{i}" for i in range(FANOUT)]


def leaf(*values: Column) -> Column:
    """Digest of a row's values, told apart by their lengths; null differs from every value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to when it is hashed with the siblings of its ``path``."""
    return F.aggregate(path, digest, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def siblings_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf's to those below the root, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    target = fresh_output_dir(rows.sparkSession, f"manifest-{name}")
    rows.write.parquet(target)
    return rows.sparkSession.read.parquet(target)


def _placed(nodes: DataFrame) -> DataFrame:
    """Replace ``key`` by each node's place in its tree (``at``, from 0) and the tree's ``size``."""
    order = ["tree", "key", "node"]  # equal keys are ordered by digest, so any run gives the same tree
    ranged = _stored(nodes.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("number", F.monotonically_increasing_id()), "order")
    task = F.shiftright("number", 33).alias("task")  # the upper bits of such a number
    runs = ranged.groupBy("tree", task).agg(F.min("number").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")  # a row for each task
    runs = runs.select("tree", "task", (F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"),
                       F.sum("n").over(tree).alias("size"))
    return (ranged.withColumn("task", task).join(runs, ["tree", "task"])
            .withColumn("at", F.col("number") + F.col("shift")).drop("task", "shift", "number", "key"))


def _parents(nodes: DataFrame) -> DataFrame:
    """The level above ``nodes``: each parent's children in slots, and its digest."""
    child = ", ".join(c for c in nodes.columns if c not in ("tree", "at", "size"))
    spread = nodes.where("size > 1").groupBy(
        "tree", F.expr(f"at div {FANOUT} as at"), F.expr(f"(size + {FANOUT - 1}) div {FANOUT} as size")
    ).agg(*[F.expr(f"any_value(if(at % {FANOUT} = {i}, struct({child}), null), true) as {s}") for i, s in enumerate(_slots)])
    return spread.withColumn("node", F.expr(f"sha2(concat_ws('', {', '.join(f'{s}.node' for s in _slots)}), 256)"))


def _children(parents: DataFrame) -> DataFrame:
    """The level below ``parents``; each child's path starts with its siblings and goes on with its parent's."""
    digests = ", ".join(f"{s}.node" for s in _slots)
    return (parents.selectExpr("tree", "top", "at", "path", f"array({digests}) as digests",
                               f"posexplode(array({', '.join(_slots)})) as (slot, child)")
            .where("child is not null")
            .selectExpr("tree", "top", f"at * {FANOUT} + slot as at", "child.*",
                        "concat(array(struct(array_join(slice(digests, 1, slot), '') as left, "
                        f"array_join(slice(digests, slot + 2, {FANOUT}), '') as right)), path) as path"))


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """All levels of the trees over placed leaves, from the leaves up; ``size`` is 1 where a tree ends."""
    levels = [nodes]
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        levels.append(_stored(_parents(levels[-1].drop(*_slots)), "level"))
        most = -(-most // FANOUT)
    return levels


def _handed_down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf with its path; ``tops`` holds each tree's path from its own digest upwards."""
    below = None
    for level in reversed(levels):
        given = level.where("size = 1").drop("size").join(tops, "tree")
        if below is not None:
            inner = below if level is levels[0] else level.where("size > 1").drop("size").join(
                below.select("tree", "at", "top", "path"), ["tree", "at"])
            given = given.unionByName(inner)
        if level is levels[0]:
            return given
        below = _children(given)


def prove(rows: DataFrame, part: str, key: str, digest: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows that have a digest (lower-case hex) each.

    Rows of each ``part`` ascend by ``key``, null first; equal keys by digest. Parts ascend bytewise, null
    first. ``path`` lists the siblings' digests left and right of the way from the row to the root. Repeated
    rows are leaves of their own. Columns named like the three new ones are replaced.
    """
    rows = rows.drop("subroot", "root", "path")
    part, key, digest = (F.col(f"`{c}`") for c in (part, key, digest))
    nodes = rows.select(F.coalesce(F.concat(F.lit("="), part.cast("string")), F.lit("")).alias("tree"), key.alias("key"),
                        digest.alias("node"), F.struct("*").alias("row"))
    levels = _grown(_placed(_stored(nodes, "leaves")))
    subroots = levels[0].where("size = 1").select("tree", "node")
    for level in levels[1:]:
        subroots = subroots.union(level.where("size = 1").select("tree", "node"))
    upper = _grown(_placed(_stored(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node",
                                                   F.col("tree").alias("of")), "parts")))
    root = upper[-1].where("size = 1").select("tree", F.struct(F.col("node").alias("root")).alias("top"),
                                              F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    tops = _handed_down(upper, root).select(F.col("of").alias("tree"), F.struct(F.col("node").alias("subroot"), "top.root").alias("top"), "path")
    return _handed_down(levels, _stored(tops, "tops")).select("row.*", "top.subroot", "top.root", "path")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the manifest, and whether a copy still leads to the root.

    The copies to check have lost their capital letters in a fifth of the documents, as a careless cleaning
    step might leave them; those that held any no longer fit.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    careless = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    copy = F.when(careless, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    rows = documents.select("doc_id", "source", leaf(*map(F.col, FIELDS)).alias("leaf"),
                            leaf(*map(F.col, FIELDS[:-1]), copy).alias("copy"))
    return (prove(rows, "source", "doc_id", "leaf")
            .select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"),
                    folded(F.col("copy"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
