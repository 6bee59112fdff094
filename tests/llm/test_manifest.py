"""The dataset manifest against a plain recursive Merkle tree."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from flightsift.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, root string, tree string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes):
    """The top digest of a list of nodes, and the siblings (left, right) of each, bottom up."""
    paths, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, covered = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for i in range(len(run)):
                for leaf in spans[at + i]:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1:])))
            above.append(digest(*run))
            covered.append(sum(spans[at:at + 16], []))
        nodes, spans = above, covered
    return nodes[0], paths


def expected(rows):
    parts = {}
    for r in rows:
        parts.setdefault(r[1], []).append(r)
    names = sorted(parts, key=lambda s: b"" if s is None else b"=" + s.encode())
    grown = {}
    for name in names:
        ordered = sorted((r[0] is not None, r[0] or 0, leaf_of(*r[:5])) for r in parts[name])
        grown[name] = ordered, *grow([x[-1] for x in ordered])
    root, upper = grow([grown[n][1] for n in names])
    out = []
    for name, above in zip(names, upper):
        ordered, subroot, paths = grown[name]
        out += [(x[1] if x[0] else None, x[2], subroot, root, digest(*(a + b for a, b in path + above)))
                for x, path in zip(ordered, paths)]
    return out


def made(rows_per_source):
    draw = random.Random(5)
    rows = [(i, source, draw.choice(["en", None, ""]), draw.choice([None, i]), draw.choice([None, "", "Ab", "é🙂" * i, "low"]), "x", "y")
            for source, n in rows_per_source.items() for i in draw.sample(range(10_000), n)]
    draw.shuffle(rows)
    return rows


def key(row):
    return tuple((x is not None, x) for x in row)


@pytest.mark.parametrize("sizes", [
    {"one": 1}, {"a": 16, "b": 17}, {None: 3, "": 1, "é": 2, "Z": 40, "z": 300},
    {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_equals_a_plain_tree(spark, tmp_path, sizes):
    rows = made(sizes)
    if None in sizes:  # a repeated row and rows without an id are leaves like any other
        rows += [rows[0], (None, "z", "en", 1, "A", "x", "y"), (None, "z", "en", 2, "b", "x", "y")]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.document_proofs(spark, str(tmp_path)).collect()
    assert sorted((tuple(r)[:5] for r in found), key=key) == sorted(expected(rows), key=key)
    texts = {leaf_of(*r[:5]): r for r in rows}
    for r in found:
        spoilt = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and "A" in (texts[r.leaf][4] or "")
        assert r.verified == (not spoilt) == (r.folded_root == r.root)


def test_an_empty_table_and_clashing_names(spark):
    rows = spark.createDataFrame([], SCHEMA).withColumn("leaf", F.lit("x"))
    assert manifest.prove(rows, "source", "doc_id", "leaf").count() == 0
    rows = spark.createDataFrame(made({"a": 20}), SCHEMA).withColumn("leaf", manifest.leaf(F.col("doc_id")))
    found = manifest.prove(rows, "tree", "doc_id", "leaf")
    assert found.where("tree = 'y' and root <> 'x'").count() == 20
    assert found.where(manifest.folded(F.col("leaf"), F.col("path")) == F.col("root")).count() == 20
