"""Near-duplicate embeddings by NN-descent.

Every vector keeps a short list of its nearest neighbours so far. The first lists come from orders
along random projections, where close vectors stand close together. Then each vector introduces the
members of its list, and those that list it, to one another; who finds closer neighbours keeps them.
This goes on until hardly any list changes.

Links are pairs with a cosine of at least ``SIMILARITY``. They join vectors into components. A short
list cannot hold all links of a crowded component, and one full of links may hold none to the next
component. So the vectors with such lists are compared across components, which joins components until
no link is left between them. Then lists are enlarged to the whole component, compared block by block:
only counts leave the tasks, never pairs. An audit compares some vectors with all others; while it
misses links, more projections are added, and if these do not help, all components are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightsift.llm.components import connected_components
from flightsift.session import ensure_checkpoint_dir

SIMILARITY, LIST, ORDERS, BLOCK = 0.9, 10, 4, 256
#: Share of changed list entries at which the lists are settled, and the share of audited links to find.
SETTLED, RECALL, AUDITED = 0.02, 0.98, 200
#: Members of a component that are compared with each other at once.
CROWD = 1000

NEIGHBOURS = "a bigint, b bigint, similarity double"


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_numpy()).astype(np.float64)
    stacked /= np.abs(stacked).max(1, keepdims=True)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def _groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames that hold whole groups of sorted rows, each with the beginnings of its groups."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        new = np.flatnonzero((frame[keys].to_numpy()[1:] != frame[keys].to_numpy()[:-1]).any(1)) + 1
        last = new[-1] if len(new) else 0
        if last:
            yield frame.iloc[:last], np.concatenate([[0], new[:-1]])
        rest = frame.iloc[last:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest, np.array([0])


def _closest(ids: np.ndarray, unit: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each vector of a small set its nearest others in the set."""
    n = min(LIST, len(ids) - 1)
    if n > 0:
        similar = unit @ unit.T
        np.fill_diagonal(similar, -2)
        best = np.argpartition(-similar, n - 1, axis=1)[:, :n]
        yield np.repeat(ids, n), ids[best].ravel(), np.take_along_axis(similar, best, 1).ravel()


def _frame(found: list[tuple[np.ndarray, ...]], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*found)))) if found else {c: [] for c in columns})


def _ordered(vectors: DataFrame, size: int, seed: int) -> DataFrame:
    """Neighbours within blocks of vectors that follow each other along a random projection."""
    planes = np.random.default_rng(seed).normal(size=(size, 16))

    @F.pandas_udf("long")
    def order(vector: pd.Series) -> pd.Series:
        sides = _unit(vector) @ planes > 0
        return pd.Series(np.bitwise_xor.accumulate(sides, axis=1) @ (1 << np.arange(16)[::-1]))  # as a Gray code

    def near(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, unit = frame["id"].to_numpy(), _unit(frame["vector"])
            found = [x for at in range(0, len(ids), BLOCK // 2) for x in _closest(ids[at:at + BLOCK], unit[at:at + BLOCK])]
            yield _frame(found, ["a", "b", "similarity"])

    ranged = vectors.withColumn("place", order("vector")).repartitionByRange("place", F.xxhash64("id"))
    return ranged.sortWithinPartitions("place", F.xxhash64("id")).select("id", "vector").mapInPandas(near, NEIGHBOURS)


def _introduced(vectors: DataFrame, lists: DataFrame) -> DataFrame:
    """Neighbours of neighbours: each vector compares those that it lists and those that list it."""
    circle = (lists.select("a", "b").union(lists.select("b", "a")).distinct()
              .select(F.col("a").alias("host"), F.col("b").alias("id")))
    # A vector that very many list splits them among several hosts of the same name.
    crowd = circle.groupBy("host").agg(F.count("*").alias("n"))
    hosted = (circle.join(crowd, "host")
              .withColumn("table", F.pmod(F.xxhash64("id", "host"), F.ceil(F.col("n") / BLOCK)))
              .join(vectors, "id").select("host", "table", "id", "vector"))

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, borders in _groups(frames, ["host", "table"]):
            ids, unit = frame["id"].to_numpy(), _unit(frame["vector"])
            yield _frame([x for i, j in zip(borders, np.append(borders[1:], len(ids))) for x in _closest(ids[i:j], unit[i:j])],
                         ["a", "b", "similarity"])

    return hosted.repartition("host", "table").sortWithinPartitions("host", "table").mapInPandas(compared, NEIGHBOURS)


def _best(found: DataFrame) -> DataFrame:
    """The ``LIST`` nearest neighbours of each vector."""
    ranked = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    return (found.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= LIST).drop("rank"))


def _links_within(vectors: DataFrame, components: DataFrame) -> DataFrame:
    """Links of each vector in its component: ``id`` and ``n``, weighted by the copies of each vector."""
    parts = components.groupBy("component_id").agg(F.ceil(F.count("*") / CROWD).cast("int").alias("parts"))
    placed = (components.join(parts, "component_id").join(vectors, "id")
              .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("component_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                      "part", "id", "copies", "vector"))
    keys = ["component_id", "low", "high"]

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, borders in _groups(frames, keys):
            ids, unit = frame["id"].to_numpy(), _unit(frame["vector"])
            copies, part, low = (frame[c].to_numpy() for c in ("copies", "part", "low"))
            found = []
            for i, j in zip(borders, np.append(borders[1:], len(ids))):
                linked = unit[i:j] @ unit[i:j].T >= SIMILARITY
                np.fill_diagonal(linked, False)
                if frame["high"].iat[i] != low[i]:  # pairs within one part are counted with that part
                    linked &= part[i:j, None] != part[None, i:j]
                found.append((ids[i:j], linked @ copies[i:j]))
            yield _frame(found, ["id", "n"])

    counts = placed.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(counted, "id bigint, n bigint")
    return counts.groupBy("id").agg(F.sum("n").alias("n"))


def _crossings(members: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of components with a link between them, from ``members(component_id, id, vector)``.

    Members of a component stand in balls, each a centre and the widest angle from it. Two balls hold no
    link if their centres are further apart than both angles and that of a link; all others are compared.
    """
    ball, pair = ["component_id", "part"], ["a", "part_a", "b", "part_b"]
    parts = members.groupBy("component_id").agg(F.ceil(F.count("*") / CROWD).alias("parts"))
    placed = (members.join(parts, "component_id")
              .select("component_id", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"), "vector"))

    def enclosed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, borders in _groups(frames, ball):
            unit, centres, angles = _unit(frame["vector"]), [], []
            for i, j in zip(borders, np.append(borders[1:], len(unit))):
                centre = unit[i:j].sum(0)
                length = np.linalg.norm(centre)
                centres.append(centre / length if length > 1e-6 else unit[i])
                angles.append(np.arccos(np.clip((unit[i:j] @ centres[-1]).min(), -1, 1)))
            yield frame.iloc[borders][ball].assign(vector=centres, angle=angles)

    balls = (placed.repartition(*ball).sortWithinPartitions(*ball)
             .mapInPandas(enclosed, "component_id bigint, part bigint, vector array<double>, angle double").checkpoint())
    chunks = max(1, -(-balls.count() // CROWD))
    dealt = (balls.withColumn("chunk", F.pmod(F.xxhash64(*ball), F.lit(chunks)).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
             .withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other")))

    def close(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, borders in _groups(frames, ["low", "high"]):
            unit = _unit(frame["vector"])
            component, part, angle, chunk, low, high = (
                frame[c].to_numpy() for c in ("component_id", "part", "angle", "chunk", "low", "high"))
            for i, j in zip(borders, np.append(borders[1:], len(unit))):
                apart = np.arccos(np.clip(unit[i:j] @ unit[i:j].T, -1, 1)) - angle[i:j, None] - angle[None, i:j]
                near = (apart <= np.arccos(SIMILARITY) + 1e-6) & (component[i:j, None] < component[None, i:j])
                if high[i] != low[i]:  # pairs within one chunk are found with that chunk
                    near &= chunk[i:j, None] != chunk[None, i:j]
                a, b = np.nonzero(near)
                yield _frame([(component[i + a], part[i + a], component[i + b], part[i + b])], pair)

    near = (dealt.repartition("low", "high").sortWithinPartitions("low", "high")
            .mapInPandas(close, "a bigint, part_a bigint, b bigint, part_b bigint").checkpoint())
    sides = (near.select(*pair, F.col("a").alias("component_id"), F.col("part_a").alias("part"))
             .union(near.select(*pair, "b", "part_b")).join(placed, ball))

    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, borders in _groups(frames, pair):
            unit, first = _unit(frame["vector"]), (frame["component_id"] == frame["a"]).to_numpy()
            found = [i for i, j in zip(borders, np.append(borders[1:], len(unit)))
                     if (unit[i:j][first[i:j]] @ unit[i:j][~first[i:j]].T >= SIMILARITY).any()]
            yield frame.iloc[found][["a", "b"]]

    return sides.repartition(*pair).sortWithinPartitions(*pair).mapInPandas(linked, "a bigint, b bigint").distinct()


def _joined(components: DataFrame, members: DataFrame) -> DataFrame:
    """``components`` after those with a link between their ``members`` have become one."""
    members = members.select("component_id", "id", "vector").checkpoint()
    if members.select("component_id").distinct().limit(2).count() < 2:
        return components
    crossings = _crossings(members).checkpoint()
    if crossings.isEmpty():
        return components
    moved = connected_components(crossings).toDF("component_id", "least")
    return (components.join(moved, "component_id", "left")
            .select("id", F.coalesce("least", "component_id").alias("component_id")).checkpoint())


def _audit(vectors: DataFrame, counts: DataFrame) -> float:
    """The share of links found for some vectors that are compared with all others."""
    chosen = vectors.orderBy(F.xxhash64("id")).limit(AUDITED).toPandas()
    if chosen.empty:
        return 1.0
    ids, unit = chosen["id"].to_numpy(), _unit(chosen["vector"])

    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            same = frame["id"].to_numpy()[:, None] == ids[None]
            near = (_unit(frame["vector"]) @ unit.T >= SIMILARITY) & ~same
            yield pd.DataFrame({"id": ids, "truth": frame["copies"].to_numpy() @ near})

    truth = vectors.mapInPandas(linked, "id bigint, truth bigint").groupBy("id").agg(F.sum("truth").alias("truth"))
    both = truth.join(counts, "id", "left").agg(F.sum("truth"), F.sum("n")).first()
    return (both[1] or 0) / both[0] if both[0] else 1.0


def near_duplicates(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``embeddings(vec_id, embedding)``.

    Null and zero vectors and those with null or non-finite numbers link with nothing. Shorter
    vectors count as filled up with zeros. Equal vectors are compared once and linked to each other.
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("vector", finite) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("float"), F.lit(size) - F.size("vector")))
    named = rows.where(usable).select("vec_id", filled.alias("vector"))
    vectors = (named.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
               .select("id", "copies", "vector").checkpoint())
    lists = spark.createDataFrame([], NEIGHBOURS)
    seed, before = 0, -1.0
    while True:
        for seed in range(seed, seed + ORDERS):
            lists = lists.union(_ordered(vectors.select("id", "vector"), size, seed))
        lists, seed = _best(lists).checkpoint(), seed + 1
        while True:
            better = _best(lists.union(_introduced(vectors.select("id", "vector"), lists))).checkpoint()
            changed, total = better.join(lists, ["a", "b"], "left_anti").count(), better.count()
            lists = better
            if changed <= SETTLED * total:
                break
        links = lists.where(F.col("similarity") >= SIMILARITY).select("a", "b")
        joined = connected_components(links)
        components = joined.union(joined.select("component_id", "component_id").distinct()).checkpoint()
        full = links.groupBy(F.col("a").alias("id")).agg(F.count("*").alias("n")).where(F.col("n") >= LIST).select("id")
        components = _joined(components, full.join(components, "id").join(vectors, "id"))
        counts = _links_within(vectors, components).checkpoint()
        recall = _audit(vectors.select("id", "copies", "vector"), counts)
        if recall >= RECALL:
            break
        if recall <= before:  # more projections do not help
            components = (vectors.join(components, "id", "left")
                          .select("id", F.coalesce("component_id", "id").alias("component_id")).checkpoint())
            components = _joined(components, components.join(vectors, "id"))
            counts = _links_within(vectors, components).checkpoint()
            break
        before = recall
    found = (vectors.join(components, "id", "left").join(counts, "id", "left")
             .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "id").alias("component_id")))
    classes = named.join(found, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return classes.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's number of links and the group of near-duplicates that it belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
