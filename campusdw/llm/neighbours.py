"""Approximate nearest neighbours by NN-descent and greedy search of the neighbour graph.

Equal vectors are one point.  Points start with the nearest of those that fall on the
same side of many random planes; then, turn by turn, the neighbours of each point
meet each other and every point keeps the nearest it has met, until few change.
A search walks the graph from a point to its neighbours and theirs, always from the
nearest points found that it has not left yet, until it has left them all.

Vectors that are NULL, zero, hold a NULL or non-finite component or have no id take
no part, nor do those whose length is not the most frequent one.  An id repeated with
the same vector counts once.  With few points every candidate is found.  Only
``vec_id`` and ``embedding`` are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from campusdw.llm.common import materialised, read_table

DEGREE = 24
SETTLED = 0.01
BEAM = 192
NEAREST = 10
PLANES = 24
FIRST_GRAPHS = 3
TOGETHER = 512
QUERY_STEP = 100
#: So many pairs of numbers take about a megabyte and can be broadcast.
FEW_AHEAD = 1 << 16


@F.pandas_udf(DoubleType())
def distance(one: pd.Series, other: pd.Series) -> pd.Series:
    """Euclidean distance in double precision."""
    if not len(one):
        return pd.Series([], dtype=float)
    gap = np.stack(one.to_numpy()).astype(np.float64) - np.stack(other.to_numpy()).astype(np.float64)
    return pd.Series(np.sqrt((gap * gap).sum(axis=1)))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that take part."""
    ok = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    common = ok.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return ok.where(F.size("embedding") == (common["size"] if common else 0)).distinct()


def as_points(vectors: DataFrame, keep: int) -> DataFrame:
    """One row per distinct vector: ``point`` (its smallest id), ``embedding`` and its ``keep`` smallest ids."""
    first = Window.partitionBy("embedding").orderBy("vec_id")
    few = vectors.withColumn("place", F.row_number().over(first)).where(F.col("place") <= keep)
    return few.groupBy("embedding").agg(F.min("vec_id").alias("point"), F.collect_list("vec_id").alias("ids"))


def _nearest_in(vectors: np.ndarray, count: int, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each of n sets of vectors (n, m, d): the places and distances of the nearest others of each vector.

    Two vectors that are both ``known`` (n, m) are infinitely far apart.
    """
    squares = np.einsum("nmd,nmd->nm", vectors, vectors)
    apart = squares[:, :, None] + squares[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
    apart[:, np.arange(vectors.shape[1]), np.arange(vectors.shape[1])] = np.inf
    apart = np.where(np.isnan(apart), np.inf, np.maximum(apart, 0))
    if known is not None:
        apart[known[:, :, None] & known[:, None, :]] = np.inf
    count = min(count, vectors.shape[1] - 1)
    places = np.argpartition(apart, count - 1, axis=2)[:, :, :count]
    return places, np.sqrt(np.take_along_axis(apart, places, axis=2))


def _first_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        # Parts overlap by half, so that no point lies at the edge of all its parts.
        for start in range(0, max(len(rows) - TOGETHER // 2, 1), TOGETHER // 2):
            part = rows.iloc[start:start + TOGETHER]
            if len(part) > 1:
                points = part["point"].to_numpy()
                places, apart = _nearest_in(np.stack(part["embedding"].to_numpy())[None].astype(np.float32), DEGREE)
                yield pd.DataFrame({"a": np.repeat(points, places.shape[2]), "b": points[places[0].ravel()],
                                    "apart": apart[0].ravel()})


def _side_codes(seed: int):
    def code(embeddings: pd.Series) -> pd.Series:
        vectors = np.stack(embeddings.to_numpy()).astype(np.float64)
        planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], PLANES))
        return pd.Series((vectors @ planes > 0) @ (1 << np.arange(PLANES)))

    return F.pandas_udf(code, LongType())


def _nearest(edges: DataFrame, *more: Column, degree: int = DEGREE) -> DataFrame:
    """The nearest neighbours ``b`` of every point ``a``, each once; ``more`` sums up the edge's other columns."""
    order = Window.partitionBy("a").orderBy("apart", "b")
    # One shuffle, by ``a``, serves the sums and the order.
    each = edges.repartition("a").groupBy("a", "b").agg(F.min("apart").alias("apart"), *more)
    return each.withColumn("place", F.row_number().over(order)).where(F.col("place") <= degree).drop("place")


def _named_or_naming(graph: DataFrame, degree: int = DEGREE) -> DataFrame:
    back = _nearest(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "apart"), degree=degree)
    return graph.select("a", "b").unionByName(back.select("a", "b"))


def both_ways(graph: DataFrame, degree: int = DEGREE) -> DataFrame:
    """Neighbours ``b`` of every ``a`` and, of the points that name ``a``, the nearest."""
    return _named_or_naming(graph, degree).distinct()


def _meetings(graph: DataFrame, before: DataFrame | None) -> DataFrame:
    """``both_ways`` of the graph, with those ``known`` that were among the links ``before``.

    ``meets`` tells the points with a new neighbour; those of the others have all met.
    """
    links = _named_or_naming(graph).select("a", "b", F.lit(False).alias("known"), F.lit(True).alias("now"))
    if before is not None:
        links = links.unionByName(before.select("a", "b", F.lit(True).alias("known"), F.lit(False).alias("now")))
    links = links.repartition("a").groupBy("a", "b").agg(F.bool_or("known").alias("known"), F.bool_or("now").alias("now"))
    return links.where("now").select("a", "b", "known", F.bool_or(~F.col("known")).over(Window.partitionBy("a")).alias("meets"))


def _met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Let the neighbours of each point meet; every one keeps the nearest of the others.

    Those that are both ``known`` met there before, and none farther than ``reach`` can become a neighbour.
    """
    for rows in batches:
        if not len(rows):
            continue
        hosts, points = rows["a"].to_numpy(), rows["b"].to_numpy()
        known, reach = rows["known"].to_numpy(), rows["reach"].to_numpy()
        vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float32)
        starts = np.flatnonzero(np.r_[True, hosts[1:] != hosts[:-1]])
        sizes = np.diff(np.r_[starts, len(hosts)])
        for size in np.unique(sizes[sizes > 1]):
            rows_of = starts[sizes == size][:, None] + np.arange(size)
            places, apart = _nearest_in(vectors[rows_of], DEGREE // 2, known[rows_of])
            near = (apart <= reach[rows_of][:, :, None]) & np.isfinite(apart)
            ones, others = np.broadcast_to(points[rows_of][:, :, None], near.shape), np.take_along_axis(
                points[rows_of][:, None, :], places, axis=2)
            yield pd.DataFrame({"a": ones[near], "b": others[near], "apart": apart[near]}).drop_duplicates(["a", "b"])


def neighbour_graph(points: DataFrame) -> DataFrame:
    """NN-descent: up to ``DEGREE`` near neighbours ``b`` of every point ``a``, with their distance ``apart``."""
    edge = "a long, b long, apart double"
    first = None
    for seed in range(FIRST_GRAPHS):
        coded = materialised(points.select("point", "embedding", _side_codes(seed)("embedding").alias("code")), "codes")
        near = coded.repartitionByRange("code", "point").sortWithinPartitions("code", "point").mapInPandas(
            _first_edges, edge)
        first = near if first is None else first.unionByName(near)
    graph = materialised(_nearest(first), "graph")
    changed, edges, links = 1, 1, None
    while changed > SETTLED * edges:
        links = materialised(_meetings(graph, links), "links")
        reach = graph.groupBy("a").agg(F.when(F.count("*") == DEGREE, F.max("apart")).otherwise(float("inf")).alias("reach"))
        hosted = links.where("meets").join(points.select(F.col("point").alias("b"), "embedding").join(
            reach.withColumnRenamed("a", "b"), "b", "left").fillna(float("inf"), ["reach"]), "b")
        met = hosted.repartition("a").sortWithinPartitions("a").select("a", "b", "embedding", "known", "reach").mapInPandas(
            _met, edge)
        both = graph.select("a", "b", "apart", F.lit(False).alias("new")).unionByName(met.withColumn("new", F.lit(True)))
        graph = materialised(_nearest(both, F.bool_and("new").alias("new")), "graph")
        changed, edges = graph.agg(F.count_if("new"), F.count("*")).first()
    return graph


def search(graph: DataFrame, points: DataFrame, queries: DataFrame, beam: int = BEAM) -> DataFrame:
    """Greedy search: ``query``, ``point`` and ``apart`` of the ``beam`` nearest points found for each query.

    ``queries`` has ``query``, ``vector`` and ``start``, the point to set out from.
    """
    links = materialised(both_ways(graph), "links")
    places = points.select("point", "embedding")
    queries = materialised(queries, "queries")

    def measured(found: DataFrame) -> DataFrame:
        return found.join(places, "point").join(queries.select("query", "vector"), "query").select(
            "query", "point", distance("vector", "embedding").alias("apart"), F.lit(False).alias("left"))

    best = Window.partitionBy("query").orderBy("apart", "point")
    held = materialised(measured(queries.select("query", F.col("start").alias("point"))), "beam")
    while count := (ahead := held.where("not left").select("query", "point")).count():
        # Few points go to the links where those lie, instead of moving all links.
        ahead = F.broadcast(ahead) if count <= FEW_AHEAD else ahead
        reached = ahead.join(links, ahead["point"] == links["a"]).select("query", F.col("b").alias("point"))
        both = reached.withColumn("new", F.lit(True)).unionByName(held.select("query", "point", F.lit(False).alias("new")))
        # Dealt by point, as the vectors are joined next.
        fresh = measured(both.repartition("point").groupBy("query", "point").agg(F.bool_and("new").alias("new")).where("new"))
        held = materialised(
            held.withColumn("left", F.lit(True)).unionByName(fresh).withColumn("place", F.row_number().over(best))
            .where(F.col("place") <= beam).drop("place"), "beam")
    return held.select("query", "point", "apart")


def nearest_vectors(vectors: DataFrame, query_step: int = QUERY_STEP, nearest: int = NEAREST) -> DataFrame:
    """The nearest other vectors of every vector whose id is divisible by ``query_step``.

    ``query_id``, ``rank``, ``vec_id`` and ``score``, their distance; ties go to the smaller id.
    """
    taking_part = materialised(usable(vectors), "vectors")
    points = materialised(as_points(taking_part, nearest + 1), "points")
    asked = taking_part.where(F.col("vec_id") % query_step == 0).join(
        points.select("embedding", "point"), "embedding").select("vec_id", "embedding", "point")
    starts = asked.select(F.col("point").alias("query"), F.col("embedding").alias("vector"),
                          F.col("point").alias("start")).dropDuplicates(["query"])
    found = search(neighbour_graph(points), points, starts)
    rows = (asked.select(F.col("vec_id").alias("query_id"), F.col("point").alias("query")).join(found, "query")
            .join(points.select("point", "ids"), "point")
            .select("query_id", F.explode("ids").alias("vec_id"), F.col("apart").alias("score"))
            .where("vec_id != query_id"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (rows.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Nearest neighbours of a fixed hundredth of ``embeddings`` among all of them."""
    return nearest_vectors(read_table(spark, root, "embeddings"))
