"""Connected components of a graph held as edges, by alternating stars of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusdw.llm.common import materialised


def _lowest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) beside ``low``, the smallest node next to ``a`` or ``a`` itself."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(low, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of the edges (``a``, ``b``).

    Nodes are whole numbers.  Each turn hangs larger neighbours, then smaller ones,
    on the smallest node in reach, until nothing changes.
    """
    edges = materialised(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a != b").distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        small = _lowest(large)
        hung = small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            small.select("a", F.col("low").alias("b")))
        edges = materialised(hung.where("a != b").distinct(), "edges")
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if found == state or not found[0]:
            break
        state = found
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
