"""Groups of things that a chain of links connects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusdw.session import work_folder
from campusdw.sources.sinks import stage


def _with_smallest(links: DataFrame) -> DataFrame:
    """Each link beside ``best``, the smallest of its node and all that the node is linked to."""
    best = links.groupBy("node").agg(F.min("to").alias("best"))
    return links.join(best, "node").select("node", "to", F.least("node", "best").alias("best"))


def smallest_connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that a chain of links leads to, for every linked node.

    ``links`` holds two nodes of any type that can be ordered as ``node`` and ``to``; direction, repeats and
    links of a node to itself don't matter.  Every turn moves links to the smallest node in reach, first those
    of larger neighbours, then those of smaller ones.  The number of links never grows, and each turn is
    written to the shared folder.
    """
    spark = links.sparkSession
    folder = work_folder(spark, "components")
    down = lambda one, other: (F.greatest(one, other).alias("node"), F.least(one, other).alias("to"))
    tidy = lambda df: stage(spark, df.where("node != to").distinct(), folder)
    links, before = tidy(links.select(*down("node", "to"))), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both_ways = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        larger = _with_smallest(both_ways).where("to > node").select(F.col("to").alias("node"), F.col("best").alias("to"))
        smaller = _with_smallest(larger.where("node != to").distinct())
        links = tidy(smaller.select(F.explode(F.array(F.struct("node", F.col("best").alias("to")),
                                                      F.struct(F.col("to").alias("node"), F.col("best").alias("to")))).alias("link"))
                     .select("link.*"))
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("root")).distinct()
    return links.select("node", F.col("to").alias("root")).unionByName(roots)
