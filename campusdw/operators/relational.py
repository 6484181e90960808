"""Relational building blocks shared by the jobs.

Keys are site-scoped: every join and pick includes ``dn`` with the entity id.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TASKS_PER_SPLIT = 4


def text_order(columns: Iterable[str]) -> list[Column]:
    """Ordering that compares whole rows column by column as text, NULL first."""
    return [F.col(c).cast("string").asc_nulls_first() for c in columns]


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    A ``row_number() = 1`` filter lets Spark cut each group to one row
    before the shuffle (a partial window group limit).
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def pick_smallest_row(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the smallest row compared column by column as text, NULL first."""
    return pick_one(df, keys, text_order(df.columns))


def count_by(df: DataFrame, columns: Sequence[str], name: str = "num") -> DataFrame:
    """Row count per group; NULL is its own group."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deal rows out by key to several times as many tasks as read them.

    Spark's own number of shuffle tasks is fixed, so the groups that one of them holds would grow with the input.
    """
    return df.repartition(TASKS_PER_SPLIT * df.rdd.getNumPartitions(), *keys)
