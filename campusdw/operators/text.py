"""Sorted text lists built in two stages so no task holds a whole hot group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Leading characters used to split a group's values into independently built pieces.
PREFIX_CHARS = 3


def join_sorted_text(df: DataFrame, by: Sequence[str], value: str, out: str, sep: str = ",") -> DataFrame:
    """Per group, every non-NULL text ``value`` (repeats kept) sorted ascending, joined by ``sep``.

    Groups whose values are all NULL give ''.  Repeats are first counted per
    (group, value) with map-side combining; pieces are then built per
    (group, leading characters), which orders them consistently with the
    whole text, and finally joined in order of their leading characters.
    A hot group is thus spread over as many tasks as it has distinct
    leading characters, and no stage re-reads the input.
    """
    counted = (
        df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_prefix", F.substring(F.col(value), 1, PREFIX_CHARS))
    )
    entry = F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))
    pieces = counted.groupBy(*by, "_prefix").agg(
        F.array_join(
            F.flatten(F.transform(F.sort_array(F.collect_list(entry)),
                                  lambda s: F.array_repeat(s["v"], s["n"].cast("int")))),
            sep,
        ).alias("_piece")
    )
    whole = pieces.groupBy(*by).agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.when(F.col("_prefix").isNotNull(), F.struct("_prefix", "_piece")))),
                lambda s: s["_piece"]),
            sep,
        ).alias(out)
    )
    return whole
