"""Versioned (type-2) history of running totals per member and site.

A version is ``(uid, dn, paymoney, vip_level, start_time, end_time)``: the
running paid total and tier in force on ``[start_time, end_time)``; the open
version ends on 9999-12-31.  Each version also carries its own amount, the
paymoney of its day, which is what a merge recombines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = _dt.date(9999, 12, 31)
KEY = ["uid", "dn"]
HISTORY_COLUMNS = ["uid", "paymoney", "vip_level", "start_time", "end_time", "dn"]


def _by_start() -> Window:
    return Window.partitionBy(*KEY).orderBy("start_time")


def build_versions(own: DataFrame) -> DataFrame:
    """Versions from one row per (uid, dn, start_time) holding that day's own ``amount``.

    paymoney is the running total of own amounts in start order and end_time
    the next version's start (or the open end).
    """
    w = _by_start()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return own.select(
        "uid",
        F.sum("amount").over(running).cast("decimal(20,4)").alias("paymoney"),
        "vip_level",
        "start_time",
        F.coalesce(F.lead("start_time").over(w), F.lit(OPEN_END)).alias("end_time"),
        "dn",
    )


def merge_history(history: DataFrame, delta: DataFrame) -> DataFrame:
    """Merge new day versions into a history.

    ``delta`` holds ``uid, dn, amount, vip_level, start_time`` for one or more
    days.  A delta row replaces a stored version of the same key and start;
    every other stored version keeps its own amount, which is its total minus
    the previous version's; totals and end dates follow from these.  Keys
    without a delta row come out unchanged, so replaying or backfilling a day
    is idempotent.

    ``history`` may leave out versions that ended before the first delta day: the
    oldest one left then carries their amounts in its total.  All steps work per
    member and site and so share one shuffle.
    """
    money = "decimal(20,4)"
    stored = history.select(*KEY, "vip_level", "start_time", F.col("paymoney").alias("_total"),
                            F.lit(None).cast(money).alias("amount"), F.lit(False).alias("_new"))
    added = delta.select(*KEY, "vip_level", "start_time", F.lit(None).cast(money).alias("_total"), "amount",
                         F.lit(True).alias("_new"))
    previous = F.lag("_total").over(Window.partitionBy(*KEY).orderBy("_new", "start_time"))
    own = F.when(F.col("_new"), F.col("amount")).otherwise(F.col("_total") - F.coalesce(previous, F.lit(0)))
    replaced = F.max("_new").over(Window.partitionBy(*KEY, "start_time"))
    versions = stored.unionByName(added).withColumn("amount", own).withColumn("_replaced", replaced)
    return build_versions(versions.where(F.col("_new") == F.col("_replaced"))).select(*HISTORY_COLUMNS)


def versions_as_of(history: DataFrame, day) -> DataFrame:
    """The version of each key in force on ``day`` (a date column or literal)."""
    day_col = day if not isinstance(day, (str, _dt.date)) else F.lit(day).cast("date")
    return history.where((F.col("start_time") <= day_col) & (day_col < F.col("end_time")))
