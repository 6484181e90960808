"""Payment history: tiered payments, daily deltas and the versioned history.

The history holds, per member and site, one version per paying day with the
running paid total and the highest tier paid for that day.  Merging is
idempotent, so a replayed or backfilled day leaves the same history as a
clean run; the whole history also equals a one-pass rebuild from all days.

The stored history is parted by the day on which versions end.  Merging a day reads
and rewrites only the parts from that day on: on a normal day the open versions and
those that it closes, never the versions closed before.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusdw.functions import day_to_date
from campusdw.operators.history import HISTORY_COLUMNS, OPEN_END, build_versions, merge_history, versions_as_of
from campusdw.plans.loads import cleaned
from campusdw.session import work_folder
from campusdw.sources.sinks import finish_rewrite, overwrite_partitions, read_or_empty, rewrite_table
from campusdw.sources.tables import RawTables

HISTORY_DDL = "uid bigint, paymoney decimal(20,4), vip_level string, start_time date, end_time date, dn string"
HISTORY_PARTS = ["end_time", "dn"]
CHANGES_DDL = ("as_of date, change string, uid bigint, dn string, start_time date, end_time date, "
               "paymoney decimal(20,4), vip_level string")


def tiered_payments(payments: DataFrame, tiers: DataFrame) -> DataFrame:
    """Payment rows inner-joined to their tier on (vip_id, dn); unknown or NULL tiers drop out."""
    lookup = tiers.select(F.col("vip_id").alias("tier_id"), F.col("dn").alias("tier_dn"), "vip_level", "next_level")
    joined = payments.join(lookup, (F.col("vip_id") == F.col("tier_id")) & (F.col("dn") == F.col("tier_dn")))
    return joined.select("uid", "paymoney", "siteid", "vip_id", "vip_level", "next_level", "dt", "dn")


def day_deltas(payments: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per (uid, dn, load day): the day's own amount (NULL counts 0) and highest tier name.

    Returns ``uid, dn, amount, vip_level, start_time`` ready to merge.
    """
    rows = tiered_payments(payments, tiers)
    return rows.groupBy("uid", "dn", "dt").agg(
        F.sum(F.coalesce(F.col("paymoney"), F.lit(0))).cast("decimal(20,4)").alias("amount"),
        F.max("vip_level").alias("vip_level"),
    ).select("uid", "dn", "amount", "vip_level", day_to_date(F.col("dt")).alias("start_time"))


def history_from_payments(payments: DataFrame, tiers: DataFrame) -> DataFrame:
    """The history after merging every load day, built in one window pass."""
    return build_versions(day_deltas(payments, tiers)).select(*HISTORY_COLUMNS)


def stored_history(spark: SparkSession, path: str) -> DataFrame:
    """The history kept at ``path``, after ending an overwrite that was cut short."""
    finish_rewrite(spark, path, HISTORY_PARTS)
    return read_or_empty(spark, path, HISTORY_DDL)


def merge_into_table(spark: SparkSession, path: str, delta: DataFrame, first_day: Column) -> None:
    """Merge new versions that start on ``first_day`` or later into the history kept at ``path``."""
    recent = stored_history(spark, path).where(F.col("end_time") >= first_day)
    rewrite_table(merge_history(recent, delta), path, HISTORY_PARTS)


def day_changes(history: DataFrame, day: str) -> DataFrame:
    """What merging a day did to the history: versions it opened, closed or gave a new total.

    Totals of later versions only change when a day is merged late.
    """
    date = day_to_date(F.lit(day))
    recent = history.where(F.col("end_time") >= date)
    paid = recent.where(F.col("start_time") == date).select("uid", "dn")
    change = (F.when(F.col("start_time") == date, "opened").when(F.col("end_time") == date, "closed")
              .otherwise("restated"))
    return recent.join(paid, ["uid", "dn"], "left_semi").select(
        date.alias("as_of"), change.alias("change"), "uid", "dn", "start_time", "end_time", "paymoney", "vip_level")


def _load_dates(days: DataFrame) -> DataFrame:
    """Distinct load days as dates; one row per calendar day, so small."""
    return days.select(day_to_date(F.col("dt")).alias("as_of")).distinct()


def _spread(history: DataFrame, first: str, last_col: F.Column, days: DataFrame) -> DataFrame:
    """Each version repeated on every load day from ``first`` to ``last_col`` (equi-join on the day)."""
    spread = history.withColumn("as_of", F.explode(F.sequence(F.col(first), last_col)))
    return spread.join(_load_dates(days), "as_of")


def snapshots(history: DataFrame, days: DataFrame) -> DataFrame:
    """The history as it stood after each load day in ``days`` (a ``dt`` column).

    Versions never change once later days arrive, so the snapshot of day D
    is the final versions starting on or before D, the latest of them
    reopened.  Each version is expanded over the calendar days up to the
    last load day and matched to the load days by an equi-join.
    """
    last = days.agg(F.max(day_to_date(F.col("dt")))).first()[0]
    if last is None:
        return history.sparkSession.createDataFrame(
            [], "as_of date, uid bigint, dn string, start_time date, end_time date, "
                "paymoney decimal(20,4), vip_level string")
    out = _spread(history.where(F.col("start_time") <= F.lit(last)), "start_time", F.lit(last), days)
    return out.select(
        "as_of", "uid", "dn", "start_time",
        F.when(F.col("end_time") <= F.col("as_of"), F.col("end_time")).otherwise(F.lit(OPEN_END)).alias("end_time"),
        "paymoney", "vip_level",
    )


def tier_changes(history: DataFrame) -> DataFrame:
    """Versions whose tier differs, as exact text, from the version just before."""
    w = Window.partitionBy("uid", "dn").orderBy("start_time")
    prev = history.select("uid", "dn", "start_time", F.lag("vip_level").over(w).alias("old_level"),
                          F.col("vip_level").alias("new_level"), F.row_number().over(w).alias("_n"))
    return prev.where((F.col("_n") > 1) & ~F.col("old_level").eqNullSafe(F.col("new_level"))).drop("_n")


def tier_population(history: DataFrame, days: DataFrame) -> DataFrame:
    """Per load day, site and tier: members whose version in force that day holds the tier.

    A version counts from its start up to the day before its end.  Starts and ends are
    summed per day, so only the totals, not the members, are spread over the load days.
    """
    last = days.agg(F.max(day_to_date(F.col("dt")))).first()[0]
    if last is None:
        return history.sparkSession.createDataFrame([], "as_of date, dn string, vip_level string, members bigint")
    turns = F.explode(F.array(F.struct(F.col("start_time").alias("day"), F.lit(1).alias("change")),
                              F.struct(F.col("end_time").alias("day"), F.lit(-1).alias("change"))))
    changes = history.select("dn", "vip_level", turns.alias("turn")).groupBy("dn", "vip_level", "turn.day").agg(
        F.sum("turn.change").alias("change"))
    in_order = Window.partitionBy("dn", "vip_level").orderBy("day")
    totals = changes.select("dn", "vip_level", "day", F.sum("change").over(in_order).alias("members"),
                            F.lead("day").over(in_order).alias("next_day"))
    held = totals.where((F.col("members") > 0) & (F.col("day") <= F.lit(last)))
    until = F.least(F.date_sub("next_day", 1), F.lit(last))
    return _spread(held, "day", until, days).select("as_of", "dn", "vip_level", "members")


# ---------------------------------------------------------------- jobs over raw tables

def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return cleaned(spark, root, "payments"), cleaned(spark, root, "vip_levels")


def _day(spark: SparkSession, root: str, day: str | None) -> str:
    return day or RawTables(spark, root).latest_day("payments")


def payments_with_tier(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """A load day's payment rows with their tier (default: the latest day)."""
    payments, tiers = _inputs(spark, root)
    return tiered_payments(payments.where(F.col("dt") == _day(spark, root, day)), tiers)


def daily_payment_delta(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """A load day's new open history versions, one per paying member and site."""
    payments, tiers = _inputs(spark, root)
    delta = day_deltas(payments.where(F.col("dt") == _day(spark, root, day)), tiers)
    return delta.select("uid", F.col("amount").alias("paymoney"), "vip_level", "start_time",
                        F.lit(OPEN_END).alias("end_time"), "dn")


def _merged_days(spark: SparkSession, root: str, path: str) -> Iterator[str]:
    """Merge the load days of payments in order into the history at ``path``; yield each one when it is in."""
    tiers = cleaned(spark, root, "vip_levels")
    for (day,) in RawTables(spark, root).load_days("payments").orderBy("dt").collect():
        merge_into_table(spark, path, day_deltas(cleaned(spark, root, "payments", day), tiers), day_to_date(F.lit(day)))
        yield day


def payment_history_daily_merge(spark: SparkSession, root: str) -> DataFrame:
    """The stored payment history after merging every load day of payments in order."""
    path = work_folder(spark, "payment-history")
    for _ in _merged_days(spark, root, path):
        pass
    return stored_history(spark, path)


def payment_history_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """What each load day of payments changed in the stored history, written day by day."""
    folder = work_folder(spark, "payment-changes")
    for day in _merged_days(spark, root, f"{folder}/history"):
        overwrite_partitions(day_changes(stored_history(spark, f"{folder}/history"), day), f"{folder}/changes", ["as_of"])
    return read_or_empty(spark, f"{folder}/changes", CHANGES_DDL)


def payment_history_as_of(spark: SparkSession, root: str, on: str | None = None) -> DataFrame:
    """Each member's running total and tier in force on date ``on`` (default: the latest load day)."""
    payments, tiers = _inputs(spark, root)
    when = on or _iso(_day(spark, root, None))
    history = history_from_payments(payments, tiers)
    return versions_as_of(history, when).select("uid", "dn", "paymoney", "vip_level", "start_time")


def payment_history_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The history as it stood after each load day."""
    payments, tiers = _inputs(spark, root)
    return snapshots(history_from_payments(payments, tiers), payments.select("dt"))


def vip_tier_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every tier change between consecutive history versions."""
    payments, tiers = _inputs(spark, root)
    return tier_changes(history_from_payments(payments, tiers))


def vip_tier_population_daily(spark: SparkSession, root: str) -> DataFrame:
    """Members per tier, site and load day by the history version in force."""
    payments, tiers = _inputs(spark, root)
    return tier_population(history_from_payments(payments, tiers), payments.select("dt"))


def _iso(day: str) -> str:
    return f"{day[:4]}-{day[4:6]}-{day[6:]}"
