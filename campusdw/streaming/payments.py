"""Streaming jobs over the payment and member logs.

Daily payment totals are kept per (dt, dn, uid) in a table that each batch adds
to, which keeps distinct payers exact.  The payment history merges each micro-batch's
per-day contributions: the contributions are stored under their batch id,
and each version holds the sum of its day's contributions, so a load day split
over several batches gives the same version as one merge and a replayed batch
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusdw.plans.history import day_deltas, merge_into_table, stored_history
from campusdw.plans.loads import clean_members, clean_payments, clean_vip_levels
from campusdw.session import work_folder
from campusdw.sources.sinks import overwrite_partitions, read_or_empty
from campusdw.sources.tables import read_raw
from campusdw.streaming.common import DayPartitionedTable, log_stream, run_until_caught_up

PAYER_DAYS_DDL = "dt string, dn string, uid bigint, payments bigint, amount decimal(30,4)"
CONTRIB_DDL = "uid bigint, dn string, amount decimal(20,4), vip_level string, start_time date, batch_id bigint"
MEMBER_DDL = (
    "uid bigint, ad_id bigint, birthday string, email string, fullname string, iconurl string, lastlogin string, "
    "mailaddr string, memberlevel string, password string, paymoney string, phone string, qq string, "
    "register string, regupdatetime string, unitname string, userip string, zipcode string, dt string, dn string")


def payer_day_totals(spark: SparkSession, source: str, result: str, checkpoint: str,
                     files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per (dt, dn, uid) payment counts and amounts current; every batch adds its own to the table."""
    payments = clean_payments(log_stream(spark, source, "payments", files_per_trigger))
    table = payer_days_table(spark, result)
    keys = ["dt", "dn", "uid"]

    def add(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("payments"), F.sum("paymoney").cast("decimal(30,4)").alias("amount")), keys, batch_id)

    query = (payments.writeStream.foreachBatch(add)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return run_until_caught_up(query)


def payer_days_table(spark: SparkSession, folder: str) -> DayPartitionedTable:
    """Per (dt, dn, uid) payment counts and amounts, partitioned by load day."""
    return DayPartitionedTable(spark, folder, PAYER_DAYS_DDL, lambda: F.col("dt"))


def daily_totals(payer_days: DataFrame) -> DataFrame:
    """Per (dt, dn): payment rows, total amount (NULL if no amount) and distinct payers."""
    return payer_days.groupBy("dt", "dn").agg(
        F.sum("payments").cast("long").alias("payments"), F.sum("amount").cast("decimal(30,4)").alias("amount"),
        F.count("uid").alias("payers"))


def stream_history(spark: SparkSession, source: str, tiers: DataFrame, state: str, checkpoint: str,
                   files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge streamed payments into the stored payment history, batch by batch.

    A batch reads and rewrites only the parts of the history that end on its first load day or later.
    """
    payments = clean_payments(log_stream(spark, source, "payments", files_per_trigger))
    contributions = f"{state}/contributions"

    def merge(batch: DataFrame, batch_id: int) -> None:
        contrib = day_deltas(batch, tiers).withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite_partitions(contrib, contributions, ["batch_id", "start_time"])
        stored = read_or_empty(spark, contributions, CONTRIB_DDL).where(F.col("batch_id") <= batch_id)
        first_day = stored.where(F.col("batch_id") == batch_id).agg(F.min("start_time")).first()[0]
        if first_day is None:
            return
        # A load day may come in several batches: its versions hold the sum of all.
        days = stored.where(F.col("start_time") >= F.lit(first_day)).groupBy("uid", "dn", "start_time").agg(
            F.sum("amount").cast("decimal(20,4)").alias("amount"), F.max("vip_level").alias("vip_level"))
        merge_into_table(spark, f"{state}/history", days, F.lit(first_day))

    query = (payments.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return run_until_caught_up(query)


def dedup_members(spark: SparkSession, source: str, table: str, checkpoint: str,
                  files_per_trigger: int | None = None) -> StreamingQuery:
    """Append masked member rows, each distinct row once across the whole stream and restarts.

    A batch is compared only with the stored rows of the load days it holds; no state is kept.
    """
    members = clean_members(log_stream(spark, source, "members", files_per_trigger))
    stored = members_table(spark, table)
    query = (members.writeStream.foreachBatch(stored.add_distinct)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return run_until_caught_up(query)


def members_table(spark: SparkSession, folder: str) -> DayPartitionedTable:
    """Distinct masked member rows, partitioned by load day."""
    return DayPartitionedTable(spark, folder, MEMBER_DDL, lambda: F.col("dt"))


# ---------------------------------------------------------------- jobs over raw tables

def payment_stream_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows, amount and distinct payers per load day and site after streaming the payment log."""
    folder = work_folder(spark, "payment-totals")
    payer_day_totals(spark, f"{root}/payments.parquet", f"{folder}/result", f"{folder}/checkpoint")
    return daily_totals(payer_days_table(spark, f"{folder}/result").read())


def payment_stream_history(spark: SparkSession, root: str) -> DataFrame:
    """The payment history after streaming the whole payment log."""
    folder = work_folder(spark, "payment-history-stream")
    tiers = clean_vip_levels(read_raw(spark, root, "vip_levels"))
    stream_history(spark, f"{root}/payments.parquet", tiers, f"{folder}/state", f"{folder}/checkpoint")
    return stored_history(spark, f"{folder}/state/history")


def member_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The member table after streaming the member log with exact repeats dropped."""
    folder = work_folder(spark, "member-dedup")
    dedup_members(spark, f"{root}/members.parquet", f"{folder}/member", f"{folder}/checkpoint")
    return members_table(spark, f"{folder}/member").read()
