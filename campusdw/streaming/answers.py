"""Streaming jobs over the answer log.

Ingest appends cleaned rows exactly once through Spark's file sink.
Running counts use Spark's state store (update mode) and upsert the
changed groups into a versioned result table.  Hourly activity is keyed by
event time with a watermark wide enough for rows three days late; a second
job shows the effect of a tight watermark, which drops later rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusdw.plans.loads import clean_answers
from campusdw.session import work_folder
from campusdw.sources.tables import read_raw
from campusdw.streaming.common import DayPartitionedTable, VersionedTable, log_stream, run_until_caught_up

ANSWER_TABLE_DDL = (
    "userid bigint, paperviewid bigint, chapterid bigint, sitecourseid bigint, questionid bigint, majorid bigint, "
    "useranswer string, istrue string, lasttime timestamp_ntz, opertype string, paperid bigint, "
    "spendtime decimal(12,2), score decimal(10,1), question_answer string, dt string, dn string")

PAPER_COUNTS_DDL = ("paperviewid bigint, dn string, answers bigint, scored bigint, passing bigint, "
                    "max_score decimal(10,1)")
USER_HOURS_DDL = "window_start timestamp_ntz, dn string, userid bigint, answers bigint"


def with_event_time(answers: DataFrame) -> DataFrame:
    """Add ``event_time``, the zone-less ``lasttime`` as a timestamp, for watermarks and windows.

    Groups also carry the exact hour of ``lasttime`` itself, so results do not
    depend on the session time zone.
    """
    return answers.withColumn("event_time", F.col("lasttime").cast("timestamp"))


def ingest_answers(spark: SparkSession, source: str, table: str, checkpoint: str,
                   files_per_trigger: int | None = None) -> StreamingQuery:
    """Append cleaned answers to ``table`` partitioned by (dt, dn); exactly once across restarts."""
    cleaned = clean_answers(log_stream(spark, source, "answers", files_per_trigger))
    query = (cleaned.writeStream.format("parquet").partitionBy("dt", "dn")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table))
    return run_until_caught_up(query)


def paper_counts(spark: SparkSession, source: str, result: str, checkpoint: str,
                 files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per (paperviewid, dn) answer, scored and passing counts and the top score current."""
    cleaned = clean_answers(log_stream(spark, source, "answers", files_per_trigger))
    running = cleaned.groupBy("paperviewid", "dn").agg(
        F.count(F.lit(1)).alias("answers"), F.count("score").alias("scored"),
        F.count(F.when(F.col("score") >= 60, 1)).alias("passing"), F.max("score").alias("max_score"))
    table = VersionedTable(spark, result, PAPER_COUNTS_DDL)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, ["paperviewid", "dn"], batch_id)

    query = (running.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return run_until_caught_up(query)


def hourly_user_activity(spark: SparkSession, source: str, result: str, checkpoint: str,
                         files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per (event hour, dn, userid) answer counts current; late rows land in their true hour.

    Counting per user keeps distinct examinees exact: the hourly view sums
    the rows and counts the users of each hour.  Every batch adds its counts to the
    table, so no state is kept and no row is too late or too early to count.
    """
    answers = log_stream(spark, source, "answers", files_per_trigger)
    table = user_hours_table(spark, result)
    keys = ["window_start", "dn", "userid"]

    def add(batch: DataFrame, batch_id: int) -> None:
        hours = batch.withColumn("window_start", F.date_trunc("hour", "lasttime").cast("timestamp_ntz"))
        table.add(hours.groupBy(*keys).agg(F.count(F.lit(1)).alias("answers")), keys, batch_id)

    query = (answers.writeStream.foreachBatch(add)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return run_until_caught_up(query)


def user_hours_table(spark: SparkSession, folder: str) -> DayPartitionedTable:
    """Per (hour, site, user) counts, partitioned by the hour's day so a batch rewrites only its days."""
    return DayPartitionedTable(spark, folder, USER_HOURS_DDL, lambda: F.date_format("window_start", "yyyyMMdd"))


def hourly_from_user_counts(user_hours: DataFrame) -> DataFrame:
    return user_hours.groupBy("window_start", "dn").agg(
        F.sum("answers").cast("long").alias("answers"), F.count("userid").alias("examinees"))


def hourly_counts_with_watermark(spark: SparkSession, source: str, table: str, checkpoint: str,
                                 delay: str = "1 day", files_per_trigger: int | None = None) -> StreamingQuery:
    """Hourly answer counts per site, finalised once the watermark passes; later rows are dropped."""
    answers = with_event_time(log_stream(spark, source, "answers", files_per_trigger))
    counts = answers.withWatermark("event_time", delay).groupBy(
        F.window("event_time", "1 hour"), F.date_trunc("hour", "lasttime").alias("window_start"), "dn"
    ).agg(F.count(F.lit(1)).alias("answers"))
    out = counts.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                        "dn", "answers")
    query = (out.writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table))
    return run_until_caught_up(query)


# ---------------------------------------------------------------- jobs over raw tables

def answer_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the answer log into a fresh cleaned answer table and return the table."""
    folder = work_folder(spark, "answer-stream")
    ingest_answers(spark, f"{root}/answers.parquet", f"{folder}/answer", f"{folder}/checkpoint")
    return spark.read.schema(ANSWER_TABLE_DDL).parquet(f"{folder}/answer")


def answer_stream_paper_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running per-paper-view counts after streaming the whole answer log."""
    folder = work_folder(spark, "paper-counts")
    paper_counts(spark, f"{root}/answers.parquet", f"{folder}/result", f"{folder}/checkpoint")
    return VersionedTable(spark, f"{folder}/result", PAPER_COUNTS_DDL).read()


def answer_stream_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Event-time hourly answers and examinees per site after streaming the whole answer log."""
    folder = work_folder(spark, "hourly-activity")
    hourly_user_activity(spark, f"{root}/answers.parquet", f"{folder}/result", f"{folder}/checkpoint")
    return hourly_from_user_counts(user_hours_table(spark, f"{folder}/result").read())


def stream_by_day(spark: SparkSession, answers: DataFrame, folder: str) -> None:
    """Land the log under ``folder`` a load day at a time, oldest first, and count each day before the next one lands.

    A day is written in parallel and read as one micro-batch, so the watermark moves from day to day.
    """
    days = [row.dt for row in answers.select("dt").distinct().orderBy("dt").collect()]
    for day in days:
        answers.where(F.col("dt").eqNullSafe(day)).write.mode("append").parquet(f"{folder}/landed")
        hourly_counts_with_watermark(spark, f"{folder}/landed", f"{folder}/result", f"{folder}/checkpoint")


def answer_stream_watermark_drop(spark: SparkSession, root: str) -> DataFrame:
    """Hourly answer counts finalised under a one-day watermark (rows later than that are dropped)."""
    folder = work_folder(spark, "watermark-drop")
    stream_by_day(spark, read_raw(spark, root, "answers"), folder)
    return spark.read.schema("window_start timestamp_ntz, window_end timestamp_ntz, dn string, answers bigint") \
        .parquet(f"{folder}/result")
