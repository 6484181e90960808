"""Streams over day-by-day landing folders survive a stop and restart and equal the batch jobs."""

import os
import tempfile
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from campusdw.operators.history import HISTORY_COLUMNS
from campusdw.plans.history import history_from_payments
from campusdw.plans.loads import clean_answers, clean_members, cleaned
from campusdw.streaming import answers as answer_streams
from campusdw.streaming import payments as payment_streams
from campusdw.plans.history import stored_history
from campusdw.streaming.common import VersionedTable


def _land(table_path: str, folder: str, days: list[str], split_last: bool = False, prefix: str = "part") -> None:
    """Write one file per load day into a landing folder (the last day in two halves if asked)."""
    table = pq.read_table(table_path)
    for day in days:
        part = table.filter(pc.equal(table["dt"], day))
        if split_last and day == days[-1] and part.num_rows > 1:
            half = part.num_rows // 2
            pq.write_table(part.slice(0, half), os.path.join(folder, f"{prefix}-{day}-a.parquet"))
            pq.write_table(part.slice(half), os.path.join(folder, f"{prefix}-{day}-b.parquet"))
        else:
            pq.write_table(part, os.path.join(folder, f"{prefix}-{day}.parquet"))


def _days(table_path: str) -> list[str]:
    return sorted(set(pq.read_table(table_path, columns=["dt"])["dt"].to_pylist()))


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_answer_streams_resume_after_stop(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    src = os.path.join(root, "answers.parquet")
    days = _days(src)
    work = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    _land(src, landing, days[:4])
    table, ck = os.path.join(work, "answer"), os.path.join(work, "ck-ingest")
    counts, ck2 = os.path.join(work, "counts"), os.path.join(work, "ck-counts")
    hours, ck3 = os.path.join(work, "hours"), os.path.join(work, "ck-hours")
    answer_streams.ingest_answers(spark, landing, table, ck, files_per_trigger=1)
    answer_streams.paper_counts(spark, landing, counts, ck2, files_per_trigger=2)
    answer_streams.hourly_user_activity(spark, landing, hours, ck3, files_per_trigger=1)
    _land(src, landing, days[4:], split_last=True)
    answer_streams.ingest_answers(spark, landing, table, ck, files_per_trigger=1)
    answer_streams.paper_counts(spark, landing, counts, ck2, files_per_trigger=2)
    answer_streams.hourly_user_activity(spark, landing, hours, ck3, files_per_trigger=1)

    batch = cleaned(spark, root, "answers")
    streamed = spark.read.schema(answer_streams.ANSWER_TABLE_DDL).parquet(table)
    assert _multiset(streamed) == _multiset(batch.select(*streamed.columns))

    expected_counts = batch.groupBy("paperviewid", "dn").agg(
        F.count(F.lit(1)).alias("answers"), F.count("score").alias("scored"),
        F.count(F.when(F.col("score") >= 60, 1)).alias("passing"), F.max("score").alias("max_score"))
    got_counts = VersionedTable(spark, counts, answer_streams.PAPER_COUNTS_DDL).read()
    assert _multiset(got_counts) == _multiset(expected_counts.select(*got_counts.columns))

    expected_hours = batch.groupBy(F.date_trunc("hour", "lasttime").alias("window_start"), "dn").agg(
        F.count(F.lit(1)).cast("long").alias("answers"), F.countDistinct("userid").alias("examinees"))
    got_hours = answer_streams.hourly_from_user_counts(answer_streams.user_hours_table(spark, hours).read())
    assert _multiset(got_hours) == _multiset(expected_hours)


def test_payment_history_stream_equals_batch_history(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    src = os.path.join(root, "payments.parquet")
    days = _days(src)
    work = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    tiers = cleaned(spark, root, "vip_levels")
    _land(src, landing, days[:5], split_last=True)
    payment_streams.stream_history(spark, landing, tiers, os.path.join(work, "state"), os.path.join(work, "ck"),
                                   files_per_trigger=1)
    _land(src, landing, days[5:], split_last=True)
    payment_streams.stream_history(spark, landing, tiers, os.path.join(work, "state"), os.path.join(work, "ck"),
                                   files_per_trigger=1)
    got = stored_history(spark, os.path.join(work, "state", "history"))
    expected = history_from_payments(cleaned(spark, root, "payments"), tiers)
    assert _multiset(got.select(*HISTORY_COLUMNS)) == _multiset(expected.select(*HISTORY_COLUMNS))


def test_member_dedup_stream_keeps_each_distinct_row_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    src = os.path.join(root, "members.parquet")
    days = _days(src)
    work = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    _land(src, landing, days[:3])
    # The same day landed twice (a rerun of the export): its rows must not be written again.
    _land(src, landing, days[:1], prefix="again")
    table, ck = os.path.join(work, "member"), os.path.join(work, "ck")
    payment_streams.dedup_members(spark, landing, table, ck, files_per_trigger=1)
    _land(src, landing, days[3:])
    payment_streams.dedup_members(spark, landing, table, ck, files_per_trigger=1)
    got = payment_streams.members_table(spark, table).read()
    expected = clean_members(spark.read.parquet(src)).distinct()
    assert _multiset(got) == _multiset(expected.select(*got.columns))


def test_day_partitioned_table_rewrites_only_touched_days_and_replays_idempotently(spark):
    from pyspark.sql import functions as F

    from campusdw.streaming.common import DayPartitionedTable

    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "table")
    ddl = "dt string, uid bigint, amount bigint"
    table = DayPartitionedTable(spark, folder, ddl, lambda: F.col("dt"))
    table.upsert(spark.createDataFrame([("d1", 1, 10), ("d1", None, 5), ("d2", 2, 20)], ddl), ["dt", "uid"], 0)
    d1 = os.path.join(folder, "data", "_day=d1")
    d1_files = sorted(os.listdir(d1))
    update = spark.createDataFrame([("d2", 2, 25), ("d3", 3, 30)], ddl)
    table.upsert(update, ["dt", "uid"], 1)
    expected = {("d1", 1, 10), ("d1", None, 5), ("d2", 2, 25), ("d3", 3, 30)}
    assert set(map(tuple, table.read().collect())) == expected
    # day d1 was not touched by batch 1, so its files were not rewritten
    assert sorted(os.listdir(d1)) == d1_files
    # a replayed batch reuses its recorded stage and changes nothing
    table.upsert(update, ["dt", "uid"], 1)
    assert Counter(map(tuple, table.read().collect())) == Counter(expected)
    # a NULL key is replaced like any other key
    table.upsert(spark.createDataFrame([("d1", None, 7)], ddl), ["dt", "uid"], 2)
    assert set(map(tuple, table.read().collect())) == (expected - {("d1", None, 5)}) | {("d1", None, 7)}
    # the stage recorded for batch 2 wins over different rows offered for the same batch again
    table.upsert(spark.createDataFrame([("d1", None, 99)], ddl), ["dt", "uid"], 2)
    assert ("d1", None, 7) in set(map(tuple, table.read().collect()))


def test_a_clock_that_runs_ahead_costs_no_rows(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001", "answers.parquet")
    work = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(work, "landing")
    days = _days(src)[:3]
    early = spark.read.parquet(src).where(F.col("dt") == days[0]).limit(1).withColumn(
        "lasttime", F.expr("lasttime + INTERVAL 30 DAYS"))
    early.coalesce(1).write.parquet(landing)
    _land(src, landing, days)
    hours, checkpoint = os.path.join(work, "hours"), os.path.join(work, "checkpoint")
    answer_streams.hourly_user_activity(spark, landing, hours, checkpoint, files_per_trigger=1)
    counted = answer_streams.user_hours_table(spark, hours).read().agg(F.sum("answers")).first()[0]
    assert counted == spark.read.parquet(landing).count()


def test_the_watermark_drops_late_rows_only(spark):
    # Invented answers: the third day brings one row that is days late, and closes all earlier hours.
    rows = [("1", "2026-03-01 10:05:00"), ("1", "2026-03-03 09:00:00"), ("2", "2026-03-03 11:00:00"),
            ("3", "2026-03-01 10:20:00"), ("3", "2026-03-09 00:00:00"), ("4", "2026-03-09 01:00:00")]
    log = spark.createDataFrame(rows, "dt string, at string").select(
        "dt", F.lit("webA").alias("dn"), F.col("at").cast("timestamp_ntz").alias("lasttime"))
    work = tempfile.mkdtemp(prefix="run-")
    answer_streams.stream_by_day(spark, log.repartition(3, "lasttime"), work)
    found = {(str(r.window_start), r.answers) for r in spark.read.parquet(f"{work}/result").collect()}
    assert found == {("2026-03-01 10:00:00", 1), ("2026-03-03 09:00:00", 1), ("2026-03-03 11:00:00", 1)}


def test_a_load_day_lands_in_several_files(spark):
    # Invented answers of one day, in four parts.
    log = spark.range(0, 400, 1, 4).select(
        F.lit("1").alias("dt"), F.lit("webA").alias("dn"), F.lit("2026-03-01 10:05:00").cast("timestamp_ntz").alias("lasttime"))
    work = tempfile.mkdtemp(prefix="run-")
    answer_streams.stream_by_day(spark, log, work)
    assert len(spark.read.parquet(f"{work}/landed").inputFiles()) == 4
