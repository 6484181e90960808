"""Daily runs: reruns are idempotent and other days' partitions stay untouched."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from campusdw.plans import runs
from campusdw.sources.sinks import finish_rewrite, record_rewrite
from campusdw.sources.tables import RawTables


def _snapshot(spark, path):
    return Counter(tuple(r) for r in spark.read.parquet(path).collect())


def test_quiz_day_rerun_leaves_tables_as_one_clean_run(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    days = sorted(r[0] for r in RawTables(spark, root).load_days("answers").collect())
    first, second = days[-2], days[-1]
    warehouse = tempfile.mkdtemp(prefix="run-")
    runs.run_quiz_day(spark, root, warehouse, first)
    detail_first = _snapshot(spark, f"{warehouse}/answer_detail/dt={first}")
    runs.run_quiz_day(spark, root, warehouse, second)
    once = {t: _snapshot(spark, f"{warehouse}/{t}") for t in ("answer", "answer_detail", "reports/top3_user_detail")}
    runs.run_quiz_day(spark, root, warehouse, second)
    again = {t: _snapshot(spark, f"{warehouse}/{t}") for t in once}
    assert once == again
    assert _snapshot(spark, f"{warehouse}/answer_detail/dt={first}") == detail_first


def test_member_day_rerun_keeps_history_and_reports(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    days = sorted(r[0] for r in RawTables(spark, root).load_days("members").collect())
    warehouse = tempfile.mkdtemp(prefix="run-")
    runs.load_logs(spark, root, warehouse, runs.MEMBER_LOGS, None)
    for day in days[-3:]:
        runs.run_member_day(spark, root, warehouse, day)
    history_once = _snapshot(spark, f"{warehouse}/payment_history")
    counts_once = Counter(tuple(r) for r in runs.registration_counts_of_day(spark, warehouse, days[-1]).collect())
    runs.run_member_day(spark, root, warehouse, days[-1])
    assert _snapshot(spark, f"{warehouse}/payment_history") == history_once
    counts_again = Counter(tuple(r) for r in runs.registration_counts_of_day(spark, warehouse, days[-1]).collect())
    assert counts_again == counts_once
    # The profile keeps one row per member and site per day even though the member log was appended twice.
    profile = spark.read.parquet(f"{warehouse}/member_profile").where(F.col("dt") == days[-1])
    assert profile.count() == profile.select("uid", "dn").distinct().count()


def test_an_interrupted_history_overwrite_is_finished(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/payment_history"
    stored = spark.createDataFrame([(1, "webA", 5), (2, "webB", 7)], "uid long, dn string, paid int")
    stored.write.parquet(f"{path}_copy")
    record_rewrite(spark, path, f"{path}_copy", done=False)
    # The stop came after one of two sites had been written.
    stored.where("dn = 'webA'").write.partitionBy("dn").parquet(path)
    finish_rewrite(spark, path, ["dn"])
    finish_rewrite(spark, path, ["dn"])
    assert {tuple(r) for r in spark.read.parquet(path).select("uid", "dn", "paid").collect()} == {
        (1, "webA", 5), (2, "webB", 7)}


def test_a_member_day_run_loads_each_day_once(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    warehouse = tempfile.mkdtemp(prefix="run-")
    monkeypatch.setattr(runs, "work_folder", lambda _, purpose: f"{warehouse}/{purpose}")
    assert runs.member_day_run(spark, root).count() > 0
    for log, table in (("members", "member"), ("base_ads", "base_ad")):
        written = spark.read.parquet(f"{warehouse}/member-warehouse/{table}")
        assert written.count() == spark.read.parquet(f"{root}/{log}.parquet").count()


def test_report_jobs_write_every_report(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-")
    monkeypatch.setattr(runs, "work_folder", lambda _, purpose: f"{folder}/{purpose}")
    runs.registration_reports_daily(spark, root)
    runs.exam_reports_daily(spark, root)
    assert len(os.listdir(f"{folder}/registration-reports")) == 7
    assert len(os.listdir(f"{folder}/exam-reports")) == 7
