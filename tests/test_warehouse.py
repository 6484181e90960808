"""The warehouse in named tables: equal to one-pass results, and safe to stop and to repeat."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from campusdw.plans import member, warehouse
from campusdw.plans.history import payment_history_daily_merge
from campusdw.plans.runs import MEMBER_LOGS
from campusdw.plans.stored import answer_detail_backfill
from campusdw.session import work_folder
from campusdw.sources.specs import LANDED_LOGS, LANDING_TABLE, RAW_DDL


@pytest.fixture(scope="module")
def root(spark, data_dir):
    """The first three load days of all logs."""
    folder = work_folder(spark, "test-logs")
    for table in [LANDING_TABLE, *(log for log in RAW_DDL if log not in LANDED_LOGS)]:
        rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{table}.parquet"))
        kept = rows.where("dt <= '20260304'") if "dt" in rows.columns else rows
        kept.coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder


def equal(one, other):
    other = other.select(*one.columns)
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_a_stopped_rebuild_goes_on_and_ends_the_same(spark, root, monkeypatch):
    tables = warehouse.fresh_tables(spark)
    monkeypatch.setattr(warehouse, "_together", lambda writes: [write() for write in writes])
    ran, run_day = [], warehouse.run_member_day

    def stopping(tables, root, day):
        ran.append(day)
        if len(ran) == 2:
            # Stopped after the merged history is stored and before it is in place.
            warehouse.load_day(tables, root, MEMBER_LOGS, day)
            monkeypatch.setattr(tables, "replace_parts", fail_on_history(tables.replace_parts))
            warehouse.merge_history_day(tables, day)
        run_day(tables, root, day)

    def fail_on_history(replace):
        def failing(table, rows, parts):
            if table == warehouse.HISTORY:
                raise KeyboardInterrupt
            replace(table, rows, parts)
        return failing

    with pytest.raises(KeyboardInterrupt):
        warehouse.run_days(tables, root, MEMBER_LOGS, "member day", stopping)
    monkeypatch.undo()
    # A session whose catalog has lost the tables finds them in their folder.
    for table in (warehouse.PROFILE, warehouse.STEPS, warehouse.HISTORY):
        spark.sql(f"DROP TABLE {tables.catalog_name(table)}")
    done = warehouse.finished_days(tables, "member day")
    assert done == set(ran[:1])
    warehouse.rebuild(tables, root)
    assert equal(tables.read(warehouse.HISTORY), payment_history_daily_merge(spark, root))
    assert equal(tables.read(warehouse.DETAIL), answer_detail_backfill(spark, root))
    profiles = tables.read(warehouse.PROFILE).select(*member.PROFILE_COLUMNS)
    last = max(warehouse.finished_days(tables, "member day"))
    assert equal(profiles.where(profiles.dt == last), member.member_profile_daily(spark, root, last))

    before = {tuple(row) for row in warehouse.inventory(tables).collect()}
    assert {row[0] for row in before} == set(warehouse.INVENTORY)
    warehouse.run_member_day(tables, root, last)
    assert {tuple(row) for row in warehouse.inventory(tables).collect()} == before
    assert equal(tables.read(warehouse.HISTORY), payment_history_daily_merge(spark, root))


def test_profiles_ignore_what_was_logged_later(spark, root):
    found = warehouse.member_profile_history(spark, root)
    raw = member.MemberInputs.from_raw(spark, root)
    day = sorted(r.dt for r in found.select("dt").distinct().collect())[1]
    known = member.MemberInputs(raw.members, raw.registrations.where(f"dt <= '{day}'"), raw.ads, raw.websites,
                                raw.payments.where(f"dt <= '{day}'"), raw.tiers)
    assert equal(found.where(found.dt == day), member.member_profiles(known, day))


def test_steps_finished_at_the_same_time_are_all_listed(spark):
    tables = warehouse.fresh_tables(spark)
    steps = [f"step {i}" for i in range(8)]

    def run(step):
        assert warehouse.finished_days(tables, step) == set()
        for day in ("20260301", "20260302"):
            warehouse._finish(tables, step, day)

    with ThreadPoolExecutor(len(steps)) as pool:
        list(pool.map(run, steps))
    assert all(warehouse.finished_days(tables, step) == {"20260301", "20260302"} for step in steps)


def test_exam_reports_share_what_they_read_of_the_detail(spark, monkeypatch):
    tables, day = warehouse.fresh_tables(spark), "20260301"
    rows = spark.createDataFrame(
        [(1, 7, "x", "A", "60.0", "2.00"), (1, 7, "x", "A", "60.0", "2.00"), (2, 7, None, "B", None, None),
         (None, 7, "x", "A", "10.5", None)],
        "userid long, paperviewid long, paperviewname string, dn string, score string, spendtime string").selectExpr(
        "*", "cast(7 as long) questionid", "'1' user_question_answer", "'c' chaptername", "'s' sitecoursename",
        "'m' majorname", "'n' shortname", f"'{day}' dt").withColumns(
        {"score": F.col("score").cast("decimal(10,1)"), "spendtime": F.col("spendtime").cast("decimal(12,2)")})
    tables.replace_day(warehouse.DETAIL, rows, day)
    scans, replace = {}, tables.replace_day

    def counting(table, report, day):
        plan = report._jdf.queryExecution().optimizedPlan().toString()
        scans[table] = sum("user_paper_detail" in line and "Relation" in line for line in plan.splitlines())
        replace(table, report, day)

    monkeypatch.setattr(tables, "replace_day", counting)
    warehouse.write_exam_reports(tables, day)
    assert [scans[f"ads.ads_{name}"] for name in ("paper_avgtimeandscore", "paper_maxdetail", "user_paper_detail")] == [0, 0, 0]
    for table, report in warehouse.EXAM_REPORTS.items():
        assert equal(tables.read(table), report(rows, day)), table
