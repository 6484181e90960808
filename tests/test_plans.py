"""Physical plans: filters and columns reach the scan, top-k cuts before the shuffle, no Python or cartesian steps.

Also the structural properties of the registration counts and the history.
"""

import os
import re

import pytest
from pyspark.sql import functions as F

from campusdw.plans import catalog, examinees, history, loads, member, quality, quiz
from campusdw.plans.member import REPORT_COLUMNS, MemberInputs, member_profiles, registration_count

JOBS = [
    loads.answer_log_load, member.member_profile_daily, member.top_payers_job, member.registrations_by_url,
    member.daily_member_funnel, quality.member_data_quality, quality.orphan_answers, history.payments_with_tier,
    history.payment_history_daily_merge, history.payment_history_snapshots, history.vip_tier_population_daily,
    quiz.answer_detail_daily, quiz.paper_score_segments_job, quiz.paper_pass_rate_job, quiz.top_scores_job,
    quiz.bottom_scores_job, quiz.paper_report_card, examinees.user_paper_rank, examinees.hardest_questions,
    catalog.question_change_capture,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation_or_cartesian_product(spark, root, job):
    plan = plan_text(job(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_day_filter_and_columns_reach_the_answer_scan(spark, root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(quiz.answer_detail_daily(spark, root))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "answers.parquet" in line]
    assert scans
    assert all(re.search(r"PushedFilters: \[[^\]]*EqualTo\(dt,\d{8}\)", s) for s in scans)
    # the detail never reads the answer's own paper id or operation type
    assert all("opertype" not in s.split("ReadSchema:")[1] for s in scans)


def test_top_payers_cut_each_group_before_the_shuffle(spark, root):
    plan = plan_text(member.top_payers_job(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [quiz.top_scores_job, quiz.bottom_scores_job], ids=lambda j: j.__name__)
def test_top_and_bottom_scores_cut_each_paper_before_the_shuffle(spark, root, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(job(spark, root))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_member_dedup_and_latest_registration_cut_before_the_shuffle(spark, root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(member.member_profile_daily(spark, root))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") >= 4
    members_scan = [line for line in plan.splitlines() if "members.parquet" in line]
    assert members_scan and all("EqualTo(dt," in s for s in members_scan)


def test_each_registration_count_sums_to_the_profile_rows(spark, data_dir):
    profile = member_profiles(MemberInputs.from_raw(spark, os.path.join(data_dir, "sf0.01"))).persist()
    try:
        rows = profile.count()
        for column in REPORT_COLUMNS:
            assert registration_count(profile, column).agg(F.sum("num")).first()[0] == rows, column
    finally:
        profile.unpersist()


def test_history_versions_chain_without_gap_or_overlap(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    h = history.history_from_payments(loads.cleaned(spark, root, "payments"), loads.cleaned(spark, root, "vip_levels"))
    per_key = h.groupBy("uid", "dn").agg(
        F.sum(F.when(F.col("end_time") == F.lit("9999-12-31").cast("date"), 1).otherwise(0)).alias("open"),
        F.sort_array(F.collect_list(F.struct("start_time", "end_time"))).alias("spans"))
    for r in per_key.collect():
        assert r.open == 1
        spans = r.spans
        assert all(a.end_time == b.start_time for a, b in zip(spans, spans[1:]))
        assert all(s.start_time < s.end_time for s in spans)


def test_examinee_totals_neither_copy_nor_sort_the_answers(spark):
    answers = spark.createDataFrame(
        [(1, "A", "20260302", 7, 5.0), (1, "A", "20260302", 7, 5.0), (1, "A", "20260301", None, None),
         (1, "B", None, 7, None), (None, "A", "20260301", 7, 1.0)],
        "userid long, dn string, dt string, paperviewid long, score double")
    totals = examinees.examinee_totals(answers)
    assert {tuple(row) for row in totals.collect()} == {
        (1, "A", 2, 1, 3, 5.0, "20260301", "20260302"), (1, "B", 0, 1, 1, None, None, None)}
    plan = plan_text(totals)
    assert "Expand" not in plan and "SortAggregate" not in plan
