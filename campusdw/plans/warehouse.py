"""The whole warehouse in named catalog tables, rebuilt load day by load day.

Every day's run sees only what was logged up to that day.  It replaces the rows of its
own day, so a run can be repeated, and it is listed when it is done, so a rebuild
that was stopped goes on with the first unfinished day.

A member's latest registration and paid totals are kept as running state: a day merges its own
log rows into the state that the day before left and never reads older ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusdw.functions import day_to_date
from campusdw.operators.history import merge_history
from campusdw.plans import dimensions, history, member, quiz
from campusdw.plans.loads import cleaned
from campusdw.plans.runs import MEMBER_LOGS, QUIZ_LOGS
from campusdw.session import work_folder
from campusdw.sources.named import NamedTables
from campusdw.sources.sinks import stage
from campusdw.sources.specs import LOOKUP_LOGS, raw_schema
from campusdw.sources.tables import RawTables

LOADED = {
    "members": "dwd.dwd_member",
    "registrations": "dwd.dwd_member_regtype",
    "payments": "dwd.dwd_pcentermempaymoney",
    "vip_levels": "dwd.dwd_vip_level",
    "base_ads": "dwd.dwd_base_ad",
    "base_websites": "dwd.dwd_base_website",
    "answers": "dwd.dwd_qz_member_paper_question",
    "questions": "dwd.dwd_qz_question",
    "chapters": "dwd.dwd_qz_chapter",
    "site_courses": "dwd.dwd_qz_site_course",
    "paper_views": "dwd.dwd_qz_paper_view",
    "majors": "dwd.dwd_qz_major",
    "points": "dwd.dwd_qz_point",
    "papers": "dwd.dwd_qz_paper",
    "chapter_lists": "dwd.dwd_qz_chapter_list",
    "point_questions": "dwd.dwd_qz_point_question",
    "courses": "dwd.dwd_qz_course",
    "course_subjects": "dwd.dwd_qz_course_edusubject",
    "quiz_websites": "dwd.dwd_qz_website",
    "businesses": "dwd.dwd_qz_business",
    "center_papers": "dwd.dwd_qz_center_paper",
    "centers": "dwd.dwd_qz_center",
    "question_types": "dwd.dwd_qz_question_type",
}
PROFILE = "dws.dws_member"
HISTORY = "dws.dws_member_zipper"
DETAIL = "dws.dws_user_paper_detail"
DIMENSIONS = {name: f"dws.dws_qz_{name}" for name in dimensions.DIMENSION_NAMES}
REGISTRATION_REPORTS = {
    "appregurl": "ads.ads_register_appregurlnum",
    "sitename": "ads.ads_register_sitenamenum",
    "regsourcename": "ads.ads_register_regsourcenamenum",
    "adname": "ads.ads_register_adnamenum",
    "memberlevel": "ads.ads_register_memberlevelnum",
    "vip_level": "ads.ads_register_viplevelnum",
}
EXAM_REPORTS = {
    "ads.ads_paper_avgtimeandscore": quiz.paper_averages,
    "ads.ads_paper_maxdetail": quiz.paper_score_range,
    "ads.ads_paper_scoresegment_user": quiz.paper_score_segments,
    "ads.ads_top3_userdetail": quiz.top_scores,
    "ads.ads_low3_userdetail": quiz.bottom_scores,
    "ads.ads_user_paper_detail": quiz.paper_pass_rate,
    "ads.ads_user_question_detail": quiz.question_accuracy,
}
#: Reports that start from the sums per paper view.
SUMMED = (quiz.paper_averages, quiz.paper_score_range, quiz.paper_pass_rate)
TOP_PAYERS = "ads.ads_register_top3memberpay"

#: Running state by the load day ``after`` which it holds.
REGISTERED = "dws.dws_member_registered"
PAID = "dws.dws_member_paid"
STATE_PARTS = ("after", "dn")
MERGED = "dws.dws_member_zipper_merged"
STEPS = "dws.dws_finished_steps"

#: Small writes leave most of a cluster idle, so independent ones run side by side.
AT_ONCE = 6

INVENTORY = [*(LOADED[log] for log in ("members", "registrations", "payments", "questions", "answers")), PROFILE,
             *DIMENSIONS.values(), DETAIL, "ads.ads_paper_avgtimeandscore", "ads.ads_paper_scoresegment_user",
             "ads.ads_top3_userdetail", "ads.ads_user_paper_detail", "ads.ads_user_question_detail",
             REGISTRATION_REPORTS["appregurl"], REGISTRATION_REPORTS["vip_level"]]


def _together(writes: list[Callable[[], None]]) -> None:
    with ThreadPoolExecutor(AT_ONCE) as pool:
        for write in [pool.submit(write) for write in writes]:
            write.result()


def finished_days(tables: NamedTables, step: str) -> set[str]:
    """The load days for which a step is done; one short text for each day."""
    steps = tables.read(STEPS, "day string, step string", ("step",))
    return {day for (day,) in steps.where(F.col("step") == step).select("day").distinct().collect()}


def _finish(tables: NamedTables, step: str, day: str) -> None:
    tables.append(STEPS, tables.spark.createDataFrame([(day, step)], "day string, step string").coalesce(1), ("step",))


def load_day(tables: NamedTables, root: str, logs: list[str], day: str) -> None:
    """Load one day of several logs; logs without a load day are loaded whole."""
    def load(log: str) -> None:
        rows = cleaned(tables.spark, root, log, day)
        if "dt" in rows.columns:
            tables.replace_day(LOADED[log], rows, day)
        else:
            tables.replace_parts(LOADED[log], rows, ("dn",))

    _together([lambda log=log: load(log) for log in logs])


def _of_day(tables: NamedTables, table: str, day: str) -> DataFrame:
    return tables.read(table).where(F.col("dt") == day)


def _merged_state(tables: NamedTables, table: str, rows: DataFrame, day: str,
                  merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge a day's rows into the state of the load day before it; store and return the state after the day."""
    stored = tables.read(table, rows.withColumn("after", F.lit(day)).schema, STATE_PARTS)
    before = stored.where(F.col("after") < day).agg(F.max("after")).first()[0]
    known = stored.where(F.col("after") == F.lit(before)).select(*rows.columns)
    tables.replace_parts(table, merge(known.unionByName(rows)).withColumn("after", F.lit(day)), STATE_PARTS)
    return tables.read(table).where(F.col("after") == day).select(*rows.columns)


def write_profile_day(tables: NamedTables, day: str) -> None:
    """Write the profiles of a loaded day, as known on that day."""
    registered = _merged_state(tables, REGISTERED, _of_day(tables, LOADED["registrations"], day), day,
                               member.latest_registrations)
    tiers = tables.read(LOADED["vip_levels"])
    payments = member.payments_and_tiers(_of_day(tables, LOADED["payments"], day), tiers)
    paid = _merged_state(tables, PAID, member.summed_payments(payments), day, member.summed_payments)
    tables.replace_day(PROFILE, member.profile_rows(
        _of_day(tables, LOADED["members"], day), registered, tables.read(LOADED["base_ads"]),
        tables.read(LOADED["base_websites"]), paid, tiers), day)


def merge_history_day(tables: NamedTables, day: str) -> None:
    """Merge a loaded day's payments into the history.

    The merged versions are stored first, so that a replacement cut short is ended, not merged again.
    """
    versions = tables.read(HISTORY, history.HISTORY_DDL, tuple(history.HISTORY_PARTS))
    if day not in finished_days(tables, "history merged"):
        delta = history.day_deltas(_of_day(tables, LOADED["payments"], day), tables.read(LOADED["vip_levels"]))
        recent = versions.where(F.col("end_time") >= day_to_date(F.lit(day)))
        tables.replace_parts(MERGED, merge_history(recent, delta).withColumn("load_day", F.lit(day)), ("load_day",))
        _finish(tables, "history merged", day)
    merged = tables.read(MERGED).where(F.col("load_day") == day).drop("load_day")
    tables.replace_parts(HISTORY, merged, tuple(history.HISTORY_PARTS))


def write_registration_reports(tables: NamedTables, day: str) -> None:
    """The day's six registration counts, and the top payers of all days so far."""
    profiles = _of_day(tables, PROFILE, day)
    _together([lambda: tables.replace_parts(TOP_PAYERS, member.top_payers(tables.read(PROFILE)), ("dn",)),
               *[lambda column=column, table=table: tables.replace_day(
                   table, member.registration_count(profiles, column), day)
                 for column, table in REGISTRATION_REPORTS.items()]])


def run_member_day(tables: NamedTables, root: str, day: str) -> None:
    load_day(tables, root, MEMBER_LOGS, day)
    write_profile_day(tables, day)
    _together([lambda: merge_history_day(tables, day), lambda: write_registration_reports(tables, day)])


def write_exam_reports(tables: NamedTables, day: str) -> None:
    """Write the seven exam reports of a day from its stored detail.

    Three of them start from the same sums, a row per paper view name and site, which are stored first and shared.
    """
    detail = _of_day(tables, DETAIL, day)
    sums = stage(tables.spark, quiz.paper_sums(detail, quiz.PAPER), work_folder(tables.spark, "paper-sums"))
    reports = {table: report(detail, day, sums) if report in SUMMED else report(detail, day)
               for table, report in EXAM_REPORTS.items()}
    _together([lambda table=table, rows=rows: tables.replace_day(table, rows, day) for table, rows in reports.items()])


def run_quiz_day(tables: NamedTables, root: str, day: str) -> None:
    """Load a day's quiz logs; write the five dimensions, the answer detail and the seven exam reports."""
    load_day(tables, root, [*QUIZ_LOGS, *LOOKUP_LOGS], day)
    catalogs = {log: _of_day(tables, LOADED[log], day).distinct() for log in [*quiz.CATALOGS, *LOOKUP_LOGS]}
    writes = [lambda name=name, rows=rows: tables.replace_day(DIMENSIONS[name], rows, day)
              for name, rows in dimensions.quiz_dimensions(catalogs).items()]
    detail = quiz.answer_detail(_of_day(tables, LOADED["answers"], day), catalogs)
    _together([lambda: tables.replace_day(DETAIL, detail, day), *writes])
    write_exam_reports(tables, day)


def run_days(tables: NamedTables, root: str, logs: list[str], step: str, run: Callable[[NamedTables, str, str], None]) -> None:
    """Run a day job for every load day of ``logs`` that is not finished, in ascending order."""
    raw = RawTables(tables.spark, root)
    logged = reduce(DataFrame.unionByName, [raw.load_days(log) for log in logs if "dt" in raw_schema(log).fieldNames()])
    done = finished_days(tables, step)
    for (day,) in logged.where("dt is not null").distinct().orderBy("dt").collect():
        if day not in done:
            run(tables, root, day)
            _finish(tables, step, day)


def rebuild(tables: NamedTables, root: str) -> None:
    """Build or go on building the whole warehouse from the raw logs under ``root``."""
    _together([lambda: run_days(tables, root, MEMBER_LOGS, "member day", run_member_day),
               lambda: run_days(tables, root, QUIZ_LOGS, "quiz day", run_quiz_day)])


def inventory(tables: NamedTables) -> DataFrame:
    """Stored rows per table, load day and site."""
    return reduce(DataFrame.unionByName, [
        tables.read(table).groupBy("dt", "dn").agg(F.count(F.lit(1)).alias("num"))
        .select(F.lit(table).alias("table_name"), "dt", "dn", "num") for table in INVENTORY])


# ---------------------------------------------------------------- jobs over raw tables

def fresh_tables(spark: SparkSession) -> NamedTables:
    """An empty warehouse with databases of its own."""
    return NamedTables(spark, work_folder(spark, "warehouse"), f"_{uuid.uuid4().hex[:8]}")


def warehouse_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the whole warehouse in named tables; return its rows per table, load day and site."""
    tables = fresh_tables(spark)
    rebuild(tables, root)
    return inventory(tables)


def _profile_day(tables: NamedTables, root: str, day: str) -> None:
    load_day(tables, root, MEMBER_LOGS, day)
    write_profile_day(tables, day)


def member_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored profiles of every load day, each as known on its day."""
    tables = fresh_tables(spark)
    run_days(tables, root, MEMBER_LOGS, "profile day", _profile_day)
    return tables.read(PROFILE).select(*member.PROFILE_COLUMNS)
