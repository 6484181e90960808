"""Daily warehouse runs: every step of a load day, written in dependency order.

Each step replaces only the partitions it owns (dynamic partition
overwrite) or appends, so a rerun after a stop at any point ends with the
same tables as one clean run, and other days' partitions are never touched.
Tables live under a warehouse folder; work copies go to the session's
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusdw.functions import day_to_date
from campusdw.plans import dimensions, history, member, quiz
from campusdw.plans.loads import LOADS, cleaned, load_log, write_clean
from campusdw.session import work_folder
from campusdw.sources.sinks import overwrite_partitions, write_sorted
from campusdw.sources.specs import CLEAN_TABLES, LOOKUP_LOGS, raw_schema
from campusdw.sources.tables import RawTables

MEMBER_LOGS = ["members", "registrations", "payments", "vip_levels", "base_ads", "base_websites"]
QUIZ_LOGS = ["answers", "questions", "chapters", "site_courses", "paper_views", "majors"]


def clean_schema(spark: SparkSession, log: str) -> T.StructType:
    """Schema of a cleaned table, derived from its cleaning step."""
    return LOADS[log][1](spark.createDataFrame([], raw_schema(log))).schema


def read_clean(spark: SparkSession, warehouse: str, log: str) -> DataFrame:
    """A cleaned warehouse table read with its declared schema (partition columns stay text)."""
    return spark.read.schema(clean_schema(spark, log)).parquet(f"{warehouse}/{LOADS[log][0]}")


def load_frames(spark: SparkSession, raws: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Clean and write raw rows of several logs (keyed by log name) into their warehouse tables.

    Each write replaces only the (dt, dn) partitions present in its rows.
    Returns the rows each written table holds per load day and site after
    the load (days loaded earlier included), read back from the warehouse:
    ``table, dt, dn, rows``.
    """
    out = None
    for log, raw in raws.items():
        write_clean(LOADS[log][1](raw), warehouse, log)
        written = (read_clean(spark, warehouse, log)
                   .groupBy("dt", "dn").agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(LOADS[log][0]).alias("table"), "dt", "dn", "rows"))
        out = written if out is None else out.unionByName(written)
    return out


def write_quiz_dimensions(spark: SparkSession, dims: dict[str, DataFrame], warehouse: str,
                          day: str) -> dict[str, DataFrame]:
    """Write one day's dimensions into their warehouse tables; return them read back, cut to the day.

    Each write replaces only that day's (dt, dn) partitions.  The returned
    frames are scans of the written tables, ready for ``answer_detail_wide``.
    """
    written = {}
    for name, dim in dims.items():
        path = f"{warehouse}/{CLEAN_TABLES[name + '_dimension'].name}"
        overwrite_partitions(dim, path, ["dt", "dn"])
        written[name] = spark.read.schema(dim.schema).parquet(path).where(F.col("dt") == day)
    return written


def run_quiz_dimension_day(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str, day: str) -> None:
    """Dimension side of one load day: the five dimensions, then the wide answer detail.

    ``tables`` holds the day's cleaned answers, catalogs and lookups keyed by
    raw log name (exact repeated catalog rows removed).
    """
    dims = write_quiz_dimensions(spark, dimensions.quiz_dimensions(tables), warehouse, day)
    wide = dimensions.answer_detail_wide(tables["answers"], dims)
    overwrite_partitions(wide, f"{warehouse}/{CLEAN_TABLES['answer_detail_wide'].name}", ["dt", "dn"])


def load_logs(spark: SparkSession, raw_root: str, warehouse: str, logs: list[str], day: str | None) -> None:
    """Run the loads of ``logs`` for one day (or every day when ``day`` is None)."""
    for log in logs:
        load_log(spark, raw_root, warehouse, log, day)


def member_inputs(spark: SparkSession, warehouse: str) -> member.MemberInputs:
    return member.MemberInputs(*(read_clean(spark, warehouse, log) for log in
                                 ("members", "registrations", "base_ads", "base_websites", "payments", "vip_levels")))


REPORT_TABLES = {c: f"register_{c}_num" for c in member.REPORT_COLUMNS}


def run_member_day(spark: SparkSession, raw_root: str, warehouse: str, day: str) -> None:
    """Member side of one load day: six loads, profile, payment history, registration reports."""
    load_logs(spark, raw_root, warehouse, MEMBER_LOGS, day)
    inputs = member_inputs(spark, warehouse)
    overwrite_partitions(member.member_profiles(inputs, day), f"{warehouse}/member_profile", ["dt", "dn"])
    _merge_history(spark, warehouse, inputs, day)
    profile_schema = member.member_profiles(inputs, day).schema
    profile = spark.read.schema(profile_schema).parquet(f"{warehouse}/member_profile")
    member.write_registration_reports(spark, profile, f"{warehouse}/reports")


def _merge_history(spark: SparkSession, warehouse: str, inputs: member.MemberInputs, day: str) -> None:
    """Merge the day's payments into the stored history."""
    delta = history.day_deltas(inputs.payments.where(F.col("dt") == day), inputs.tiers)
    history.merge_into_table(spark, f"{warehouse}/payment_history", delta, day_to_date(F.lit(day)))


def registration_counts(spark: SparkSession, reports: str) -> DataFrame:
    """The six written registration count tables in long form."""
    frames = []
    for column, table in REPORT_TABLES.items():
        t = spark.read.schema(f"{column} string, num bigint, dt string, dn string").parquet(
            f"{reports}/{table}")
        frames.append(t.select(
            F.lit(column).alias("report"), F.col(column).alias("value"), "num", "dt", "dn"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def registration_counts_of_day(spark: SparkSession, warehouse: str, day: str) -> DataFrame:
    return registration_counts(spark, f"{warehouse}/reports").where(F.col("dt") == day)


def run_quiz_day(spark: SparkSession, raw_root: str, warehouse: str, day: str, with_lookups: bool = False) -> None:
    """Quiz side of one load day: six loads, the answer detail and the seven exam reports.

    With ``with_lookups`` the eleven lookup logs of the day are loaded too,
    and the five dimensions and the wide answer detail are written after
    the reports.
    """
    load_logs(spark, raw_root, warehouse, QUIZ_LOGS, day)
    answers = read_clean(spark, warehouse, "answers").where(F.col("dt") == day)
    catalogs = {name: read_clean(spark, warehouse, name).where(F.col("dt") == day).distinct()
                for name in quiz.CATALOGS}
    overwrite_partitions(quiz.answer_detail(answers, catalogs), f"{warehouse}/answer_detail", ["dt", "dn"])
    detail_schema = quiz.answer_detail(answers, catalogs).schema
    detail = spark.read.schema(detail_schema).parquet(f"{warehouse}/answer_detail").where(F.col("dt") == day)
    write_exam_reports(detail, day, f"{warehouse}/reports")
    if with_lookups:
        load_logs(spark, raw_root, warehouse, list(LOOKUP_LOGS), day)
        tables = {log: read_clean(spark, warehouse, log).where(F.col("dt") == day).distinct()
                  for log in [*quiz.CATALOGS, *LOOKUP_LOGS]}
        tables["answers"] = answers
        run_quiz_dimension_day(spark, tables, warehouse, day)


def write_exam_reports(detail: DataFrame, day: str, out: str) -> None:
    """Write the seven exam reports of a day from one cached read of the detail."""
    cached = detail.persist()
    try:
        overwrite_partitions(quiz.exam_report(cached, day), f"{out}/paper_avg_time_and_score", ["dt", "dn"])
        write_sorted(quiz.paper_score_segments(cached, day), f"{out}/paper_score_segment_user",
                     ["paperviewid", "seg"], ["dt", "dn"])
        overwrite_partitions(quiz.top_scores(cached, day), f"{out}/top3_user_detail", ["dt", "dn"])
        overwrite_partitions(quiz.bottom_scores(cached, day), f"{out}/low3_user_detail", ["dt", "dn"])
        overwrite_partitions(quiz.paper_pass_rate(cached, day), f"{out}/user_paper_detail", ["dt", "dn"])
        overwrite_partitions(quiz.question_accuracy(cached, day), f"{out}/user_question_detail", ["dt", "dn"])
        overwrite_partitions(quiz.paper_score_range(cached, day), f"{out}/paper_max_detail", ["dt", "dn"])
    finally:
        cached.unpersist()


EXAM_REPORT_DDL = ("paperviewid bigint, paperviewname string, avgscore decimal(4,1), avgspendtime decimal(10,1), "
                   "maxscore decimal(10,1), minscore decimal(10,1), dt string, dn string")


def written_exam_report(spark: SparkSession, reports: str, day: str) -> DataFrame:
    """Paper averages and score ranges of a day as written."""
    return spark.read.schema(EXAM_REPORT_DDL).parquet(f"{reports}/paper_avg_time_and_score").where(F.col("dt") == day)


# ---------------------------------------------------------------- jobs over raw tables

def member_day_run(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Run the member side for a load day (default: the latest) into a fresh warehouse.

    The warehouse is first loaded with the other days' logs, as a running
    warehouse would hold them; the day run then loads its day, builds
    the profile and history and writes the reports.  Returns the written
    registration counts of the day.
    """
    d = day or RawTables(spark, root).latest_day("members")
    warehouse = work_folder(spark, "member-warehouse")
    for log in ("members", "registrations", "payments"):
        write_clean(cleaned(spark, root, log).where(~F.col("dt").eqNullSafe(d)), warehouse, log)
    run_member_day(spark, root, warehouse, d)
    return registration_counts_of_day(spark, warehouse, d)


def quiz_day_run(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Run the quiz side for a load day (default: the latest) into a fresh warehouse.

    Returns the written paper averages and score ranges of the day.
    """
    d = day or RawTables(spark, root).latest_day("answers")
    warehouse = work_folder(spark, "quiz-warehouse")
    run_quiz_day(spark, root, warehouse, d)
    return written_exam_report(spark, f"{warehouse}/reports", d)


def registration_reports_daily(spark: SparkSession, root: str) -> DataFrame:
    """Write the six registration counts and the top payers over every profile day; return the counts in long form."""
    reports = work_folder(spark, "registration-reports")
    profile = member.member_profiles(member.MemberInputs.from_raw(spark, root))
    member.write_registration_reports(spark, profile, reports)
    return registration_counts(spark, reports)


def exam_reports_daily(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Write the seven exam reports of a load day (default: the latest); return the averages and score ranges."""
    d = day or RawTables(spark, root).latest_day("answers")
    reports = work_folder(spark, "exam-reports")
    write_exam_reports(quiz.answer_detail_daily(spark, root, d), d, reports)
    return written_exam_report(spark, reports, d)
