"""Tables kept over time: full rebuilds by load day, current rows by upsert, and quarantines.

Every writer takes the raw logs' folder and the table's folder, can be run again at
any time and returns the table as written.  The jobs at the end write fresh tables under
the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusdw.plans import catalog, member, quality, quiz
from campusdw.plans.loads import cleaned
from campusdw.session import work_folder
from campusdw.sources.sinks import append_partitions, finish_rewrite, overwrite_partitions, read_or_empty, rewrite_table
from campusdw.sources.tables import RawTables

BY_DAY = ["dt", "dn"]


def _written(rows: DataFrame, path: str) -> DataFrame:
    overwrite_partitions(rows, path, BY_DAY)
    return read_or_empty(rows.sparkSession, path, rows.schema)


def rebuild_profiles(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the member profile of every load day in one pass."""
    return _written(member.member_profiles(member.MemberInputs.from_raw(spark, root)), path)


def rebuild_answer_detail(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the answer detail day by day; a run after a stop goes on with the unfinished days.

    Finished days are listed in ``<path>_days``.
    """
    finished = read_or_empty(spark, f"{path}_days", "dt string")
    to_do = RawTables(spark, root).load_days("answers").where("dt is not null").join(finished, "dt", "left_anti")
    for (day,) in to_do.orderBy("dt").collect():
        overwrite_partitions(quiz.answer_detail_daily(spark, root, day), path, BY_DAY)
        append_partitions(spark.createDataFrame([(day,)], "dt string").coalesce(1), f"{path}_days", [])
    return read_or_empty(spark, path, quiz.answer_detail_backfill(spark, root).schema)


def upsert(rows: DataFrame, path: str, latest: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge rows into a table of current rows; ``latest`` picks the row that stays for each key."""
    spark = rows.sparkSession
    finish_rewrite(spark, path, ["dn"])
    stored = read_or_empty(spark, path, rows.schema)
    rewrite_table(latest(stored.unionByName(rows)), path, ["dn"])
    return read_or_empty(spark, path, rows.schema)


def quarantine_payments(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the payments that fail a check.  A day and site without any keeps the rows it had."""
    return _written(quality.payment_log_validation(spark, root), path)


def quarantine_orphans(spark: SparkSession, root: str, path: str, day: str) -> DataFrame:
    """Write a day's answers without a catalog row.  A site without any keeps the rows it had."""
    return _written(quality.orphan_answers(spark, root, day), path).where(F.col("dt") == day)


# ---------------------------------------------------------------- jobs over raw tables

def member_profile_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The written member profiles of every load day (the report-facing columns)."""
    return rebuild_profiles(spark, root, work_folder(spark, "member-profile")).select(*member.BACKFILL_COLUMNS)


def answer_detail_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The written answer detail of every load day, each day joined to its own catalog dump."""
    return rebuild_answer_detail(spark, root, work_folder(spark, "answer-detail"))


def member_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The stored current-member table after upserting every day's masked member rows."""
    return upsert(cleaned(spark, root, "members"), work_folder(spark, "current-members"), member.current_members)


def question_bank_current(spark: SparkSession, root: str) -> DataFrame:
    """The stored current question table after upserting every daily dump."""
    bank = upsert(cleaned(spark, root, "questions"), work_folder(spark, "current-questions"), catalog.latest_questions)
    return bank.withColumnRenamed("dt", "last_seen").select(*catalog.CURRENT_QUESTION_COLUMNS)


def payment_log_validation(spark: SparkSession, root: str) -> DataFrame:
    """The written quarantine of payments that cannot be trusted."""
    return quarantine_payments(spark, root, work_folder(spark, "payment-quarantine"))


def orphan_answers(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The written quarantine of a load day's answers (default: the latest) that lack a catalog row."""
    return quarantine_orphans(spark, root, work_folder(spark, "orphan-answers"),
                              day or RawTables(spark, root).latest_day("answers"))
