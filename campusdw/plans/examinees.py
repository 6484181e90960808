"""Answer-log analytics that need no catalog join: examinees, totals, ranks and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusdw.functions import day_to_date
from campusdw.operators.ranking import attach_dense_rank, top_rows
from campusdw.plans.loads import clean_answers, cleaned
from campusdw.sources.tables import RawTables


def user_totals(answers: DataFrame, day: str) -> DataFrame:
    """Per (userid, paperviewid, dn): distinct questions, rows, total score and time.

    ``answers`` are cleaned rows whose exact raw repeats were already removed.
    """
    rows = answers.where(F.col("userid").isNotNull())
    agg = rows.groupBy("userid", "paperviewid", "dn").agg(
        F.countDistinct("questionid").alias("questions"), F.count(F.lit(1)).alias("answers"),
        F.sum("score").cast("decimal(20,1)").alias("total_score"),
        F.sum("spendtime").cast("decimal(22,2)").alias("total_spend"))
    return agg.select("userid", "paperviewid", "dn", "questions", "answers", "total_score", "total_spend",
                      F.lit(day).alias("dt"))


def user_ranks(totals: DataFrame) -> DataFrame:
    """Dense rank of total score (descending, NULL last) within each paper view and site.

    Ranks are computed over the distinct totals of each paper view, then
    joined back, so the largest paper view never lands whole in one task.
    """
    ranked = attach_dense_rank(totals, ["paperviewid", "dn"], "total_score",
                               F.col("total_score").desc_nulls_last(), "rank")
    return ranked.select("userid", "paperviewid", "dn", "total_score", "rank", "dt")


def active_examinees(answers: DataFrame) -> DataFrame:
    return answers.groupBy("dt", "dn").agg(
        F.countDistinct("userid").alias("examinees"), F.count(F.lit(1)).alias("answers"),
        F.countDistinct("paperviewid").alias("papers"))


def lateness(answers: DataFrame) -> DataFrame:
    """Rows per load day, site and days between the answer and its load day."""
    late = F.datediff(day_to_date(F.col("dt")), F.to_date("lasttime")).cast("int")
    return answers.groupBy("dt", "dn", late.alias("days_late")).agg(F.count(F.lit(1)).alias("answers"))


def examinee_totals(answers: DataFrame) -> DataFrame:
    """Per examinee and site over all days: active days, papers, rows, mean score, first and last day.

    An examinee's distinct days and papers are collected and then measured.  Counted apart, they would make Spark
    copy every answer for each count, and the first and last day, being text, would make it sort all the copies.
    """
    rows = answers.where(F.col("userid").isNotNull())
    agg = rows.groupBy("userid", "dn").agg(
        F.collect_set("dt").alias("_days"), F.collect_set("paperviewid").alias("_papers"),
        F.count(F.lit(1)).alias("answers"), F.sum("score").alias("_ssum"), F.count("score").alias("_sn"))
    avg = F.when(F.col("_sn") > 0, F.col("_ssum").cast("double") / F.col("_sn"))
    return agg.select("userid", "dn", F.size("_days").cast("long").alias("days"),
                      F.size("_papers").cast("long").alias("papers"), "answers", avg.alias("avg_score"),
                      F.array_min("_days").alias("first_dt"), F.array_max("_days").alias("last_dt"))


def hardest(answers: DataFrame, day: str, k: int = 10) -> DataFrame:
    """The ``k`` questions answered wrong ('0') most often per site; ties by question id."""
    flag = F.col("question_answer")
    per_q = answers.groupBy("questionid", "dn").agg(
        F.count(F.when(flag == "0", 1)).alias("wrong"), F.count(F.when(flag.isin("0", "1"), 1)).alias("flagged"))
    ranked = top_rows(per_q.where(F.col("wrong") > 0), ["dn"], [F.col("wrong").desc(), F.col("questionid").asc()],
                      k, "position")
    return ranked.select("dn", "position", "questionid", "wrong", "flagged", F.lit(day).alias("dt"))


# ---------------------------------------------------------------- jobs over raw tables

def _day(spark: SparkSession, root: str, day: str | None) -> str:
    return day or RawTables(spark, root).latest_day("answers")


def _distinct_day_answers(spark: SparkSession, root: str, day: str) -> DataFrame:
    raw = RawTables(spark, root).answers.where(F.col("dt") == day)
    return clean_answers(raw.distinct())


def user_paper_totals(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Questions, rows, total score and time per user, paper view and site for a day."""
    d = _day(spark, root, day)
    return user_totals(_distinct_day_answers(spark, root, d), d)


def user_paper_rank(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Users of each paper view and site ranked by total score for a day."""
    d = _day(spark, root, day)
    return user_ranks(user_totals(_distinct_day_answers(spark, root, d), d))


def daily_active_examinees(spark: SparkSession, root: str) -> DataFrame:
    """Distinct examinees, rows and paper views per load day and site."""
    return active_examinees(RawTables(spark, root).answers)


def late_answer_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many answer rows arrived how many days late, per load day and site."""
    return lateness(RawTables(spark, root).answers)


def examinee_summary(spark: SparkSession, root: str) -> DataFrame:
    """Active days, papers, answers and mean score per examinee and site."""
    return examinee_totals(cleaned(spark, root, "answers"))


def hardest_questions(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The ten questions answered wrong most often per site for a day."""
    d = _day(spark, root, day)
    return hardest(cleaned(spark, root, "answers", d), d)
