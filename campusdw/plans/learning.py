"""What members do and learn over time: return after registration, mastery of knowledge points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusdw.functions import day_to_date, rounded_share
from campusdw.operators.relational import spread
from campusdw.sources.tables import RawTables


def marked_answers(answers: DataFrame) -> DataFrame:
    """Answers of known examinees that are right ('1') or wrong ('0'), with ``correct`` as 1 or 0."""
    marked = answers.where(F.col("userid").isNotNull() & F.col("question_answer").isin("0", "1"))
    return marked.withColumn("correct", F.col("question_answer").cast("int"))


def point_mastery(answers: DataFrame, point_questions: DataFrame, points: DataFrame) -> DataFrame:
    """Right and wrong answers per examinee, site and knowledge point that the question tests.

    An answer counts once for each distinct point linked to its question on its load day.
    Answers are counted per examinee and question before they meet the links, so the join
    sees one row for a question that someone answered many times.  An examinee's answers stay together,
    so that their points are added up where they are.
    """
    marked = marked_answers(answers).select("userid", "questionid", "dt", "dn", "correct")
    tried = spread(marked, ["userid", "dn"]).groupBy("userid", "questionid", "dt", "dn").agg(
        F.count(F.lit(1)).alias("answers"), F.sum("correct").alias("correct"))
    links = point_questions.select("pointid", "questionid", "dt", "dn").distinct()
    totals = tried.join(links, ["questionid", "dt", "dn"]).groupBy("userid", "pointid", "dn").agg(
        F.sum("correct").alias("correct"), F.sum("answers").alias("answers"))
    names = points.groupBy("pointid", "dn").agg(F.max_by("pointname", "dt").alias("pointname"))
    return totals.join(names, ["pointid", "dn"], "left").select(
        "userid", "pointid", "dn", "pointname", "correct", (F.col("answers") - F.col("correct")).alias("uncorrect"),
        rounded_share(F.col("correct"), F.col("answers")).alias("rate"))


def cohort_activity(registrations: DataFrame, answers: DataFrame) -> DataFrame:
    """Per first registration day and site: how many of its members answered questions n days later.

    A day counts by when the answer was given, not by when it was loaded.  Days on which nobody
    of a cohort was active have no row.
    """
    first = registrations.groupBy("uid", "dn").agg(F.min("dt").alias("cohort_dt"))
    active_days = answers.select(F.col("userid").alias("uid"), "dn", F.to_date("lasttime").alias("day")).distinct()
    after = F.date_diff("day", day_to_date(F.col("cohort_dt"))).alias("day_number")
    active = first.join(active_days, ["uid", "dn"]).select("cohort_dt", "dn", after).where("day_number >= 0").groupBy(
        "cohort_dt", "dn", "day_number").agg(F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy("cohort_dt", "dn").agg(F.count(F.lit(1)).alias("members"))
    return active.join(sizes, ["cohort_dt", "dn"]).select(
        "cohort_dt", "dn", "day_number", "members", "active", (F.col("active") / F.col("members")).alias("share"))


# ---------------------------------------------------------------- jobs over raw tables

def knowledge_point_mastery(spark: SparkSession, root: str) -> DataFrame:
    """Right and wrong answers per examinee and knowledge point over all load days."""
    raw = RawTables(spark, root)
    return point_mastery(raw.answers, raw.point_questions, raw.points)


def registration_cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    """Members who come back to answer questions, by days since they registered."""
    raw = RawTables(spark, root)
    return cohort_activity(raw.registrations, raw.answers)
