"""Quiz catalogs over time: current question bank, daily change capture, name conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusdw.operators.relational import pick_one, text_order
from campusdw.sources.tables import RawTables

CURRENT_QUESTION_COLUMNS = ["questionid", "dn", "last_seen", "parentid", "questypeid", "content", "answer",
                            "score", "splitscore", "status", "modifystatus"]


def latest_questions(questions: DataFrame) -> DataFrame:
    """One row per (questionid, dn): its newest dump's row (ties: smallest row as text).

    Applying this to the union of a current table and new dumps is an upsert
    that ignores merge order and replays.
    """
    return pick_one(questions, ["questionid", "dn"], [F.col("dt").desc()] + text_order(questions.columns))


def question_changes(questions: DataFrame) -> DataFrame:
    """Inserts, updates and deletes between consecutive load days, per question and site.

    Each day's rows are paired with the next load day by an equi-join on the
    day, then matched to that day's rows with a full outer join by key.
    """
    rows = questions.distinct()
    payload = [c for c in rows.columns if c not in ("questionid", "dn", "dt")]
    days = rows.select("dt").distinct()
    # The list of load days is tiny (one row per day), so one ordered window is cheap.
    next_day = days.withColumn("next_dt", F.lead("dt").over(Window.orderBy("dt"))).where(F.col("next_dt").isNotNull())
    body = F.struct(*payload)
    before = rows.join(next_day, "dt").select("questionid", "dn", F.col("next_dt").alias("dt"),
                                             body.alias("_old"))
    after = rows.join(next_day.select(F.col("next_dt").alias("dt")), "dt").select(
        "questionid", "dn", "dt", body.alias("_new"))
    paired = before.join(after, ["questionid", "dn", "dt"], "full_outer")
    change = (F.when(F.col("_old").isNull(), F.lit("insert"))
              .when(F.col("_new").isNull(), F.lit("delete"))
              .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("update")))
    return paired.select("questionid", "dn", "dt", change.alias("change_type")).where(
        F.col("change_type").isNotNull())


def name_conflicts(paper_views: DataFrame) -> DataFrame:
    """Paper views carrying more than one name on the same load day, with the names and site count."""
    agg = paper_views.groupBy("paperviewid", "dt").agg(
        F.sort_array(F.collect_set("paperviewname")).alias("names"), F.countDistinct("dn").alias("sites"))
    return agg.where(F.size("names") > 1)


# ---------------------------------------------------------------- jobs over raw tables

def question_change_capture(spark: SparkSession, root: str) -> DataFrame:
    """Question inserts, updates and deletes between consecutive daily dumps."""
    return question_changes(RawTables(spark, root).questions)


def paper_view_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Paper views named differently on different sites on the same day."""
    return name_conflicts(RawTables(spark, root).paper_views)
