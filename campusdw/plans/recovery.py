"""Bring back answers that the detail dropped because their day's catalog dump lacked a row.

Each catalog stands in for its own gaps: where a day's dump lacks a row, the latest earlier dump
that has it takes its place, and failing that the earliest later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusdw.plans import quiz
from campusdw.session import work_folder
from campusdw.sources.sinks import overwrite_partitions, stage, unsorted_writes
from campusdw.sources.tables import RawTables


def nearest_dumps(catalog: DataFrame, key: str, days: list[str]) -> DataFrame:
    """The catalog as if every one of ``days`` had a full dump; ``dt`` is the day that a row stands for.

    ``recovered`` is true where the row is from another day's dump.
    """
    day = F.col("day")
    dumps = catalog.groupBy(key, "dn").agg(F.collect_set("dt").alias("dumps")).withColumn(
        "day", F.explode(F.array(*map(F.lit, days)).cast("array<string>")))
    nearest = F.coalesce(F.array_max(F.filter("dumps", lambda dump: dump <= day)), F.array_min("dumps"))
    chosen = dumps.select(key, "dn", "day", nearest.alias("dt"))
    return (catalog.join(chosen, [key, "dn", "dt"]).withColumn("recovered", F.col("dt") != day)
            .drop("dt").withColumnRenamed("day", "dt"))


def whole_detail(answers: DataFrame, catalogs: dict[str, DataFrame], days: list[str]) -> DataFrame:
    """Detail rows of all answers; ``recovered`` tells those that their own day's dumps would drop.

    A day's own dump comes before all others, so one pass over the answers gives both kinds.
    Answers with an id that no dump of their site has stay out.
    """
    # Stored first: Spark then knows how small most of them are and need not shuffle the answers for these.
    folder = work_folder(answers.sparkSession, "stand-ins")
    stand_ins = {name: stage(answers.sparkSession, nearest_dumps(catalogs[name], key, days), folder)
                 for name, (key, _, _) in quiz.CATALOGS.items()}
    return quiz.answer_detail(answers, stand_ins, "recovered")


def write_whole_detail(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the answer detail of every day at ``path``, recovered answers included; return these.

    Each load day and site is replaced as a whole, so a rerun adds no row twice.
    """
    answers, catalogs = quiz.quiz_day_inputs(spark, root, None)
    days = [day for (day,) in RawTables(spark, root).load_days("answers").where("dt is not null").collect()]
    detail = stage(spark, whole_detail(answers, catalogs, days), work_folder(spark, "whole-answers"))
    with unsorted_writes(spark):
        overwrite_partitions(detail.drop("recovered"), path, ["dt", "dn"])
    return detail.where("recovered").drop("recovered")


def orphan_answer_recovery(spark: SparkSession, root: str) -> DataFrame:
    """The answers of all days that the nearest catalog dumps bring back into the stored detail."""
    return write_whole_detail(spark, root, work_folder(spark, "whole-answer-detail"))
