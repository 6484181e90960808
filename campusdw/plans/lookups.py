"""Jobs over the quiz lookup logs: their loads, the five dimensions of a load day and the wide answer detail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusdw.plans import dimensions, quiz
from campusdw.plans.loads import cleaned
from campusdw.plans.runs import load_frames, write_quiz_dimensions
from campusdw.session import work_folder
from campusdw.sources.specs import LOOKUP_LOGS
from campusdw.sources.tables import RawTables, read_raw

# Dimension -> its key and the name that its lookups give it.
LABELS = {
    "chapter": ("chapterid", "chapterlistname"),
    "course": ("sitecourseid", "coursename"),
    "major": ("majorid", "businessname"),
    "paper": ("paperviewid", "papername"),
    "question": ("questionid", "viewtypename"),
}


def day_tables(spark: SparkSession, root: str, day: str) -> dict[str, DataFrame]:
    """Cleaned catalogs and lookups of one load day, exact repeated rows once."""
    return {log: cleaned(spark, root, log, day, distinct=True) for log in [*quiz.CATALOGS, *LOOKUP_LOGS]}


def dimension_summary(dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension, key, load day and site: the name its lookups give it and its number of rows."""
    out = None
    for name, dim in dims.items():
        key, label = LABELS[name]
        rows = dim.groupBy(key, "dt", "dn").agg(F.min(label).alias("label"), F.count(F.lit(1)).alias("num")).select(
            F.lit(name).alias("dimension"), F.col(key).alias("id"), "label", "num", "dt", "dn")
        out = rows if out is None else out.unionByName(rows)
    return out


# ---------------------------------------------------------------- jobs over raw tables

def _day(spark: SparkSession, root: str, day: str | None) -> str:
    return day or RawTables(spark, root).latest_day("answers")


def quiz_lookup_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load every day's eleven lookup logs into a fresh warehouse; rows written per table, day and site."""
    return load_frames(spark, {log: read_raw(spark, root, log) for log in LOOKUP_LOGS},
                       work_folder(spark, "lookup-warehouse"))


def _written_dimensions(spark: SparkSession, root: str, day: str) -> dict[str, DataFrame]:
    return write_quiz_dimensions(spark, dimensions.quiz_dimensions(day_tables(spark, root, day)),
                                 work_folder(spark, "dimension-warehouse"), day)


def quiz_dimensions_daily(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Write the five dimensions of a load day (default: the newest answer day); return their keys, names and rows."""
    return dimension_summary(_written_dimensions(spark, root, _day(spark, root, day)))


def _dimension(spark: SparkSession, root: str, name: str, day: str | None) -> DataFrame:
    return dimensions.quiz_dimensions(day_tables(spark, root, _day(spark, root, day)))[name]


def chapter_dimension_daily(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Chapters of a load day with their list, points and the questions that test these."""
    return _dimension(spark, root, "chapter", day)


def course_dimension_daily(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Site courses of a load day with their course and its subjects."""
    return _dimension(spark, root, "course", day)


def major_dimension_daily(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Majors of a load day with their quiz website and business line."""
    return _dimension(spark, root, "major", day)


def paper_dimension_daily(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Paper views of a load day with their paper and the centers that offer them."""
    return _dimension(spark, root, "paper", day)


def question_dimension_daily(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Questions of a load day with their question type."""
    return _dimension(spark, root, "question", day)


def answer_detail_wide_daily(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The 119-column answer detail of a load day, joined to the day's written dimensions."""
    d = _day(spark, root, day)
    return dimensions.answer_detail_wide(cleaned(spark, root, "answers", d), _written_dimensions(spark, root, d))
