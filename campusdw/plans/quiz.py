"""Quiz side: the wide answer detail and the exam reports built on it.

The answer detail joins each answer of a load day to that day's site
course, chapter, major, paper view and question rows of the same site.
Catalog dumps are deduplicated first; Spark broadcasts those below its size
threshold and shuffle-joins larger ones, with AQE splitting the hot paper view.  Reports count detail rows (repeats and fan-out included).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusdw.functions import rounded_mean, rounded_share, score_band
from campusdw.operators.ranking import attach_dense_rank
from campusdw.operators.text import join_sorted_text
from campusdw.plans.loads import cleaned
from campusdw.sources.tables import RawTables

DETAIL_COLUMNS = [
    "userid", "paperviewid", "paperviewname", "paperid", "chapterid", "chaptername", "chapterlistid",
    "sitecourseid", "sitecoursename", "courseid", "siteid", "majorid", "majorname", "shortname", "questionid",
    "questypeid", "question_answer", "question_score", "useranswer", "istrue", "user_question_answer", "score",
    "spendtime", "lasttime", "dt", "dn",
]

RANK_COLUMNS = ["userid", "paperviewid", "paperviewname", "chaptername", "sitecoursename", "majorname",
                "shortname", "score", "rank", "dt", "dn"]

# Catalog -> (id column, columns the detail takes from it, renames).
CATALOGS = {
    "site_courses": ("sitecourseid", ["sitecoursename", "courseid", "siteid"], {}),
    "chapters": ("chapterid", ["chaptername", "chapterlistid"], {}),
    "majors": ("majorid", ["majorname", "shortname"], {}),
    "paper_views": ("paperviewid", ["paperviewname", "paperid"], {}),
    "questions": ("questionid", ["questypeid", "answer", "score"],
                  {"answer": "question_answer", "score": "question_score"}),
}


def _catalog_side(catalog: DataFrame, name: str, keys: list[str | Column]) -> DataFrame:
    """A deduplicated catalog cut to the columns the detail needs."""
    id_col, cols, renames = CATALOGS[name]
    return catalog.select(id_col, *keys, *[F.col(c).alias(renames.get(c, c)) for c in cols])


def answer_detail(answers: DataFrame, catalogs: dict[str, DataFrame], flag: str | None = None) -> DataFrame:
    """Star-join cleaned answers to the five deduplicated catalogs on id + dn + dt.

    An answer without a match in any catalog is dropped; a match to several
    distinct rows yields one row per combination.  ``flag`` names a boolean column of
    every catalog; the detail then has it too, true where any of the matched rows has it true.
    """
    keys = ["dn", "dt"]
    detail = answers.select(
        "userid", "paperviewid", "chapterid", "sitecourseid", "questionid", "majorid", "useranswer", "istrue",
        F.col("question_answer").alias("user_question_answer"), "score", "spendtime", "lasttime", "dt", "dn")
    for name, (id_col, _, _) in CATALOGS.items():
        flags = [F.col(flag).alias(f"{flag}_{name}")] if flag else []
        detail = detail.join(_catalog_side(catalogs[name], name, [*keys, *flags]), [id_col, *keys], "inner")
    if not flag:
        return detail.select(*DETAIL_COLUMNS)
    return detail.select(*DETAIL_COLUMNS, reduce(Column.__or__, [F.col(f"{flag}_{name}") for name in CATALOGS]).alias(flag))


def quiz_day_inputs(spark: SparkSession, root: str, day: str | None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Cleaned answers and cleaned catalogs, each cut to ``day`` (or every day).

    Exact repeated catalog rows are dropped before cleaning, so they count once.
    """
    answers = cleaned(spark, root, "answers", day)
    return answers, {name: cleaned(spark, root, name, day, distinct=True) for name in CATALOGS}


def paper_sums(detail: DataFrame, by: list[str]) -> DataFrame:
    """What the reports by paper view add up per group; each takes the columns it needs.

    Reports of the same detail can share it: they take it, grouped by ``PAPER``, as ``sums``.
    """
    s = F.col("score")
    return detail.groupBy(*by).agg(
        F.sum("score").alias("_ssum"), F.count("score").alias("_sn"),
        F.sum("spendtime").alias("_tsum"), F.count("spendtime").alias("_tn"),
        F.max("score").alias("maxscore"), F.min("score").alias("minscore"),
        _count_if((s >= 0) & (s <= 60)).alias("unpass"), _count_if(s >= 60).alias("_pass_name"))


def paper_stats(detail: DataFrame, by: list[str], sums: DataFrame | None = None) -> DataFrame:
    """Means (exact, half away from zero), extremes and counts of score per group."""
    return (paper_sums(detail, by) if sums is None else sums).select(
        *by,
        rounded_mean(F.col("_ssum"), F.col("_sn"), 1, 4, 1).alias("avgscore"),
        rounded_mean(F.col("_tsum"), F.col("_tn"), 2, 10, 1).alias("avgspendtime"),
        "maxscore", "minscore",
    )


PAPER = ["paperviewid", "paperviewname", "dn"]


def paper_averages(detail: DataFrame, day: str, sums: DataFrame | None = None) -> DataFrame:
    return paper_stats(detail, PAPER, sums).select(*PAPER[:2], "avgscore", "avgspendtime", F.lit(day).alias("dt"), "dn")


def paper_score_range(detail: DataFrame, day: str, sums: DataFrame | None = None) -> DataFrame:
    return paper_stats(detail, PAPER, sums).select(*PAPER[:2], "maxscore", "minscore", F.lit(day).alias("dt"), "dn")


def exam_report(detail: DataFrame, day: str) -> DataFrame:
    """Averages and score range per paper view name and site in one aggregation."""
    return paper_stats(detail, PAPER).select(*PAPER[:2], "avgscore", "avgspendtime", "maxscore", "minscore",
                                             F.lit(day).alias("dt"), "dn")


def paper_score_segments(detail: DataFrame, day: str) -> DataFrame:
    """Comma-joined user ids (sorted as text, repeats kept) per paper view name, band and site."""
    banded = detail.select(*PAPER, score_band(F.col("score")).alias("seg"),
                           F.col("userid").cast("string").alias("uid_text"))
    out = join_sorted_text(banded, ["paperviewid", "paperviewname", "seg", "dn"], "uid_text", "userids")
    return out.select("paperviewid", "paperviewname", "seg", "userids", F.lit(day).alias("dt"), "dn")


def paper_score_segment_users(detail: DataFrame, day: str) -> DataFrame:
    """Answer rows per paper view name, band, site and user: the bands' lists in a form that no hot view outgrows."""
    banded = detail.select(*PAPER, score_band(F.col("score")).alias("seg"), "userid")
    return banded.groupBy(*PAPER, "seg", "userid").agg(F.count(F.lit(1)).alias("answers")).select(
        *PAPER[:2], "seg", "userid", "answers", F.lit(day).alias("dt"), "dn")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def paper_pass_rate(detail: DataFrame, day: str, sums: DataFrame | None = None) -> DataFrame:
    """Failing rows (0..60) per name and passing rows (>= 60, all names) per view; both must be present."""
    w = Window.partitionBy("paperviewid", "dn")
    per_name = paper_sums(detail, PAPER) if sums is None else sums
    both = per_name.withColumn("pass", F.sum("_pass_name").over(w)).where((F.col("unpass") > 0) & (F.col("pass") > 0))
    return both.select(*PAPER[:2], "unpass", "pass",
                       rounded_share(F.col("pass"), F.col("pass") + F.col("unpass")).alias("rate"),
                       F.lit(day).alias("dt"), "dn")


def paper_pass_rate_exclusive(detail: DataFrame, day: str) -> DataFrame:
    """Pass rate per view and site where 60 passes only and one-sided views are kept."""
    s = F.col("score")
    agg = detail.groupBy("paperviewid", "dn").agg(
        _count_if((s >= 0) & (s < 60)).alias("unpass"), _count_if(s >= 60).alias("pass"),
        F.count("score").alias("_scored"))
    return agg.where(F.col("_scored") > 0).select(
        "paperviewid", "unpass", "pass", rounded_share(F.col("pass"), F.col("pass") + F.col("unpass")).alias("rate"),
        F.lit(day).alias("dt"), "dn")


def _accuracy(detail: DataFrame, by: list[str]) -> DataFrame:
    flag = F.col("user_question_answer")
    return detail.groupBy(*by).agg(_count_if(flag == "1").alias("correct"), _count_if(flag == "0").alias("uncorrect"))


def question_accuracy(detail: DataFrame, day: str, keep_one_sided: bool = False) -> DataFrame:
    """Right ('1') and wrong ('0') rows per question and site and the share right."""
    acc = _accuracy(detail, ["questionid", "dn"])
    if keep_one_sided:
        acc = acc.where(F.col("correct") + F.col("uncorrect") > 0)
    else:
        acc = acc.where((F.col("correct") > 0) & (F.col("uncorrect") > 0))
    return acc.select("questionid", "uncorrect", "correct",
                      rounded_share(F.col("correct"), F.col("correct") + F.col("uncorrect")).alias("rate"),
                      F.lit(day).alias("dt"), "dn")


def chapter_accuracy(detail: DataFrame, day: str) -> DataFrame:
    acc = _accuracy(detail, ["chapterid", "chaptername", "dn"])
    return acc.select("chapterid", "chaptername", "dn", "correct", "uncorrect",
                      rounded_share(F.col("correct"), F.col("correct") + F.col("uncorrect")).alias("rate"),
                      F.lit(day).alias("dt"))


def top_scores(detail: DataFrame, day: str, k: int = 3) -> DataFrame:
    """Rows holding one of the ``k`` highest distinct scores per paper view (all sites)."""
    ranked = attach_dense_rank(detail, ["paperviewid"], "score", F.col("score").desc_nulls_last()).where(
        F.col("rank") <= k)
    return ranked.select(*RANK_COLUMNS[:-2], F.lit(day).alias("dt"), "dn")


def bottom_scores(detail: DataFrame, day: str, k: int = 3) -> DataFrame:
    """Rows holding one of the ``k`` lowest distinct scores per paper view; NULL ranks first."""
    ranked = attach_dense_rank(detail, ["paperviewid"], "score", F.col("score").asc_nulls_first()).where(
        F.col("rank") <= k)
    return ranked.select(*RANK_COLUMNS[:-2], F.lit(day).alias("dt"), "dn")


def report_card(detail: DataFrame, day: str) -> DataFrame:
    """One summary row per paper view and site."""
    s = F.col("score")
    agg = detail.groupBy("paperviewid", "dn").agg(
        F.min("paperviewname").alias("paperviewname"), F.count(F.lit(1)).alias("rows"),
        F.countDistinct("userid").alias("examinees"), F.sum("score").alias("_ssum"), F.count("score").alias("_sn"),
        F.max("score").alias("maxscore"), F.min("score").alias("minscore"), _count_if(s >= 60).alias("_pass"))
    return agg.select("paperviewid", "dn", "paperviewname", "rows", "examinees",
                      rounded_mean(F.col("_ssum"), F.col("_sn"), 1, 4, 1).alias("avgscore"), "maxscore", "minscore",
                      rounded_share(F.col("_pass"), F.col("_sn")).alias("pass_share"), F.lit(day).alias("dt"))


def score_summary(detail: DataFrame, by: list[str], day: str) -> DataFrame:
    """Rows, distinct examinees, exact mean score and passing rows per group."""
    agg = detail.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("userid").alias("examinees"),
        F.sum("score").alias("_ssum"), F.count("score").alias("_sn"), _count_if(F.col("score") >= 60).alias("passing"))
    return agg.select(*by, "rows", "examinees", rounded_mean(F.col("_ssum"), F.col("_sn"), 1, 4, 1).alias("avgscore"),
                      "passing", F.lit(day).alias("dt"))


# ---------------------------------------------------------------- jobs over raw tables

def _day(spark: SparkSession, root: str, day: str | None) -> str:
    return day or RawTables(spark, root).latest_day("answers")


def _detail(spark: SparkSession, root: str, day: str | None) -> tuple[DataFrame, str]:
    d = _day(spark, root, day)
    return answer_detail(*quiz_day_inputs(spark, root, d)), d


def answer_detail_daily(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The wide answer detail of one load day (default: the latest)."""
    return _detail(spark, root, day)[0]


def answer_detail_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The answer detail of every load day, each day joined to its own catalog dump."""
    return answer_detail(*quiz_day_inputs(spark, root, None))


def _report(fn):
    def job(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
        detail, d = _detail(spark, root, day)
        return fn(detail, d)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


paper_averages_job = _report(paper_averages)
paper_score_range_job = _report(paper_score_range)
paper_score_segments_job = _report(paper_score_segments)
paper_score_segment_users_job = _report(paper_score_segment_users)
paper_pass_rate_job = _report(paper_pass_rate)
paper_pass_rate_exclusive_job = _report(paper_pass_rate_exclusive)
question_accuracy_job = _report(question_accuracy)
question_accuracy_by_chapter = _report(chapter_accuracy)
top_scores_job = _report(top_scores)
bottom_scores_job = _report(bottom_scores)
paper_report_card = _report(report_card)


def question_accuracy_one_sided(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Question accuracy that keeps questions answered only right or only wrong."""
    detail, d = _detail(spark, root, day)
    return question_accuracy(detail, d, keep_one_sided=True)


def score_summary_by_major(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Detail rows, examinees, mean score and passing rows per major and site."""
    detail, d = _detail(spark, root, day)
    return score_summary(detail, ["majorid", "majorname", "shortname", "dn"], d)


def score_summary_by_site_course(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Detail rows, examinees, mean score and passing rows per site course and site."""
    detail, d = _detail(spark, root, day)
    return score_summary(detail, ["sitecourseid", "sitecoursename", "dn"], d)
