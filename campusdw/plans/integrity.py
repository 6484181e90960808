"""Exam integrity: examinees who gave the same wrong answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusdw.sources.tables import RawTables

PAPER = ["paperviewid", "dn"]


def _wrong_twos(known: DataFrame) -> DataFrame:
    """Every two wrong answers to different questions that an examinee gave in a paper view."""
    wrong = known.where((F.col("question_answer") == "0") & (F.btrim("useranswer") != "")).select(
        *PAPER, "userid", "questionid", "useranswer").distinct()
    # What only one examinee answered is shared with nobody and need not be combined.
    answer = [*PAPER, "questionid", "useranswer"]
    common = wrong.groupBy(*answer).agg(F.count(F.lit(1)).alias("examinees")).where("examinees > 1")
    given = wrong.join(common, answer, "left_semi").groupBy(*PAPER, "userid").agg(
        F.collect_list(F.struct("questionid", "useranswer")).alias("given"))
    later = F.filter("given", lambda other: other["questionid"] > F.col("one.questionid"))
    return given.select(*PAPER, "userid", "given", F.explode("given").alias("one")).select(
        *PAPER, "userid", "one", F.explode(later).alias("two"))


def shared_wrong(answers: DataFrame) -> DataFrame:
    """Pairs of examinees with at least two shared wrong answers in a paper view.

    Examinees meet on two equal answers at once, never on a single one, so only pairs that are part of the
    result are ever built, however many examinees fall for the same wrong option.  Of the shared
    questions, each but the first is the later one of some two; counting those and adding one gives their number.
    """
    known = answers.where(F.col("userid").isNotNull())
    twos = _wrong_twos(known)
    same = [F.col(f"a.{key}") == F.col(f"b.{key}") for key in (*PAPER, "one", "two")]
    pairs = twos.alias("a").join(twos.alias("b"), [*same, F.col("a.userid") < F.col("b.userid")]).groupBy(
        "a.paperviewid", "a.dn", F.col("a.userid").alias("userid_a"), F.col("b.userid").alias("userid_b")).agg(
        (F.count_distinct("a.two.questionid") + 1).alias("shared_wrong"))
    tried = known.groupBy(*PAPER, "userid").agg(F.collect_set("questionid").alias("tried"))
    for side in ("a", "b"):
        pairs = pairs.join(tried.select(*PAPER, F.col("userid").alias(f"userid_{side}"), F.col("tried").alias(f"tried_{side}")),
                           [*PAPER, f"userid_{side}"])
    both = F.size(F.array_intersect("tried_a", "tried_b")).cast("long")
    return pairs.select(*PAPER, "userid_a", "userid_b", "shared_wrong", both.alias("both_answered"),
                        (F.col("shared_wrong") / both).alias("share"))


def shared_wrong_answers(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of examinees who share wrong answers, over the answers of all days."""
    return shared_wrong(RawTables(spark, root).answers)
