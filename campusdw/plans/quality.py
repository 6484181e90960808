"""Data-quality checks: quarantines and per-day counts of untrustworthy rows.

Loads keep every row; these jobs set aside or count the rows that cannot be
trusted, with the reasons, so a data team can follow them up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusdw.functions import day_to_date, parse_decimal
from campusdw.operators.relational import spread
from campusdw.sources.tables import RawTables

# Java regular expressions anchor with \z so a trailing line break never passes.
ELEVEN_DIGITS = r"^[0-9]{11}\z"


def _flag_count(flag: Column) -> Column:
    return F.sum(F.when(flag, F.col("_n")).otherwise(F.lit(0))).cast("long")


def _key_flag(keys: DataFrame, name: str) -> DataFrame:
    """Distinct lookup keys with a marker column."""
    return keys.distinct().withColumn(name, F.lit(True))


def member_quality(members: DataFrame, ads: DataFrame) -> DataFrame:
    """Per (dt, dn): rows, repeats, unusable names and phones, and unknown adverts.

    Rows are first grouped by their full content, so repeats and flags are
    counted from one pass over distinct rows with their multiplicity.
    """
    distinct_rows = members.groupBy(*members.columns).agg(F.count(F.lit(1)).alias("_n"))
    known = _key_flag(ads.select(F.col("adid").alias("ad_id"), "dn"), "_known_ad")
    flagged = distinct_rows.join(known, ["ad_id", "dn"], "left")
    return flagged.groupBy("dt", "dn").agg(
        F.sum("_n").cast("long").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("repeats"),
        _flag_count(F.col("fullname").isNull() | (F.trim(F.col("fullname")) == "")).alias("bad_name"),
        _flag_count(F.col("phone").isNull() | ~F.col("phone").rlike(ELEVEN_DIGITS)).alias("bad_phone"),
        _flag_count(F.col("_known_ad").isNull()).alias("unknown_ad"),
    )


def answer_quality(answers: DataFrame) -> DataFrame:
    """Per (dt, dn): rows, repeats, unscorable, out-of-range, anonymous and late rows."""
    distinct_rows = spread(answers, answers.columns).groupBy(*answers.columns).agg(F.count(F.lit(1)).alias("_n"))
    score = parse_decimal(F.col("score"), 10, 1)
    return distinct_rows.groupBy("dt", "dn").agg(
        F.sum("_n").cast("long").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("repeats"),
        _flag_count(score.isNull()).alias("bad_score"),
        _flag_count((score < 0) | (score > 100)).alias("out_of_range"),
        _flag_count(F.col("userid").isNull()).alias("null_user"),
        _flag_count(F.to_date("lasttime") < day_to_date(F.col("dt"))).alias("late"),
    )


def payment_quarantine(payments: DataFrame, tiers: DataFrame, members: DataFrame) -> DataFrame:
    """Payment rows failing any check, with the sorted list of failed checks."""
    tier_keys = _key_flag(tiers.select("vip_id", "dn"), "_tier")
    member_keys = members.select("uid", "dn").distinct().withColumn("_member", F.lit(True))
    amount = parse_decimal(F.col("paymoney"), 10, 4)
    checked = payments.join(tier_keys, ["vip_id", "dn"], "left").join(member_keys, ["uid", "dn"], "left")
    reasons = F.array_compact(F.array(
        F.when(amount.isNull(), F.lit("bad_amount")),
        F.when(amount < 0, F.lit("refund")),
        F.when(F.col("_member").isNull(), F.lit("unknown_member")),
        F.when(F.col("_tier").isNull(), F.lit("unknown_tier")),
    ))
    out = checked.select("uid", "paymoney", "siteid", "vip_id", "dt", "dn", reasons.alias("reasons"))
    return out.where(F.size("reasons") > 0)


# Catalog name reported as missing -> (raw catalog, id column).  Listed in name order.
ORPHAN_CHECKS = [("chapter", "chapters", "chapterid"), ("major", "majors", "majorid"),
                 ("paper_view", "paper_views", "paperviewid"), ("question", "questions", "questionid"),
                 ("site_course", "site_courses", "sitecourseid")]


def orphans(answers: DataFrame, catalogs: dict[str, DataFrame]) -> DataFrame:
    """Answers lacking a same-site catalog row in at least one catalog, with the catalogs missed."""
    out = answers.select("userid", "paperviewid", "questionid", "sitecourseid", "chapterid", "majorid",
                         "lasttime", "dt", "dn")
    flags = []
    for label, raw, id_col in ORPHAN_CHECKS:
        out = out.join(_key_flag(catalogs[raw].select(id_col, "dn"), f"_has_{label}"), [id_col, "dn"], "left")
        flags.append(F.when(F.col(f"_has_{label}").isNull(), F.lit(label)))
    missing = F.array_compact(F.array(*flags))
    result = out.select("userid", "paperviewid", "questionid", "sitecourseid", "chapterid", "majorid",
                        "lasttime", "dt", "dn", missing.alias("missing"))
    return result.where(F.size("missing") > 0)


# ---------------------------------------------------------------- jobs over raw tables

def member_data_quality(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return member_quality(raw.members, raw.base_ads)


def answer_log_validation(spark: SparkSession, root: str) -> DataFrame:
    return answer_quality(RawTables(spark, root).answers)


def payment_log_validation(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return payment_quarantine(raw.payments, raw.vip_levels, raw.members)


def orphan_answers(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    raw = RawTables(spark, root)
    d = day or raw.latest_day("answers")
    catalogs = {name: getattr(raw, name).where(F.col("dt") == d) for _, name, _ in ORPHAN_CHECKS}
    return orphans(raw.answers.where(F.col("dt") == d), catalogs)
