"""Approximate distinct counts and quantiles for dashboards over very large logs.

Distinct counts use mergeable HyperLogLog sketches (exact while a sketch is
still in its small-set mode, a few percent error beyond); quantiles use
Spark's bounded-memory percentile sketch.  Both aggregate partially before
the shuffle, so a hot group never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusdw.plans.loads import cleaned
from campusdw.sources.tables import RawTables

# log2 of the sketch's register count: relative error about 1.04 / sqrt(2**14) = 0.8%.
SKETCH_LG_K = 14
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K)).cast("double")


def approx_examinees_per_paper(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct examinees per paper view, load day and site."""
    answers = RawTables(spark, root).answers
    return answers.groupBy("paperviewid", "dt", "dn").agg(approx_distinct(F.col("userid")).alias("examinees"))


def approx_daily_payers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct paying members per load day and site."""
    payments = RawTables(spark, root).payments
    return payments.groupBy("dt", "dn").agg(approx_distinct(F.col("uid")).alias("payers"))


def approx_score_quantiles(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Approximate median and 90th percentile of scores per paper view and site for a day."""
    d = day or RawTables(spark, root).latest_day("answers")
    answers = cleaned(spark, root, "answers", d).where(F.col("score").isNotNull())
    q = F.percentile_approx(F.col("score").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    agg = answers.groupBy("paperviewid", "dn").agg(q.alias("_q"))
    return agg.select("paperviewid", "dn", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.lit(d).alias("dt"))
