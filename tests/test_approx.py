"""Approximate jobs stay within their error bounds of the exact answers."""

import math
import os

from pyspark.sql import functions as F

from campusdw.plans import approx
from campusdw.plans.loads import cleaned
from campusdw.sources.tables import RawTables


def _within(estimate, exact):
    if exact <= 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


def test_distinct_estimates(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    raw = RawTables(spark, root)
    est = {(r.paperviewid, r.dt, r.dn): r.examinees for r in approx.approx_examinees_per_paper(spark, root).collect()}
    exact = raw.answers.groupBy("paperviewid", "dt", "dn").agg(F.countDistinct("userid").alias("n")).collect()
    assert len(est) == len(exact)
    assert all(_within(est[(r.paperviewid, r.dt, r.dn)], r.n) for r in exact)
    payers = {(r.dt, r.dn): r.payers for r in approx.approx_daily_payers(spark, root).collect()}
    exact = raw.payments.groupBy("dt", "dn").agg(F.countDistinct("uid").alias("n")).collect()
    assert all(_within(payers[(r.dt, r.dn)], r.n) for r in exact)


def test_score_quantiles_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    day = RawTables(spark, root).latest_day("answers")
    got = {(r.paperviewid, r.dn): (r.p50, r.p90) for r in approx.approx_score_quantiles(spark, root, day).collect()}
    scores = (cleaned(spark, root, "answers", day).where(F.col("score").isNotNull())
              .groupBy("paperviewid", "dn").agg(F.sort_array(F.collect_list(F.col("score").cast("double"))).alias("s"))
              .collect())
    assert len(got) == len(scores)
    for r in scores:
        n = len(r.s)
        for q, value in zip((0.5, 0.9), got[(r.paperviewid, r.dn)]):
            target = math.ceil(q * n)
            lo = max(1, math.floor(target - 0.01 * n))
            hi = min(n, math.ceil(target + 0.01 * n))
            assert value in r.s[lo - 1:hi], (r.paperviewid, r.dn, q)
