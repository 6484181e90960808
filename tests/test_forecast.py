"""Forecasts of payments on the coming day: what they may use, and how well they rank and fit."""

import math
import os
import random

from pyspark.sql import functions as F

from campusdw.plans.forecast import next_day_payers
from campusdw.session import work_folder
from campusdw.sources.specs import raw_schema

DAYS = [f"202603{day:02}" for day in range(2, 12)]


def write(spark, folder, log, rows):
    names = raw_schema(log).fieldNames()
    spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], raw_schema(log)).write.parquet(f"{folder}/{log}.parquet")


def logs(spark, payments, members):
    folder = work_folder(spark, "test-forecast")
    write(spark, folder, "members", members)
    write(spark, folder, "payments", payments)
    write(spark, folder, "registrations", [])
    write(spark, folder, "answers", [])
    return folder


def test_frequent_payers_get_higher_chances_and_the_day_itself_is_not_used(spark):
    rng = random.Random(3)
    members = [{"uid": uid, "dn": "A", "dt": DAYS[0]} for uid in range(400)] + [{"uid": 900, "dn": "A", "dt": DAYS[-1]}]
    paid = [{"uid": uid, "dn": "A", "dt": day, "siteid": 1} for day in DAYS for uid in range(400)
            if rng.random() < (0.6 if uid < 80 else 0.05)]
    found = {r.uid: r.chance for r in next_day_payers(spark, logs(spark, paid, members)).collect()}
    assert set(found) == set(range(400))
    assert 0.4 < sum(found[uid] for uid in range(80)) / 80 < 0.8
    assert sum(found[uid] for uid in range(80, 400)) / 320 < 0.15
    other = [row for row in paid if row["dt"] != DAYS[-1]] + [{"uid": 5, "dn": "A", "dt": DAYS[-1], "siteid": 1}]
    assert {r.uid: r.chance for r in next_day_payers(spark, logs(spark, other, members)).collect()} == found


def test_a_first_day_of_payments_has_nothing_to_learn_from(spark):
    folder = logs(spark, [{"uid": 1, "dn": "A", "dt": DAYS[1], "siteid": 1}], [{"uid": 1, "dn": "A", "dt": DAYS[0]}])
    assert [tuple(r) for r in next_day_payers(spark, folder).collect()] == [(1, "A", DAYS[1], 0.5)]


def test_forecasts_beat_the_share_of_the_day_before(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    paid = spark.read.parquet(f"{root}/payments.parquet").select("uid", "dn", "dt").distinct()
    day, before = [r.dt for r in paid.select("dt").distinct().orderBy(F.desc("dt")).limit(2).collect()]
    rows = next_day_payers(spark, root)
    for name, which in (("paid", day), ("paid_before", before)):
        rows = rows.join(paid.where(F.col("dt") == which).select("uid", "dn", F.lit(1).alias(name)), ["uid", "dn"], "left")
    rows = rows.fillna(0).collect()
    share = sum(r.paid_before for r in rows) / len(rows)
    loss = lambda chances: sum(-math.log(c if r.paid else 1 - c) for c, r in zip(chances, rows))
    assert loss([r.chance for r in rows]) < loss([share] * len(rows))
