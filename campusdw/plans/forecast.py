"""The chance that a member pays on the coming load day, learned from earlier days.

Every one of the latest load days serves as an example: what was known of each member before that
day, and whether the member paid on it.  A logistic regression over these examples gives the chances.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusdw.functions import day_to_date
from campusdw.sources.tables import RawTables

#: How many of the latest load days are learned from.
EXAMPLE_DAYS = 7
SIGNS = ["payments", "frequency", "recency", "registered", "practice"]
ACCOUNT = ["uid", "dn"]


def _daily(rows: DataFrame, name: str) -> DataFrame:
    """Rows per account and load day, as one short list for each account."""
    return rows.groupBy(*ACCOUNT, "dt").agg(F.count(F.lit(1)).alias("n")).groupBy(*ACCOUNT).agg(
        F.collect_list(F.struct("dt", "n")).alias(name))


def signs(raw, days: list[str], targets: list[str]) -> DataFrame:
    """What is known of every member before each target day, and whether a payment of that day is ``logged``.

    ``days`` are the load days with payments in ascending order.  Only members logged before a target day have a row for it.
    """
    known = raw.members.groupBy(*ACCOUNT).agg(F.min("dt").alias("first_seen"))
    registered = raw.registrations.groupBy(*ACCOUNT).agg(F.min("dt").alias("registered_on"))
    answers = raw.answers.where(F.col("userid").isNotNull()).select(F.col("userid").alias("uid"), "dn", "dt")
    accounts = known.join(registered, ACCOUNT, "left").join(_daily(raw.payments, "paid"), ACCOUNT, "left").join(
        _daily(answers, "answered"), ACCOUNT, "left")
    passed = F.array(*[F.struct(F.lit(day), F.lit(float(max(1, days.index(day))))) for day in targets])
    target = F.explode(passed.cast("array<struct<day string, passed double>>")).alias("target")
    rows = accounts.select("*", target).select("*", "target.*").where("first_seen < day")
    before = lambda column: F.filter(F.coalesce(column, F.array()), lambda one: one["dt"] < F.col("day"))
    total = lambda column: F.aggregate(column, F.lit(0.0), lambda sum_, one: sum_ + one["n"])
    rows = rows.withColumn("earlier", before("paid"))
    last = F.array_max("earlier")["dt"]
    return rows.select(
        *ACCOUNT, "day", F.coalesce(F.exists("paid", lambda one: one["dt"] == F.col("day")), F.lit(False)).alias("logged"),
        F.log1p(total("earlier")).alias("payments"), (total("earlier") / F.col("passed")).alias("frequency"),
        F.coalesce(1.0 / F.date_diff(day_to_date(F.col("day")), day_to_date(last)), F.lit(0.0)).alias("recency"),
        F.coalesce(F.col("registered_on") < F.col("day"), F.lit(False)).cast("double").alias("registered"),
        F.log1p(F.size(before("answered"))).alias("practice"))


def learned_chance(examples: DataFrame):
    """The chance of a payment as an expression over the signs.

    Equal examples are counted first, so the regression reads few rows.  Half an example of either
    outcome is added, which keeps the chances off 0 and 1 where all examples ended alike.
    """
    counted = examples.groupBy(*SIGNS, F.col("logged").cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    added = examples.sparkSession.createDataFrame([(*[0.0] * len(SIGNS), label, 0.5) for label in (0.0, 1.0)], counted.schema)
    rows = VectorAssembler(inputCols=SIGNS, outputCol="features").transform(counted.unionByName(added))
    model = LogisticRegression(weightCol="weight", maxIter=100, tol=1e-9).fit(rows)
    # Rounded, as the last digits depend on the order in which tasks add up.
    score = F.lit(round(model.intercept, 6))
    for sign, weight in zip(SIGNS, model.coefficients):
        score = score + round(float(weight), 6) * F.col(sign)
    return 1 / (1 + F.exp(-score))


def next_day_payers(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Every earlier member's chance to pay on a load day (default: the latest with payments)."""
    raw = RawTables(spark, root)
    day = day or raw.latest_day("payments")
    days = sorted(d for (d,) in raw.load_days("payments").where(F.col("dt") < day).collect())
    examples = signs(raw, days, days[1:][-EXAMPLE_DAYS:] or days)
    return signs(raw, [*days, day], [day]).select(*ACCOUNT, F.col("day").alias("dt"), learned_chance(examples).alias("chance"))
