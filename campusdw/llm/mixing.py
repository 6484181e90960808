"""Mix sources to target weights by Pareto order sampling.

The mix holds a chosen share of all words.  Each source gets words by its
weight, up to a limit of copies of itself; what a small source cannot take goes
to the others by weight.  A source whose target is 1.3 times its size takes every
document once for certain and 0.3 of it by sampling: documents are ranked by
random odds over inclusion odds and taken in that order until the source's
target is reached.

The random number of a document is a hash of its id and size, so reruns agree.
The cut in the order is found on sums of narrow rank bins, then on the documents
of the one bin that holds it; no source is ever sorted or gathered as a whole.

NULL texts have size 0 and NULL is a source of its own, after all others.  Rows
alike in id and size share one random number and so one decision.  An empty table
gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusdw.llm.common import materialised, read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2
RANK_BINS = 4096
SEED = 17


def size_of(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Give sources, by code point and NULL last, the weights in turn (one small row per source)."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def with_targets(sources: DataFrame, share: float = SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target``: words by weight, none above ``max_copies`` times the source's size.

    In the order of room per weight, the sources that hit their limit come first;
    the rest share what these leave, by weight.
    """
    room = F.col("source_size") * max_copies
    order = Window.orderBy(room / F.col("weight"), F.col("source").isNull(), "source")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    words = F.sum("source_size").over(everything) * share
    level = (words - F.coalesce(F.sum(room).over(before), F.lit(0))) / F.sum("weight").over(onward)
    fits = F.when(room > F.col("level") * F.col("weight"), F.col("level"))
    first_fit = F.first(fits, ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (sources.withColumn("level", level).withColumn("common", first_fit)
            .withColumn("target", F.least(room.cast("double"), F.col("common") * F.col("weight")))
            .drop("level", "common"))


def _rank(seed: int) -> Column:
    """Place of a document in Pareto order, in [0, 1): q / (1 + q) of its odds ratio q."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 12) + 0.5) / F.lit(float(1 << 52))
    odds = uniform / (1 - uniform)
    ratio = odds / (F.col("chance") / (1 - F.col("chance")))
    return F.when(F.col("chance") > 0, ratio / (1 + ratio)).otherwise(F.lit(1.0))


def _ranked(sized: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Documents beside their source's plan row, with their rank and its bin."""
    plan = plan.withColumnRenamed("source", "plan_source")
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")
    return joined.withColumn("rank", _rank(seed)).withColumn("bin", F.least(
        F.floor(F.col("rank") * RANK_BINS), F.lit(RANK_BINS - 1)))


def plan_mix(sized: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """One row per source: its target, certain copies, chance of one more, and the last document taken by rank.

    ``sized`` has ``doc_id``, ``source`` and ``size``; ``targets`` has ``source``,
    ``source_size`` and ``target``.
    """
    ratio = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    plan = (targets.withColumn("copies", F.floor(ratio)).withColumn("chance", ratio - F.floor(ratio))
            .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")))
    plan = materialised(plan, "mix-targets")
    ranked = _ranked(sized, plan, seed).where("chance > 0 and size > 0")

    by_bin = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
            .withColumn("before", F.coalesce(F.sum("words").over(by_bin), F.lit(0)))
            .where("before < rest")
            .groupBy("source").agg(F.max(F.struct("bin", "before")).alias("cut")))
    bins = materialised(bins.select(F.col("source").alias("cut_source"), "cut.*"), "mix-bins")

    inside = ranked.withColumnRenamed("bin", "own_bin").join(
        bins, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("own_bin") == F.col("bin")))
    in_order = Window.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    last = (inside.withColumn("reached", F.col("before") + F.coalesce(F.sum("size").over(in_order), F.lit(0)))
            .where(F.col("reached") + F.col("size") / 2 <= F.col("rest"))
            .groupBy("source").agg(F.max("rank").alias("last_rank")))
    ends = bins.join(last, F.col("cut_source").eqNullSafe(F.col("source")), "left").select(
        "cut_source", F.coalesce("last_rank", F.col("bin") / RANK_BINS - 1e-12).alias("last_rank"))
    return materialised(plan.join(ends, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source"),
                        "mix-plan")


def copies_taken(sized: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """``sized`` with the plan's columns and ``taken_copies``, how often the mix holds the document."""
    extra = (F.col("chance") > 0) & (F.col("rank") <= F.col("last_rank"))
    return _ranked(sized, plan, seed).withColumn(
        "taken_copies", F.col("copies") + F.coalesce(extra, F.lit(False)).cast("int"))


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", size_of(F.col("text")).alias("size"))


def _planned(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    sized = materialised(_sized(docs), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, plan_mix(sized, with_targets(cyclic_weights(sources)))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed documents with all their columns; a document taken twice comes as two rows."""
    _, plan = _planned(docs)
    rows = docs.select("doc_id", "source", size_of(F.col("text")).alias("size"), F.struct(*docs.columns).alias("row"))
    taken = copies_taken(rows, plan).where("taken_copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("taken_copies").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """What the mix of all ``documents`` takes: id, size, source size, target and words taken, one row per document."""
    sized, plan = _planned(read_table(spark, root, "documents"))
    return copies_taken(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("taken_copies") * F.col("size")).cast("long").alias("taken"))
