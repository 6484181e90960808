"""URL filters: allow and block rules on hosts and path beginnings.

A rule ``example.net/en/`` covers the host, all its subdomains and every path
that starts with ``/en/``; of the rules that fit a URL the longest decides.  Each
distinct host and path is expanded into the expressions a rule could have (host
suffixes times path beginnings), which meet the rules on a short digest prefix;
the full digest then confirms the match.

A URL that is NULL or has no ``://`` gets an empty host and path, fits no rule
and takes the default verdict, as does every URL when there are no rules.
Repeated rows are judged one by one.  Only ``page_id`` and ``url`` are read, so
other columns may have any name.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusdw.llm.common import read_table

ADDRESS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
DIGEST_PREFIX = 8
DEFAULT_VERDICT = "allow"

#: Production rules of the web crawl, as (rule, verdict).
CRAWL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def host_of(url: Column) -> Column:
    host = F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str], ...]) -> DataFrame:
    return spark.createDataFrame(list(rules), "rule string, verdict string")


def _digested(df: DataFrame, expression: Column) -> DataFrame:
    digest = F.sha2(expression, 256)
    return df.withColumn("digest", digest).withColumn("short", F.substring("digest", 1, DIGEST_PREFIX))


def _expressions(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Host suffixes times path beginnings of each address, in the shapes that the rules have."""
    shapes = rules.agg(
        F.collect_set(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))).alias("labels"),
        F.collect_set(F.char_length("rule") - F.char_length(F.substring_index("rule", "/", 1))).alias("lengths"),
    ).first()
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.filter(F.lit(shapes.labels or [0]), lambda n: n <= F.size(labels)),
        lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."))
    beginnings = F.transform(
        F.filter(F.lit(shapes.lengths or [0]), lambda n: n <= F.char_length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n))
    return (addresses.select("host", "path", F.explode(suffixes).alias("suffix"), beginnings.alias("beginnings"))
            .select("host", "path", "suffix", F.explode("beginnings").alias("beginning")))


def judge(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` (or NULL) and ``verdict`` of every page.

    ``rules`` has ``rule`` (host, slash, path beginning) and ``verdict``.  A rule
    listed with both verdicts allows.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    keyed_rules = _digested(rules.select("rule", "verdict").distinct(), F.col("rule"))
    expressions = _digested(_expressions(judged.select("host", "path").distinct(), rules),
                            F.concat("suffix", "beginning"))
    met = expressions.alias("e").join(keyed_rules.alias("r"), F.col("e.short") == F.col("r.short"))
    best = (
        met.where(F.col("e.digest") == F.col("r.digest"))
        .groupBy("e.host", "e.path")
        .agg(F.max(F.struct(F.char_length("r.rule"), F.col("r.verdict") == "allow", F.col("r.rule").alias("rule"),
                            F.col("r.verdict").alias("verdict"))).alias("best"))
    )
    return (judged.join(best, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def crawl_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every row of ``pages`` judged by the crawl's rules."""
    return judge(read_table(spark, root, "pages"), rule_table(spark, CRAWL_RULES))
