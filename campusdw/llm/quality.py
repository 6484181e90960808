"""Quality rules: a threshold table compiled into one projection over each document.

Every measure is a Spark expression over the document's own text, so the rules
need no shuffle and no user function.  A document fails the base rules when it
is short or mostly repeats itself; the threshold table then judges its word
lengths, symbols, stop words and lines.

NULL and empty texts have no words and fail the base rules.  Repeated rows are
judged one by one, an empty table gives an empty result, and columns other than
``doc_id`` and ``text`` are never read, whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusdw.llm.common import read_table, text_of, words_of

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "for", "was",
    "der", "die", "das", "und", "ist", "nicht", "ein", "eine", "zu", "den", "auf", "mit",
    "le", "la", "les", "de", "des", "et", "est", "un", "une", "que", "dans", "pour",
    "el", "los", "las", "en", "y", "es", "por", "con", "una", "no", "se", "del",
)


@dataclass(frozen=True)
class Threshold:
    """One rule: a measure and the closed range in which a good document lies."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None


#: Measures are named in ``MEASURES``; a document is kept when every rule holds.
THRESHOLDS = (
    Threshold("mean_word_length", at_least=2.5, at_most=12),
    Threshold("symbols_per_word", at_most=0.1),
    Threshold("distinct_stop_words", at_least=2),
    Threshold("duplicate_line_share", at_most=0.5),
    Threshold("ellipsis_line_share", at_most=0.3),
    Threshold("bullet_line_share", at_most=0.9),
)


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))


def _lines_like(pattern: str) -> Column:
    return F.size(F.filter("_lines", lambda line: line.rlike(pattern)))


MEASURES = {
    "mean_word_length": lambda: _share(F.col("word_chars"), F.col("n_words")),
    "symbols_per_word": lambda: _share(F.col("n_symbols"), F.col("n_words")),
    "distinct_stop_words": lambda: F.size(F.array_intersect("_words", F.array(*(
        F.lit(form) for word in STOP_WORDS for form in (word, word.capitalize()))))),
    "duplicate_line_share": lambda: _share(F.col("n_dup_lines"), F.size("_lines")),
    "ellipsis_line_share": lambda: _share(_lines_like(r"(\.\.\.|…)[\x20\x09-\x0D]*\z"), F.size("_lines")),
    "bullet_line_share": lambda: _share(_lines_like(r"\A[\x20\x09-\x0D]*[-*•]"), F.size("_lines")),
}


def verdict(thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """The threshold table as one boolean expression."""
    tests = []
    for rule in thresholds:
        value = MEASURES[rule.measure]()
        if rule.at_least is not None:
            tests.append(value >= F.lit(rule.at_least))
        if rule.at_most is not None:
            tests.append(value <= F.lit(rule.at_most))
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def _repeated_words(measured: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a 3-word window that occurs at least twice in the text.

    The windows' hashes are sorted with their positions, equal neighbours mark the
    repeated windows, and the gaps between their starts give the words covered.
    """
    windows = F.when(F.size("_words") >= 3, F.transform(
        F.sequence(F.lit(1), F.size("_words") - 2),
        lambda i: F.xxhash64(F.element_at("_words", i), F.element_at("_words", i + 1), F.element_at("_words", i + 2)),
    )).otherwise(F.array().cast("array<bigint>"))
    hashed = measured.withColumn("_windows", windows)
    ordered = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    sorted_windows = hashed.withColumn("_sorted", ordered).drop("_windows")
    same = lambda one, k: F.coalesce(F.get("_sorted", k)["h"] == one["h"], F.lit(False))
    starts = sorted_windows.withColumn("_starts", F.sort_array(F.transform(
        F.filter("_sorted", lambda one, k: same(one, k - 1) | same(one, k + 1)), lambda one: one["i"])))
    covered = F.aggregate("_starts", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda seen, i: F.struct(
        (seen["n"] + F.least(F.lit(3), i - seen["last"])).alias("n"), i.alias("last")), lambda seen: seen["n"])
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_sorted", "_starts")


def judge(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Measures and verdict per document: ``doc_id``, the measures, ``base_failed`` and ``kept``.

    ``carry`` names columns of ``docs`` to return as one struct, ``row``.
    """
    text = F.col("_text")
    rows = docs.select("doc_id", text_of("text").alias("_text"),
                       *([F.struct(*carry).alias("row")] if carry else []))
    with_line_words = F.filter(F.col("_lines"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    measured = (
        rows.withColumn("_words", words_of(text))
        .withColumn("_lines", F.split(text, "\n"))
        .withColumn("_lines", with_line_words)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    return (
        _repeated_words(measured)
        .withColumn("base_failed", base_failed)
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                (~F.col("base_failed") & verdict(thresholds)).alias("kept"), *(["row"] if carry else []))
    )


def keep_good(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    judged = judge(docs, thresholds, carry=tuple(docs.columns))
    # The partition id keeps the filter above the measures; pushed below, it would repeat each of them many times over.
    kept = F.col("kept") & (F.spark_partition_id() >= 0)
    return judged.select("row", kept.alias("kept")).where("kept").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every row of ``documents``."""
    return judge(read_table(spark, root, "documents"))
