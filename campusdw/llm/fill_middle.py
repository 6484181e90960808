"""Fill-in-the-middle: move the middle of a text behind its end, so that a model learns to fill gaps.

A text is a row of units: a run of the letters A-Z and a-z, or any other single character.
One full match of ``(unit)*`` keeps every repetition of its group, so the ends of that group
are the places where a text can be cut.  The cuts and the form depend on ``doc_id`` and a
seed alone, so reruns agree:

- ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
- ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
- ``plain``: the text as it is, for a share of the documents, empty texts and texts that hold a marker

A NULL text is read as empty.  Rows are transformed one by one: repeated rows give repeated
results, a NULL ``doc_id`` counts as an empty one, and an empty table gives no rows.  Only
``doc_id`` and ``text`` are read, so other columns may have any name.  Texts of any length are
cut as a whole; those beyond ``STRETCH`` characters are matched in stretches to bound memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from campusdw.llm.common import read_table, text_of

UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*+")
NO_LETTER = regex.compile(r"[^A-Za-z]")
#: Characters matched at once; each unit takes some 200 bytes while its match lives.
STRETCH = 1 << 18
MARKERS = "<[PSM]>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
CUTS = StructType().add("n", LongType()).add("prefix_end", IntegerType()).add("middle_end", IntegerType())


def unit_ends(text: str, stretch: int = STRETCH) -> np.ndarray:
    """The offset after each unit."""
    ends, start = [np.zeros(0, np.int64)], 0
    while start < len(text):
        # Every character that is no letter starts a unit, so the next stretch can start there.
        following = NO_LETTER.search(text, start + stretch)
        stop = following.start() if following else len(text)
        ends.append(np.array(UNITS.fullmatch(text, start, stop).ends(1), np.int64))
        start = stop
    return np.concatenate(ends)


@F.pandas_udf(CUTS)
def _cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    """Units of each text and the offsets after its prefix and its middle."""
    def cut(text: str, one: int, other: int) -> tuple[int, int, int]:
        ends = np.r_[0, unit_ends(text)]
        low, high = sorted((one % len(ends), other % len(ends)))
        return len(ends) - 1, ends[low], ends[high]
    return pd.DataFrame([cut(*row) for row in zip(texts, first, second)], columns=["n", "prefix_end", "middle_end"])


def _drawn(seed: int, place: int) -> Column:
    """A number below 2**32 from the document's id: the ``place``-th of eight."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """``doc_id``, units ``n``, ``form``, ``prefix_chars``, ``middle_chars`` (NULL if plain) and ``output``."""
    rows = docs.select("doc_id", text_of("text").alias("_text"), *[_drawn(seed, i).alias(f"_h{i}") for i in range(4)])
    text, start, stop = F.col("_text"), F.col("_cut.prefix_end"), F.col("_cut.middle_end")
    rows = rows.withColumn("_cut", _cuts("_text", "_h0", "_h1")).withColumn(
        "form", F.when((text == "") | text.rlike(MARKERS) | (F.col("_h2") % 100 >= 100 - plain_percent), "plain")
        .when(F.col("_h3") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    prefix = F.concat(F.lit("<P>"), F.substring(text, F.lit(1), start))
    suffix = F.concat(F.lit("<S>"), F.substring(text, stop + 1, F.char_length(text)))
    middle = F.concat(F.lit("<M>"), F.substring(text, start + 1, stop - start))
    moved = F.col("form") != "plain"
    return rows.select(
        "doc_id", "_cut.n", "form", F.when(moved, start.cast("long")).alias("prefix_chars"),
        F.when(moved, (stop - start).cast("long")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(text).alias("output"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that was transformed.  Its parts hold no marker, so the markers tell them apart."""
    part = F.split(output, MARKERS)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def document_middles(spark: SparkSession, root: str) -> DataFrame:
    """Per row of ``documents``: its units, form and cuts, and digests of the output and the text rebuilt from it."""
    rows = fill_in_middle(read_table(spark, root, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
