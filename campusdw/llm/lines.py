"""Line deduplication: drop lines that many documents share, but for one document that keeps them.

Long enough lines become hashes, range-partitioned by hash and document and
sorted within each partition.  A pass over the sorted rows meets the document
that keeps a line first and marks its later holders.  A line so common that its
holders fill several partitions is settled from sums over those partitions.
The result is one compressed bitmap of kept lines per changed document; the texts
themselves take no part in the search.

A NULL text is read as empty, which is one empty line.  Rows with the same
``doc_id`` count as one document; a NULL id is a document of its own, below all
others.  Only ``doc_id`` and ``text`` are read, so other columns may have any name.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from campusdw.llm.common import BREAKS, materialised, read_table, text_of

MIN_CHARS = 40
MIN_DOCS = 5
NO_ID = -(1 << 63)
LINE = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """What two lines must share to be the same: no outer white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BREAKS)), string.ascii_uppercase, string.ascii_lowercase)


def _identified(docs: DataFrame, *columns: str) -> DataFrame:
    text = text_of("text")
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("version"),
                       text.alias("_text"), *columns)


def _occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = _identified(docs).select("doc", "version", F.posexplode(F.split("_text", "\n")).alias("pos", "line"))
    keyed = lines.select("doc", "version", "pos", line_key(F.col("line")).alias("key"))
    return keyed.where(F.char_length("key") >= min_chars).select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc", "version", "pos")


def _marked_runs(min_docs: int):
    """Mark, in rows sorted by line and falling document, those to drop; a partition's outer lines stay open."""

    def settled(rows: pd.DataFrame) -> pd.DataFrame:
        h1, h2, doc = (rows[c].to_numpy() for c in ("h1", "h2", "doc"))
        starts = np.r_[True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])]
        run = np.cumsum(starts) - 1
        holders = np.bincount(run[starts | np.r_[True, doc[1:] != doc[:-1]]])
        keeper = doc[starts][run]
        return rows[(holders[run] >= min_docs) & (doc != keeper)].assign(open=False)

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, held = True, []
        for rows in batches:
            if not len(rows):
                continue
            h1, h2 = rows["h1"].to_numpy(), rows["h2"].to_numpy()
            if held and (held[0]["h1"].iloc[0], held[0]["h2"].iloc[0]) == (h1[-1], h2[-1]):
                held.append(rows)
                continue
            last = int(np.flatnonzero((h1 != h1[-1]) | (h2 != h2[-1]))[-1]) + 1 if (
                h1[0] != h1[-1] or h2[0] != h2[-1]) else 0
            whole = pd.concat([*held, rows.iloc[:last]])
            held = [rows.iloc[last:]]
            if first and len(whole):
                outer = ((whole["h1"] == whole["h1"].iloc[0]) & (whole["h2"] == whole["h2"].iloc[0])).to_numpy()
                yield whole[outer].assign(open=True)
                whole, first = whole[~outer], False
            if len(whole):
                yield settled(whole)
        for rows in held:
            yield rows.assign(open=True)

    return mark


def shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc``, ``version`` and ``pos`` of every line to drop.

    A line of at least ``min_chars`` characters that at least ``min_docs``
    documents hold stays in the one with the largest id only.
    """
    rows = _occurrences(docs, min_chars)
    by_line = [*LINE, F.desc("doc")]
    ranged = rows.repartitionByRange(*by_line).sortWithinPartitions(*by_line, "version", "pos")
    marked = materialised(ranged.mapInPandas(
        _marked_runs(min_docs), "h1 long, h2 long, doc long, version long, pos int, open boolean"), "lines")
    opened = marked.where("open")
    # At most two lines of each range partition are open, so their sums are small enough to broadcast.
    sums = opened.groupBy(*LINE).agg(F.count_distinct("doc").alias("holders"), F.max("doc").alias("keeper"))
    late = opened.join(F.broadcast(sums.where(F.col("holders") >= min_docs)), LINE).where("doc != keeper")
    columns = ["doc", "version", "pos"]
    return marked.where("not open").select(*columns).unionByName(late.select(*columns))


@F.pandas_udf(BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def packed(places: np.ndarray) -> bytes:
        keep = np.ones(int(max(places)) // 8 * 8 + 8, bool)
        keep[places] = False
        return zlib.compress(np.packbits(keep).tobytes())
    return dropped.map(packed)


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc``, ``version``, ``n_dropped`` and ``keep`` of every document that loses lines.

    ``keep`` is a compressed bitmap, one bit per line, at least up to the last dropped one.
    """
    dropped = shared_lines(docs, min_chars, min_docs).distinct()
    places = dropped.groupBy("doc", "version").agg(F.collect_list("pos").alias("places"))
    return places.select("doc", "version", F.size("places").cast("long").alias("n_dropped"),
                         _bitmap("places").alias("keep"))


@F.pandas_udf(StringType())
def _kept_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    def kept(lines: str, bitmap: bytes | None) -> str:
        if bitmap is None:
            return lines
        parts = lines.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:len(parts)]
        gone = {int(i) for i in np.flatnonzero(bits == 0)}
        return "\n".join(part for i, part in enumerate(parts) if i not in gone)
    return pd.Series([kept(*pair) for pair in zip(text, keep)], dtype=object)


def _with_kept_text(docs: DataFrame, bitmaps: DataFrame, *columns: Column | str) -> DataFrame:
    rows = _identified(docs, *columns).join(bitmaps, ["doc", "version"], "left")
    return rows.withColumn("_kept", _kept_text("_text", "keep"))


def without_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """The documents, all their columns kept, with shared lines gone from ``text``."""
    bitmaps = materialised(keep_bitmaps(docs, min_chars, min_docs), "line-bitmaps")
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    rows = _with_kept_text(docs, bitmaps, others)
    return rows.select(*[F.col("_kept").alias("text") if c == "text" else F.col("row")[c].alias(c)
                         for c in docs.columns])


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per row of ``documents``: lines before, lines dropped and the digest of the text that is left."""
    docs = read_table(spark, root, "documents")
    rows = _with_kept_text(docs, materialised(keep_bitmaps(docs), "line-bitmaps"), "doc_id")
    return rows.select("doc_id", F.size(F.split("_text", "\n")).cast("long").alias("n_lines"),
                       F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
                       F.sha2("_kept", 256).alias("kept_sha256"))
