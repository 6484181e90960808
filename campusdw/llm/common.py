"""Shared pieces of the training-data operators: table reads, word rules, scratch folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The characters that part words: space, tab, line feed, vertical tab, form feed, carriage return.
BREAKS = " \t\n\x0b\x0c\r"
WORD_GAP = r"[\x20\x09-\x0D]+"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The work tables written since ``without_work_tables`` began; None outside it.
_work_tables: ContextVar[list[str] | None] = ContextVar("work_tables", default=None)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def text_of(column: str) -> Column:
    """A text column with NULL read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty without any."""
    trimmed = F.btrim(text, F.lit(BREAKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_GAP))


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share, from ``spark.checkpoint.dir``.

    Only a local session may lack the setting; it then gets a temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="campusdw-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def scratch(spark: SparkSession, purpose: str) -> str:
    """A path of its own for one run's work table or files, under the shared folder."""
    return f"{shared_folder(spark)}/llm-{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes a query's shuffle files as soon as the query ends, not when memory happens to be cleaned."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def materialised(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that a lost executor costs no recomputation.

    Nothing needs the shuffle files behind it any more, so they go.
    """
    path = scratch(df.sparkSession, purpose)
    with shuffles_released(df.sparkSession):
        df.write.parquet(path)
    if (written := _work_tables.get()) is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_work_tables(spark: SparkSession, result: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialise a result, then remove the work tables that were written to get it.

    Only folders that ``materialised`` made during this call go; no other table may still read them.
    """
    written: list[str] = []
    outer = _work_tables.set(written)
    try:
        df = result()
    finally:
        _work_tables.reset(outer)
    df = materialised(df, purpose)
    for path in written:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return df
