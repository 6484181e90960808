"""Writers for partitioned warehouse tables.

Tables are folders of Parquet files partitioned by value.  An overwrite
replaces only the partitions present in the written rows (dynamic partition
overwrite), so loading one day never touches another.  A table that a job
reads and rewrites in the same run goes through a staging copy first.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusdw.session import work_folder

REWRITES_DDL = "staged string, done boolean"

#: Of each task; where its rows fall into more partitions, Spark sorts the rest of them.
OPEN_FILES = 64
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let a task keep a file open for each partition, so that partitioned writes need not sort whole rows first.

    This suits wide rows that fall into few partitions in each task.
    """
    before = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, before)


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str],
                         compression: str = "snappy") -> None:
    """Replace the partitions present in ``df`` and keep every other partition."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("compression", compression)
       .partitionBy(*partition_by)
       .parquet(path))


def append_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str],
                      compression: str = "snappy") -> None:
    """Add rows, routed to partitions by value."""
    df.write.mode("append").option("compression", compression).partitionBy(*partition_by).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str],
                mode: str = "overwrite") -> None:
    """Write by the table's mode: dynamic partition overwrite or append."""
    if mode == "append":
        append_partitions(df, path, partition_by)
    else:
        overwrite_partitions(df, path, partition_by)


def write_sorted(df: DataFrame, path: str, sort_by: list[str], partition_by: list[str] | None = None) -> None:
    """Overwrite a report, its files sorted by ``sort_by`` within each file.

    Sorting within partitions gives ordered files without a global range shuffle.
    """
    writer = df.sortWithinPartitions(*sort_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stage(spark: SparkSession, df: DataFrame, staging_root: str) -> DataFrame:
    """Write ``df`` to a fresh staging folder and read it back.

    This cuts the lineage to the source, so the caller may then overwrite the
    very table ``df`` was computed from.
    """
    folder = f"{staging_root.rstrip('/')}/stage-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path`` with its columns as declared, or an empty one where none has been written."""
    empty = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(empty.schema).parquet(path).select(*empty.columns)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty


def _stages(path: str) -> str:
    """Where a table's rewrites are recorded: in a hidden folder, so that it is no table itself."""
    parent, _, table = path.rstrip("/").rpartition("/")
    return f"{parent}/_stages/{table}"


def record_rewrite(spark: SparkSession, path: str, staged: str, done: bool) -> None:
    spark.createDataFrame([(staged, done)], REWRITES_DDL).coalesce(1).write.mode("append").parquet(_stages(path))


def finish_rewrite(spark: SparkSession, path: str, partition_by: list[str]) -> None:
    """Overwrite a table from a staged copy whose overwrite has not been recorded as done."""
    stages = read_or_empty(spark, _stages(path), REWRITES_DDL)
    # One at most: each rewrite first finishes the one before.
    for row in stages.groupBy("staged").agg(F.max("done").alias("done")).where("not done").collect():
        overwrite_partitions(spark.read.parquet(row.staged), path, partition_by)
        record_rewrite(spark, path, row.staged, done=True)


def rewrite_table(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace partitions of a table by rows computed from the table itself.

    The staged copy is recorded before the partitions are replaced one by one, so that
    ``finish_rewrite`` can end a replacement that was cut short.  Call it before reading the table.
    """
    staged = work_folder(df.sparkSession, "rewrite")
    df.write.parquet(staged)
    record_rewrite(df.sparkSession, path, staged, done=False)
    finish_rewrite(df.sparkSession, path, partition_by)
