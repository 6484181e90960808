"""Stream sources, triggers and idempotent per-batch tables.

Every stream keeps its progress in a checkpoint folder, so a restarted job
resumes after the last committed batch.  Results that change over time are
kept in one of two idempotent forms:

- ``VersionedTable``: a micro-batch writes a complete new version under its
  own batch id and then records it, so a batch replayed after a crash
  rewrites the same version instead of applying twice.  For small results.
- ``DayPartitionedTable``: rows are partitioned by a day derived from their
  key, and a micro-batch rewrites only the days it touches, so its work
  follows the batch, not the whole table.  For results that grow with time.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusdw.sources.specs import raw_schema

LEDGER = "_versions"


def source_pattern(path: str) -> str:
    """A file-source path for a landing folder, or a one-file pattern for a single table file."""
    if path.endswith(".parquet"):
        folder, name = os.path.split(path.rstrip("/"))
        return f"{folder}/{{{name}}}"
    return path


def log_stream(spark: SparkSession, path: str, log: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream a raw log from files as they land, with its declared schema."""
    reader = spark.readStream.schema(raw_schema(log))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_pattern(path))


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to process everything present and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


class VersionedTable:
    """A table rewritten as whole versions, one per micro-batch, with a ledger of committed versions."""

    def __init__(self, spark: SparkSession, folder: str, ddl: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.ddl = ddl

    def _ledger(self) -> DataFrame:
        return self.spark.read.schema("version bigint").parquet(f"{self.folder}/{LEDGER}")

    def latest_version(self, before: int | None = None) -> int | None:
        try:
            ledger = self._ledger()
            if before is not None:
                ledger = ledger.where(F.col("version") < before)
            return ledger.agg(F.max("version")).first()[0]
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":  # nothing committed yet
                return None
            raise

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed version (optionally older than ``before``), or an empty table."""
        version = self.latest_version(before)
        if version is None:
            return self.spark.createDataFrame([], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(f"{self.folder}/v={version}")

    def commit(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version`` (replacing a partial earlier attempt) and record it."""
        df.write.mode("overwrite").parquet(f"{self.folder}/v={version}")
        self.spark.createDataFrame([(version,)], "version bigint").write.mode("append").parquet(
            f"{self.folder}/{LEDGER}")

    def upsert(self, updates: DataFrame, keys: list[str], version: int) -> None:
        """Replace the rows of the keys in ``updates`` (NULL keys included) and keep every other row."""
        current = self.read(before=version)
        changed = updates.select(*keys).distinct()
        cond = [current[k].eqNullSafe(changed[k]) for k in keys]
        merged = current.join(changed, cond, "left_anti").unionByName(updates.select(*current.columns))
        self.commit(merged, version)


DAY_COLUMN = "_day"


class DayPartitionedTable:
    """A keyed table partitioned by a day derived from each row; a batch rewrites only its days.

    An upsert merges the batch's rows into the current rows of the days they
    touch, writes the merged days to a staging folder named by the batch id
    and records that stage in a ledger; only then are those day partitions
    replaced from the staged copy.  A batch replayed after a crash finds its
    recorded stage and replaces the same days from it again, so a replacement
    cut short never loses rows and a finished batch never applies twice.
    """

    def __init__(self, spark: SparkSession, folder: str, ddl: str, day: Callable[[], Column]):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.ddl = ddl
        self.day = day

    @property
    def _stored_ddl(self) -> str:
        return f"{self.ddl}, {DAY_COLUMN} string"

    def _data(self) -> DataFrame:
        try:
            return self.spark.read.schema(self._stored_ddl).parquet(f"{self.folder}/data")
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":  # nothing written yet
                return self.spark.createDataFrame([], self._stored_ddl)
            raise

    def read(self) -> DataFrame:
        """Every current row."""
        return self._data().drop(DAY_COLUMN)

    def _staged(self, batch_id: int) -> bool:
        try:
            ledger = self.spark.read.schema("batch_id bigint").parquet(f"{self.folder}/{LEDGER}")
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return False
            raise
        return ledger.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def upsert(self, updates: DataFrame, keys: list[str], batch_id: int) -> None:
        """Replace the rows of the keys in ``updates`` (NULL keys included) within the days they touch."""
        def replaced(current: DataFrame, rows: DataFrame) -> DataFrame:
            changed = rows.select(*keys).distinct()
            cond = [current[k].eqNullSafe(changed[k]) for k in keys]
            return current.join(changed, cond, "left_anti").unionByName(rows)

        self._rewrite_days(updates, replaced, batch_id)

    def add(self, updates: DataFrame, keys: list[str], batch_id: int) -> None:
        """Add the values in ``updates`` to those of the same keys (NULL keys included)."""
        def summed(current: DataFrame, rows: DataFrame) -> DataFrame:
            values = [f for f in current.schema.fields if f.name not in (*keys, DAY_COLUMN)]
            return current.unionByName(rows).groupBy(*keys, DAY_COLUMN).agg(
                *[F.sum(f.name).cast(f.dataType).alias(f.name) for f in values])

        self._rewrite_days(updates, summed, batch_id)

    def add_distinct(self, updates: DataFrame, batch_id: int) -> None:
        """Add the rows in ``updates`` that the table does not hold yet, each once."""
        self._rewrite_days(updates, lambda current, rows: current.unionByName(rows).distinct(), batch_id)

    def _rewrite_days(self, updates: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame],
                      batch_id: int) -> None:
        stage = f"{self.folder}/_stage/batch_id={batch_id}"
        if not self._staged(batch_id):
            columns = self.read().columns
            rows = updates.select(*columns).withColumn(DAY_COLUMN, self.day()).persist()
            try:
                # The days of one micro-batch are few, so they are listed to prune the scan to them.
                days = [r[0] for r in rows.select(DAY_COLUMN).distinct().collect()]
                touched = F.col(DAY_COLUMN).isin([day for day in days if day is not None])
                current = self._data().where(touched | F.col(DAY_COLUMN).isNull() if None in days else touched)
                merge(current, rows).write.mode("overwrite").parquet(stage)
            finally:
                rows.unpersist()
            self.spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append").parquet(
                f"{self.folder}/{LEDGER}")
        staged = self.spark.read.schema(self._stored_ddl).parquet(stage)
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(DAY_COLUMN).parquet(f"{self.folder}/data"))
