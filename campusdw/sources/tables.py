"""Readers for raw logs and warehouse tables.

Raw tables are columnar files named ``<root>/<log>.parquet``; daily JSON-lines
logs are read with the same declared schema and malformed lines are set
aside instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusdw.sources.sinks import overwrite_partitions
from campusdw.sources.specs import LANDED_LOGS, LANDING_TABLE, raw_schema

CORRUPT_COLUMN = "_corrupt_record"


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw log table with its declared schema (filters and columns push down)."""
    if name in LANDED_LOGS:
        return _read_landed(spark, root, name)
    return spark.read.schema(raw_schema(name)).parquet(raw_path(root, name))


def _landing_names(name: str) -> dict[str, str]:
    """A log's columns, in their order, with the names they have in the landing table."""
    shared = {own: landed for landed, own in LANDED_LOGS[name].items()}
    return {column: shared.get(column, column) for column in raw_schema(name).fieldNames()}


def _read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of one small log in the landing table, under the log's own column names."""
    names = _landing_names(name)
    schema = T.StructType([T.StructField("log", T.StringType())] + [
        T.StructField(names[field.name], field.dataType) for field in raw_schema(name)])
    rows = spark.read.schema(schema).parquet(raw_path(root, LANDING_TABLE)).where(F.col("log") == name)
    return rows.select(*[F.col(landed).alias(column) for column, landed in names.items()])


def land_raw(rows: DataFrame, root: str, name: str) -> None:
    """Write raw rows of a log, replacing the load days and sites that they hold."""
    keys = [key for key in ("dt", "dn") if key in rows.columns]
    if name in LANDED_LOGS:
        landed = rows.select(F.lit(name).alias("log"), *[
            F.col(column).alias(landed) for column, landed in _landing_names(name).items()])
        overwrite_partitions(landed, raw_path(root, LANDING_TABLE), ["log", *keys])
    else:
        overwrite_partitions(rows, raw_path(root, name), keys)


def read_json_log(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Read a JSON-lines log with its declared schema.

    Returns ``(good, malformed)``: rows that parse, and the raw text of lines
    that do not.  Nothing is inferred, so a number logged as text keeps its text.
    """
    schema = raw_schema(name)
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    parsed = (
        spark.read.schema(with_corrupt)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .json(path)
    )
    good = parsed.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    # Spark refuses scans that reference only the corrupt-record column, so the
    # set-aside rows keep whatever load day and site could still be parsed.
    bad = parsed.where(F.col(CORRUPT_COLUMN).isNotNull()).select(
        *[c for c in ("dt", "dn") if c in schema.fieldNames()], CORRUPT_COLUMN)
    return good, bad


class RawTables:
    """Lazy access to the raw tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_raw(self.spark, self.root, name)

    def latest_day(self, name: str) -> str:
        """The newest load day present in a raw table (a one-column aggregate)."""
        return read_raw(self.spark, self.root, name).agg(F.max("dt")).first()[0]

    def load_days(self, name: str) -> DataFrame:
        """Distinct load days of a raw table, as a one-column DataFrame."""
        return read_raw(self.spark, self.root, name).select("dt").distinct()
