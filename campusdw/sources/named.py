"""Warehouse tables under names of the session's catalog, such as ``dwd.dwd_member``.

Databases and tables are created when they are first written.  Their files lie in one
folder, so a session whose catalog does not know them yet finds all rows again.
Several warehouses can share a catalog: ``suffix`` sets their databases apart.
"""

from __future__ import annotations

from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BY_DAY = ("dt", "dn")


class NamedTables:
    """Reads and writes the tables of one warehouse by name.

    Threads may share it.  Writes to one table take turns, since each of Spark's write jobs clears the
    table's folder of unfinished files when it ends, also of those that another job still needs.
    """

    def __init__(self, spark: SparkSession, folder: str, suffix: str = ""):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.suffix = suffix
        self._writing: dict[str, RLock] = {}

    def _turn(self, table: str) -> RLock:
        return self._writing.setdefault(table, RLock())

    def catalog_name(self, table: str) -> str:
        database, name = table.split(".")
        return f"{database}{self.suffix}.{name}"

    def create(self, table: str, schema: T.StructType, parts: tuple[str, ...] = BY_DAY) -> str:
        """Create a missing table, over the rows its folder may already hold; return its name in the catalog.

        In a table by day, an overwrite replaces a whole day; in others, only the parts that its rows fall into.
        """
        name = self.catalog_name(table)
        with self._turn(table):
            if not self.spark.catalog.tableExists(name):
                database = name.split(".")[0]
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.folder}/{database}'")
                columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
                location = f"{self.folder}/{database}/{table.split('.')[1]}"
                self.spark.createDataFrame([], schema).write.mode("append").partitionBy(*parts).parquet(location)
                mode = "static" if parts == BY_DAY else "dynamic"
                self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet OPTIONS (partitionOverwriteMode '{mode}') "
                               f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{location}'")
                self.spark.sql(f"MSCK REPAIR TABLE {name}")
        return name

    def read(self, table: str, schema: T.StructType | str | None = None, parts: tuple[str, ...] = BY_DAY) -> DataFrame:
        """A table by name.  With a schema, one that was never written is created and empty."""
        if schema is not None:
            self.create(table, self.spark.createDataFrame([], schema).schema, parts)
        return self.spark.table(self.catalog_name(table))

    def replace_day(self, table: str, rows: DataFrame, day: str) -> None:
        """Make ``rows`` the load day's rows of a table, on all sites; other days stay."""
        name = self.create(table, rows.schema)
        columns = [column for column in self.spark.table(name).columns if column != "dt"]
        with self._turn(table):
            self.spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (dt = '{day}', dn) SELECT * FROM {{rows}}",
                           rows=rows.select(*columns))

    def replace_parts(self, table: str, rows: DataFrame, parts: tuple[str, ...]) -> None:
        """Replace the parts of a table that ``rows`` fall into and keep every other part."""
        name = self.create(table, rows.schema, parts)
        with self._turn(table):
            rows.select(*self.spark.table(name).columns).write.insertInto(name, overwrite=True)

    def append(self, table: str, rows: DataFrame, parts: tuple[str, ...]) -> None:
        name = self.create(table, rows.schema, parts)
        with self._turn(table):
            rows.select(*self.spark.table(name).columns).write.insertInto(name)
