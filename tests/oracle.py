"""Compare a Spark job with its DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from campusdw.plans import sql

RAW_TABLES = ["members", "registrations", "payments", "vip_levels", "base_ads", "base_websites", "answers",
              "questions", "chapters", "site_courses", "paper_views", "majors", "points", "point_questions", "center_papers",
              "quiz_lookups"]


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_duck(con, statement: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(statement).fetchall())


def compare(spark_df, root: str, name: str) -> tuple[Counter, Counter]:
    """Rows only in Spark's result and rows only in DuckDB's, as multisets."""
    con = duck(root)
    ours = rows_of_spark(spark_df)
    theirs = rows_of_duck(con, sql.statement(name))
    return ours - theirs, theirs - ours
