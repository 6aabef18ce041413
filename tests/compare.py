"""Comparing result sets as multisets, with a tolerance for doubles."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ["load_requests", "log_lines", "tech_lines", "fact_archive", "text_runs", "text_files"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall())


def assert_same(actual: Counter, expected: Counter, name: str = "") -> None:
    if actual == expected:
        return
    missing = expected - actual
    extra = actual - expected
    raise AssertionError(
        f"{name}: {sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows;"
        f" missing e.g. {list(missing)[:3]}; unexpected e.g. {list(extra)[:3]}"
    )
