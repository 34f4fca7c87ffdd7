"""Comparison helpers: Spark results against DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ["nvd_items", "weakness_entries", "attack_patterns", "os_rules", "sub_requests", "sub_events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [norm(tuple(r)) for r in df.collect()]


def sort_key(row):
    return repr(row)


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False):
    a = [norm(tuple(r)) for r in spark_rows]
    b = [norm(tuple(r)) for r in duck_rows]
    if not ordered:
        a, b = sorted(a, key=sort_key), sorted(b, key=sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n spark     {x}\n reference {y}"
