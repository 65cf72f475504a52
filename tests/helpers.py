"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

MONTH_TABLES = ("parcels", "volume_tiers", "lane_rates")
TABLES = (*MONTH_TABLES, *[f"prior_{t}" for t in MONTH_TABLES], "area_regions", "extract_lines", "saved_results")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple]):
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n spark {x}\n sql   {y}"


def assert_matches_sql(df, tables_dir: str, sql: str):
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(tables_dir), sql))
