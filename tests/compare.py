"""Helpers to run reference SQL in DuckDB and compare it with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("polls", "requests", "responses", "purge_requests", "tracked_currencies")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    """A value in a form that compares equal across Spark and DuckDB."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("num", value.normalize() if value != 0 else decimal.Decimal(0))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", decimal.Decimal(repr(round(value, 9))).normalize())
    if isinstance(value, int):
        return ("num", decimal.Decimal(value))
    if isinstance(value, (dt.datetime, dt.date, str)):
        return value
    if isinstance(value, dict):
        return ("map", tuple(sorted((k, norm(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(norm(v) for v in value))
    if hasattr(value, "asDict"):
        return ("list", tuple(norm(v) for v in value))
    return value


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in rows]


def sort_key(row):
    return repr(row)


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False) -> None:
    a = norm_rows(spark_rows)
    b = norm_rows(duck_rows)
    if not ordered:
        a = sorted(a, key=sort_key)
        b = sorted(b, key=sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs expected {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i} differs:\n spark     {x}\n expected  {y}"
