"""Comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("food_orders", "refund_requests", "review_outcomes", "order_export_lines")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(spark_rows, duck_rows, columns, ordered=False, rel=1e-9):
    """Rows equal as multisets (or in order), numbers within a relative tolerance."""
    s = [tuple(_norm(v) for v in r) for r in spark_rows]
    d = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(s) == len(d), f"row count {len(s)} != {len(d)}"
    if not ordered:
        s, d = sorted(s, key=_key), sorted(d, key=_key)
    for i, (a, b) in enumerate(zip(s, d)):
        for c, x, y in zip(columns, a, b):
            assert _close(x, y, rel), f"row {i} column {c}: spark {x!r} != reference {y!r}\n{a}\n{b}"
