"""Order-insensitive comparison of query results with a tolerance for
doubles, and a DuckDB runner for reference SQL over a folder of tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 6):.6f}"))
        else:
            out.append((1, str(v)))
    return out


def same_value(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    actual = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e), f"row width {len(a)} != {len(e)}: {a} vs {e}"
        assert all(same_value(x, y) for x, y in zip(a, e)), f"row differs:\n  got      {a}\n  expected {e}"


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
