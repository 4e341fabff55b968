"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import pathlib

import duckdb


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Every table of the folder as a view under its name."""
    con = duckdb.connect()
    for path in sorted(pathlib.Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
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
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 2):.2f}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, atol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) or math.isnan(b):
                return math.isnan(a) and math.isnan(b)
            return abs(a - b) <= atol
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, atol) for x, y in zip(a, b))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False, atol: float = 0.01):
    """Spark DataFrame ``df`` equals the SQL result: same columns, same multiset of rows
    (same order with ``ordered``), floats within ``atol``."""
    cols, expected = duck_rows(tables_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    actual = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert _close(a, e, atol), f"row {i}: {a} != {e}"
