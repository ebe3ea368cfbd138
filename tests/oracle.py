"""Compare a Spark result with a reference query run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

from plandesk.sources.schemas import TABLES

SCALES = ("sf0.001", "sf0.01", "sf0.1")


def data_root(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in (*TABLES, "raw_plan_feed"):
        path = os.path.join(root, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sortable(row, float_places: int):
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, float_places)
        out.append((v is None, v if v is not None else 0))
    return tuple((flag, str(v)) if not isinstance(v, (int, float)) else (flag, v) for flag, v in out)


def assert_same(spark_df, root: str, sql: str, rel: float = 1e-9, abs_: float = 1e-6, places: int = 4):
    """Assert the Spark DataFrame equals the DuckDB result as a multiset of rows."""
    names, expected = duckdb_rows(root, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=lambda r: _sortable(r, places))
    expected.sort(key=lambda r: _sortable(r, places))
    for g, e in zip(got, expected):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, e)), (g, e)
    return len(got)
