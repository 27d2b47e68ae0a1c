"""Comparison of Spark results with DuckDB statements, and the folder of test data."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TIMETABLE_TABLES = (
    "stop_times", "trips", "stops", "transfers", "feed_archives", "feed_messages",
    "planner_responses", "route_requests", "geocoder_hits",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _row_tuple(row) -> tuple:
    if hasattr(row, "asDict"):
        row = row.asDict(recursive=True)
        return tuple(_norm(x) for x in row.values())
    return tuple(_norm(x) for x in row)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TIMETABLE_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, sql: str, data_dir: str) -> int:
    """The Spark result and the DuckDB statement agree as multisets of rows (doubles to six
    places, column names and order included). Returns the row count."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = sorted((_row_tuple(r) for r in df.collect()), key=repr)
    want = sorted((_row_tuple(r) for r in expected), key=repr)
    if got != want:
        gs, ws = set(got), set(want)
        missing = [r for r in want if r not in gs][:5]
        extra = [r for r in got if r not in ws][:5]
        raise AssertionError(
            f"rows differ: spark={len(got)} duckdb={len(want)}\n"
            f"only in duckdb: {missing}\nonly in spark: {extra}"
        )
    return len(got)
