"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["corpus_lines", "access_log_lines", "citation_lines", "ip_locations",
          "stop_words", "client_labels"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    return tuple((tag, -1e300 if val is None and tag == "f" else val) if tag != "l" else (tag, val)
                 for tag, val in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a[0] == "f" or b[0] == "f":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_rows(df):
    """Rows of a Spark DataFrame with timestamps taken as UTC."""
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(spark_df, con, sql, rel=1e-9):
    """Empty string when both sides hold the same multiset of rows."""
    left = sorted(spark_rows(spark_df), key=repr)
    right = sorted(duck_rows(con, sql), key=repr)
    if len(left) != len(right):
        return f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return f"first differing row: spark {a} duckdb {b}"
    return ""
