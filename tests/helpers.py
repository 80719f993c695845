"""Comparison helpers: Spark results against DuckDB reference SQL and against Python rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("arrived_entries", "topic_records", "entry_bodies", "result_posts", "delivery_attempts", "landed_entries")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return round(v.timestamp() * 1000)
    return v


def bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples (order ignored)."""
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def sql_rows(folder: str, sql: str):
    con = duck(folder)
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def assert_matches_sql(df, folder: str, sql: str) -> None:
    cols, expected = sql_rows(folder, sql)
    assert df.columns == cols
    got = bag(df.collect())
    want = bag(expected)
    assert got == want, f"only spark: {list((got - want).items())[:3]} only sql: {list((want - got).items())[:3]}"


def assert_same_rows(a, b) -> None:
    got, want = bag(a.collect()), bag(b.select(*a.columns).collect())
    assert got == want, f"only left: {list((got - want).items())[:3]} only right: {list((want - got).items())[:3]}"
