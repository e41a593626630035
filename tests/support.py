"""Helpers to compare a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = ("impression_log", "click_log", "topic_messages", "ad_catalog", "ad_bids", "device_events")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of(df, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in row) for row in df.collect()]


def sql_rows(folder: str, sql: str, digits: int = 9) -> list[tuple]:
    with duck(folder) as con:
        return [tuple(_norm(v, digits) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False, digits: int = 9) -> None:
    got = rows_of(df, digits)
    want = sql_rows(folder, sql, digits)
    if ordered:
        assert got == want
        return
    g, w = Counter(got), Counter(want)
    missing, extra = w - g, g - w
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
