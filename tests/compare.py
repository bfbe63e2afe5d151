"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ("feed_polls", "api_responses", "reading_topic", "raw_topic")


def duckdb_rows(table_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_dir}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def normal(value):
    """One comparable form per value: UTC-naive datetimes, bytes, sorted maps."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dict):
        return tuple(sorted((k, normal(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(normal(v) for v in row) for row in rows)


def assert_same_rows(spark_df, table_dir: str, sql: str) -> None:
    columns, expected = duckdb_rows(table_dir, sql)
    assert spark_df.columns == columns
    got = multiset(spark_df.collect())
    want = multiset(expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
