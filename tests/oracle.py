"""Compare Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("behavior_events", "behavior_lines", "access_log_lines", "login_events", "order_events")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=datetime.timezone.utc)
        return ("ts", round(value.timestamp() * 1_000_000))
    if isinstance(value, float):
        return ("f", None if math.isnan(value) else round(value, 9))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


def spark_rows(df) -> list[tuple]:
    return rows_of(df.collect())


def duck_rows(data_dir: str, sql: str, columns) -> list[tuple]:
    con = duck(data_dir)
    rel = con.sql(sql)
    return rows_of(rel.select(*columns).fetchall())


def assert_same(df, data_dir: str, sql: str):
    columns = df.columns
    got = spark_rows(df)
    want = duck_rows(data_dir, sql, columns)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for a, b in zip(got, want):
        assert a == b, f"Spark {a} != SQL {b}"
