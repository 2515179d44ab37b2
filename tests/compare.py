"""DuckDB over the standard tables, and order-insensitive comparison of its results with Spark's."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from runledger.sources.schemas import TABLES


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return value
        return round(value, 6)
    if isinstance(value, Decimal):
        return str(value.quantize(Decimal("0.01")))
    if isinstance(value, dt.datetime):
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, int):
        return value
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql: str) -> None:
    left, right = Counter(spark_rows(df)), Counter(duck_rows(con, sql))
    missing, extra = right - left, left - right
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
