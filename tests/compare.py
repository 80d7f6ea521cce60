"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["polls", "play_messages", "mood_responses", "listening_log", "last_track_state"]


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    """Rows of ``sql`` run by DuckDB over views named after the tables in ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def diff(spark_rows: list[tuple], sql_rows: list[tuple], ordered: bool = False) -> str | None:
    a = spark_rows if ordered else sorted(spark_rows, key=sort_key)
    b = sql_rows if ordered else sorted(sql_rows, key=sort_key)
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return f"row {i}: spark {x} != sql {y}"
    return None
