"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Rows are compared as multisets: both sides are normalised (instants to UTC,
binary to bytes, arrays to tuples, floats rounded) and sorted.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, places)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return ts.tz_convert("UTC").value // 1000
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, str):
        return _norm(value.tolist(), places)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of_spark(df, columns: list[str], places: int) -> list[tuple]:
    out = []
    for row in df.select(*columns).collect():
        out.append(tuple(_norm(row[c], places) for c in columns))
    return sorted(out, key=repr)


def rows_of_duck(con, sql: str, columns: list[str], places: int) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    index = [names.index(c) for c in columns]
    out = [tuple(_norm(r[i], places) for i in index) for r in data]
    return sorted(out, key=repr)


def assert_same(df, con, sql: str, places: int = 6) -> int:
    columns = df.columns
    left = rows_of_spark(df, columns, places)
    right = rows_of_duck(con, sql, columns, places)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"first difference: spark {a!r} duckdb {b!r}"
    return len(left)
