"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import os
from collections import Counter

import duckdb

from cardrecon.tables import TABLE_NAMES


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def diff(a: Counter, b: Counter, limit: int = 5):
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return only_a, only_b
