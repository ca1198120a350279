"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from collections import Counter

import duckdb


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(root: str, sql: str, tables) -> Counter:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    con.execute("SET TimeZone='UTC'")
    return Counter(tuple(norm(x) for x in r) for r in con.sql(sql).fetchall())


def read_rows(root: str, table: str) -> list[dict]:
    import pyarrow.parquet as pq

    return pq.read_table(f"{root}/{table}.parquet").to_pylist()
