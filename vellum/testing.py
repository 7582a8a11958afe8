"""Helpers to compare a job's result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

from pyspark.sql import DataFrame


def duckdb_tables(root: str):
    """A DuckDB connection with every Parquet table below ``root`` as a view of its name."""
    import duckdb
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def compare(df: DataFrame, con, sql: str) -> tuple[bool, str]:
    """Same columns (by name, in order) and the same multiset of rows."""
    cols, expected = sql_rows(con, sql)
    got = rows_of(df)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: sql {cols} vs spark {df.columns}"
    e, g = Counter(expected), Counter(got)
    if e == g:
        return True, f"{len(got)} rows match"
    missing = list((e - g).elements())[:3]
    extra = list((g - e).elements())[:3]
    return False, (f"{len(expected)} expected vs {len(got)} got; missing {missing}; "
                   f"unexpected {extra}")
