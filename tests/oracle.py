"""Runs a job's reference SQL in DuckDB and compares it with the Spark result."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

from moodcast.schemas import RAW_TABLES
from moodcast.sql import load

FLOAT_DIGITS = 6


def duckdb_rows(root: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        path = os.path.join(root, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(load(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, FLOAT_DIGITS) + 0.0
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows, cols_from, cols_to) -> Counter:
    idx = [cols_from.index(c) for c in cols_to]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def compare(spark_df, root: str, name: str, drop: tuple[str, ...] = ()) -> tuple[bool, str]:
    """True when both engines give the same multiset of rows on the job's columns."""
    d_cols, d_rows = duckdb_rows(root, name)
    s_cols = spark_df.columns
    if sorted(d_cols) != sorted(s_cols):
        return False, f"columns differ: spark={s_cols} duckdb={d_cols}"
    cols = [c for c in s_cols if c not in drop]
    s_rows = [tuple(r) for r in spark_df.collect()]
    a = normalise(s_rows, s_cols, cols)
    b = normalise(d_rows, d_cols, cols)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return False, (f"spark={sum(a.values())} duckdb={sum(b.values())}; only spark: {only_s}; only duckdb: {only_d}")
