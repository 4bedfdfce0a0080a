"""Helpers that compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("landing_pages", "bronze_pages", "code_labels")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows, cols_idx=None) -> Counter:
    out = Counter()
    for r in rows:
        vals = list(r) if cols_idx is None else [r[i] for i in cols_idx]
        out[tuple(_norm(v) for v in vals)] += 1
    return out


def diff(spark_df, data_dir: str, sql: str, ignore: tuple[str, ...] = ()) -> str | None:
    """None when the Spark DataFrame equals the SQL result as a multiset of rows
    (column names and order included); otherwise a short description."""
    cols, rows = duckdb_rows(data_dir, sql)
    scols = [c for c in spark_df.columns if c not in ignore]
    if [c for c in cols if c not in ignore] != scols:
        return f"columns differ: spark={scols} sql={cols}"
    srows = [tuple(r[c] for c in scols) for r in spark_df.collect()]
    idx = [cols.index(c) for c in scols]
    a, b = normalize(srows), normalize(rows, idx)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return (f"rows differ: spark={sum(a.values())} sql={sum(b.values())}; "
            f"only in spark {only_spark}; only in sql {only_sql}")
