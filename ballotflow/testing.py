"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame

TABLES = ("ballot_rows", "landing_objects", "office_codes")


def duckdb_rows(sql: str, tables_dir: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table registered as a view of its Parquet file."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalised(rows) -> Counter:
    """Rows as a multiset of comparable tuples (decimals, floats and times normalised)."""
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df: DataFrame, sql: str, tables_dir: str) -> str | None:
    """None when the multisets of rows and the column names agree, else a description."""
    names, expected = duckdb_rows(sql, tables_dir)
    got = [tuple(r) for r in df.collect()]
    if list(df.columns) != names:
        return f"columns differ: {df.columns} vs {names}"
    a, b = normalised(got), normalised(expected)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    return (
        f"{sum(a.values())} rows vs {sum(b.values())}; "
        f"only in Spark: {only_spark}; only in SQL: {only_sql}"
    )
