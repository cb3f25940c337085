"""Comparing a Spark result with a SQL statement of it, run by DuckDB over the same Parquet tables.

Used to check jobs against plain SQL statements of what they compute.  Both
sides are brought to plain Python values (decimals and integers as exact
numbers, doubles within a relative tolerance, timestamps as UTC-naive) and
compared as multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame

SOURCE_TABLES = [
    "taxi_trip", "trip_geography", "medallion", "hackney_license", "trip_csv_line",
    "station_info_raw", "station_status_raw", "rate_payload", "contact_fact", "app_user",
    "load_request", "load_work", "holiday", "trip_change", "lineitem", "orders",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (int, float, decimal.Decimal)):
        if isinstance(v, int) or v == int(v):
            return ("n", int(v))
        return ("n", float(f"{float(v):.{places}g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def diff(df: DataFrame, data_dir: str, sql: str, places: int = 9) -> str | None:
    """None when the DataFrame and the SQL return the same rows, else a short report."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a = Counter(tuple(_norm(v, places) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v, places) for v in r) for r in d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return (f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows; "
            f"only in spark: {only_s}; only in sql: {only_d}")
