"""Comparing Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["rides", "bikes", "trades", "plan_purchases", "plans", "riders", "ride_payments", "cities", "bike_days", "city_reports"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if os.path.exists(f"{folder}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(df, con, sql, ordered=False):
    """The Spark result equals the DuckDB statement's, as a multiset of rows (or in order)."""
    cols, expected = duck_rows(con, sql)
    assert df.columns == list(cols), f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    bad = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not bad, f"{len(bad)} rows differ; first: {bad[0]}"
