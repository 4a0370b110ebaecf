"""Domain-free operators on daily series keyed by (day, key).

A *series* is a DataFrame with one row per (day, key) that had activity. The
operators here compute running totals per key and generate calendar days.
Series are small (days x keys), so every window here sorts at most one row
per key and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def running_window(key: str = "city_id", order: str = "day") -> Window:
    """Per-key window over all rows whose day is at most the current row's.

    NULL days sort first, so a NULL-dated row counts in every running total
    of its key; NULL keys form their own partition.
    """
    return (
        Window.partitionBy(key)
        .orderBy(F.col(order).asc_nulls_first())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )


def running_total(value: Column, key: str = "city_id", order: str = "day") -> Column:
    """Running SUM of ``value`` per key: NULL until a non-NULL value occurs."""
    return F.sum(value).over(running_window(key, order))


def calendar_days(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; empty when start > end.

    The number of days is known from the parameters alone, so the range is
    generated in parallel without reading any data.
    """
    n = max(0, (end - start).days + 1)
    return spark.range(n).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("day")
    )


def days_array(start: dt.date, end: dt.date) -> Column:
    """Array of the days from start to end inclusive (empty when start > end)."""
    if start > end:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
