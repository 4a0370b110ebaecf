"""Rides covered by plan purchases, on rows made up for the test, and the accuracy of the ride forecast."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cityreport import jobs
from cityreport.config import RunClock
from cityreport.plans import demand, usage

RUN = dt.datetime(2024, 6, 2, 22)


def test_a_ride_counts_for_the_last_started_purchase_that_covers_it(spark):
    at = lambda second: dt.datetime(2024, 1, 1) + dt.timedelta(seconds=second)
    bought = [
        (1, 7, 0, 40_000_000), (2, 7, 100, 200.5), (3, 7, 100, 150), (4, 7, None, 900), (5, 7, 300, 300),
        (6, 8, 0.5, 17), (7, None, 0, 99), (8, 9, 0, 99),
    ]
    rows = [(i, user, None if a is None else at(a), at(b)) for i, user, a, b in bought]
    purchases = spark.createDataFrame(rows, "purchase_id long, user_id long, started_at timestamp_ntz, ends_at timestamp_ntz")
    start = int(at(0).replace(tzinfo=dt.timezone.utc).timestamp())
    ridden = [(7, 0), (7, 99), (7, 100), (7, 149), (7, 150), (7, 200), (7, 201), (7, 300), (7, 39_999_999), (7, 40_000_000), (7, None), (8, 0), (8, 1), (8, 16), (8, 17), (None, 5)]
    rides = [(n, user, None if second is None else start + second, 1) for n, (user, second) in enumerate(ridden)]
    rides = spark.createDataFrame(rides, "ride_id long, user_id long, start_epoch long, status int").withColumn(
        "amount", F.when(F.col("ride_id") != 3, F.lit(2)).cast("decimal(18,2)")
    )
    got = {r["purchase_id"]: (r["rides"], r["ride_value"]) for r in usage.rides_of_purchases(purchases, rides).collect()}
    assert got == {1: (5, 10), 2: (2, 4), 3: (2, 2), 6: (2, 4)}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_same_weekday_of_last_week(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    told = {(r["day"], r["city_id"]): r["forecast_rides"] for r in jobs.city_ride_forecast(spark, path, RUN).collect()}
    counted = {(r["day"], r["city_id"]): r["rides"] for r in jobs.ride_daily(spark, path).collect()}
    assert len(told) == 14 * 41 and min(told.values()) >= 0
    week_before = lambda day: day - dt.timedelta(days=7 if (day - RUN.date()).days <= 7 else 14)
    missed = sum(abs(n - counted.get(key, 0)) for key, n in told.items())
    naive = sum(abs(counted.get((week_before(day), city), 0) - counted.get((day, city), 0)) for day, city in told)
    assert missed <= 0.85 * naive


def test_forecast_ignores_later_rides_and_needs_none(spark, odd):
    rides, bikes, cities = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("rides", "bikes", "cities"))
    told = lambda rows: {(r[0], r[1]): round(r[2], 9) for r in demand.city_ride_forecast(spark, rows, bikes, cities, RunClock.of(RUN)).collect()}
    tomorrow = int(dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc).timestamp())
    assert told(rides) == told(rides.where(F.col("start_epoch") < tomorrow))
    assert set(told(rides.limit(0)).values()) == {0.0}
