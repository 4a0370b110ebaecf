"""Rides expected per city in the coming days, from the latest weeks of rides."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityreport.config import RunClock
from cityreport.operators.series import calendar_days
from cityreport.plans import measures as m

DAYS_AHEAD = 14
TREND_WEEKS = 12
SHARE_DAYS = 28


def city_ride_forecast(
    spark: SparkSession, rides: DataFrame, bikes: DataFrame, cities: DataFrame, clock: RunClock
) -> DataFrame:
    """Expected counted rides per report city for each of the next 14 days.

    The rides of all cities follow a constant weekly growth, fitted to the logarithms of
    the last 12 weeks' totals, times the usual share of the weekday. Each city takes its part of
    them over the last 28 days. Only rides that started up to the run day are read.
    """
    today = F.lit(clock.day)
    first = clock.day - dt.timedelta(days=7 * TREND_WEEKS - 1)
    daily = m.ride_daily_base(m.rides_in_days(rides, first, clock.day), bikes).select("day", "city_id", "rides")

    # One row per day, some hundred in all; the windows without a key hold no more than those.
    everything = Window.partitionBy()
    days = calendar_days(spark, first, clock.day + dt.timedelta(days=DAYS_AHEAD))
    days = days.join(daily.groupBy("day").agg(F.sum("rides").alias("found")), "day", "left")
    rides_then = F.when(F.col("day") <= today, F.coalesce("found", F.lit(0)))
    age = F.datediff("day", F.lit(first))
    days = days.select("day", rides_then.alias("rides"), age.alias("age"), F.floor(age / 7).alias("week"))
    of_week = F.sum("rides").over(Window.partitionBy("week"))
    days = days.withColumn("size", F.when(F.col("day") <= today, F.log(F.greatest(of_week, F.lit(1)) / 7)))
    growth, start = (f("size", "week").over(everything) for f in (F.regr_slope, F.regr_intercept))
    # A week's total stands for its middle day.
    days = days.withColumn("trend", F.exp(start + growth * (F.col("age") - 3) / 7))
    of_weekday = F.avg(F.col("rides") / F.col("trend")).over(Window.partitionBy(F.weekday("day")))
    days = days.withColumn("expected", F.col("trend") * of_weekday)
    recent = F.col("day").between(F.date_sub(today, SHARE_DAYS - 1), today)
    days = days.withColumn("part", F.try_divide("expected", F.sum(F.when(recent, F.col("expected"))).over(everything)))

    of_city = daily.where(recent).groupBy("city_id").agg(F.sum("rides").alias("city_rides"))
    ahead = m.city_day_grid(spark, cities, clock.day + dt.timedelta(days=1), clock.day + dt.timedelta(days=DAYS_AHEAD))
    expected = F.coalesce(F.col("part") * F.col("city_rides"), F.lit(0.0))
    return (
        ahead.select("day", "city_id").distinct()
        .join(days.select("day", "part"), "day", "left")
        .join(of_city, "city_id", "left")
        .select("day", "city_id", expected.alias("forecast_rides"))
    )
