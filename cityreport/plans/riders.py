"""Riders over time: who comes back after signing up, and how many ride in a week, month or year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityreport.config import CALENDAR_START, RunClock
from cityreport.functions.numeric import ratio
from cityreport.functions.time import date_of, epoch_day
from cityreport.plans import measures as m

PERIODS = ("week", "month", "year")


def rider_retention(riders: DataFrame, rides: DataFrame, clock: RunClock) -> DataFrame:
    """Per sign-up month, home city and week since sign-up: the riders whose week is over, and those who rode in it.

    Day 0 is the sign-up day. Riders who signed up from the calendar start to the run day count.
    """
    last = F.lit(clock.day)
    signed = riders.select("user_id", "city_id", date_of("registered_at").alias("signed_up"))
    signed = signed.where(F.col("signed_up").between(F.lit(CALENDAR_START), last))
    weeks_over = F.floor((F.datediff(last, "signed_up") + 1) / 7).cast("int")
    signed = signed.select("user_id", F.trunc("signed_up", "month").alias("month"), "city_id", "signed_up", weeks_over.alias("weeks"))

    # Riders with the same sign-up day have the same weeks behind them, so they are counted before the weeks are listed.
    per_day = signed.where("weeks > 0").groupBy("month", "city_id", "weeks").agg(F.count(F.lit(1)).alias("riders"))
    cohorts = per_day.select("month", "city_id", F.explode(F.expr("sequence(0, weeks - 1)")).alias("week"), "riders")
    cohorts = cohorts.groupBy("month", "city_id", "week").agg(F.sum("riders").alias("riders"))

    # One row per rider and day before the join, so that a shared account's many rides are a few rows.
    days = m.rides_in_days(m.valid_rides(rides), CALENDAR_START, clock.day).select("user_id", epoch_day("start_epoch").alias("day")).distinct()
    week = F.floor(F.datediff("day", "signed_up") / 7).cast("int")
    rode = days.join(signed, "user_id").select("user_id", "month", "city_id", "weeks", week.alias("week"))
    active = rode.where("week >= 0 and week < weeks").groupBy("month", "city_id", "week").agg(
        F.count_distinct("user_id").alias("active_riders")
    )
    stacked = cohorts.unionByName(active, allowMissingColumns=True).groupBy("month", "city_id", "week").agg(
        F.sum("riders").alias("riders"), F.coalesce(F.sum("active_riders"), F.lit(0)).alias("active_riders")
    )
    return stacked.withColumn("retention", ratio("active_riders", "riders"))


def rider_summaries(rides: DataFrame, bikes: DataFrame) -> DataFrame:
    """Per start day and bike city: the valid rides, and a sketch of their riders that can be merged later."""
    dated = m.valid_rides(rides).where(F.col("start_epoch").isNotNull()).select("user_id", "bike_id", "start_epoch")
    known = m.rides_with_bike_city(dated, bikes, "start_epoch", "user_id")
    return known.groupBy(epoch_day("start_epoch").alias("day"), "city_id").agg(
        F.theta_sketch_agg("user_id", m.RIDER_SKETCH_LOG_SIZE).alias("riders"), F.count(F.lit(1)).alias("valid_rides")
    )


def riders_by_period(summaries: DataFrame) -> DataFrame:
    """Distinct riders (estimated) and valid rides of every week, month and year, per city and for all cities.

    Merged from daily summaries: up to 2**14 riders are counted exactly, more with a standard error of 0.8%.
    """
    parts = [
        F.struct(F.lit(period).alias("period"), F.trunc("day", period).alias("period_start"), F.lit(whole).alias("all_cities"))
        for period in PERIODS
        for whole in (False, True)
    ]
    spread = summaries.select("city_id", "riders", "valid_rides", F.inline(F.array(*parts)))
    city = F.when(~F.col("all_cities"), F.col("city_id")).alias("city_id")
    return spread.groupBy("period", "period_start", "all_cities", city).agg(
        F.theta_sketch_estimate(F.theta_union_agg("riders", m.RIDER_SKETCH_LOG_SIZE)).alias("riders_approx"),
        F.sum("valid_rides").alias("valid_rides"),
    )
