"""Faults that show in the series of one bike: rides that overlap, and spells out of service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityreport.config import RENTABLE_BIKE_STATUSES, RunClock
from cityreport.functions.time import epoch_day
from cityreport.plans import measures as m


def overlapping_rides(rides: DataFrame) -> DataFrame:
    """Rides that start while an earlier ride of the same bike still runs, with the one of these that ends last.

    Of two rides the earlier one has the lower start or, if equal, the lower id. No rides are joined to each
    other: a ride meets the latest end of all earlier ones. That is found day by day and
    then carried from day to day, so a bike with very many rides is spread over many tasks.
    """
    ends = F.col("start_epoch") + F.col("duration_s")
    # The greatest of these ends last; of several, it has the lowest id.
    ride = F.struct(ends.alias("ends"), (-F.col("ride_id")).alias("minus_id"), "user_id")
    found = m.valid_rides(rides).where("bike_id is not null and start_epoch is not null and duration_s > 0")
    found = found.select("ride_id", "bike_id", "user_id", "start_epoch", epoch_day("start_epoch").alias("day"), ride.alias("ride"))

    earlier_days = Window.partitionBy("bike_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = found.groupBy("bike_id", "day").agg(F.max("ride").alias("last"))
    days = days.select("bike_id", "day", F.max("last").over(earlier_days).alias("carried"))

    earlier = Window.partitionBy("bike_id", "day").orderBy("start_epoch", "ride_id").rowsBetween(Window.unboundedPreceding, -1)
    met = found.withColumn("that_day", F.max("ride").over(earlier)).join(days, ["bike_id", "day"])
    met = met.withColumn("other", F.greatest("that_day", "carried")).where(F.col("other.ends") > F.col("start_epoch"))
    return met.select(
        "ride_id",
        "bike_id",
        (-F.col("other.minus_id")).alias("other_ride_id"),
        (F.least("other.ends", "ride.ends") - F.col("start_epoch")).alias("overlap_s"),
        (F.col("other.user_id") == F.col("user_id")).alias("same_rider"),
    )


def _rentable(status: Column | str) -> Column:
    return F.coalesce(F.col(status).isin(*RENTABLE_BIKE_STATUSES), F.lit(False))


def outages(bikes: DataFrame, bike_days: DataFrame, clock: RunClock) -> DataFrame:
    """Every unbroken series of a bike's states out of service, from its nightly copies and its current row on the run day."""
    columns = ["bike_id", "day", "city_id", "error_status"]
    now = bikes.select("bike_id", F.lit(clock.day).alias("day"), "city_id", "error_status")
    states = bike_days.where(F.col("day") < F.lit(clock.day)).select(*columns).unionByName(now)
    # States between the same two states in service form one outage. A bike has one state a day.
    so_far = Window.partitionBy("bike_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = states.withColumn("in_service_before", F.count_if(_rentable("error_status")).over(so_far))
    spells = numbered.where(~_rentable("error_status")).groupBy("bike_id", "in_service_before").agg(
        F.min("day").alias("first_day"), F.max(F.struct("day", "city_id", "error_status")).alias("last")
    )
    return spells.select(
        "bike_id",
        "first_day",
        F.col("last.day").alias("last_day"),
        (F.datediff("last.day", "first_day") + 1).alias("days"),
        "last.city_id",
        "last.error_status",
        (F.col("last.day") == F.lit(clock.day)).alias("ongoing"),
    )
