"""Properties the report and its series hold on the test data."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cityreport import jobs
from cityreport.config import ReportConfig, RunClock
from cityreport.plans import measures as m
from cityreport.plans.report import city_report_history
from cityreport.sources.tables import Tables


def test_sketch_count_is_within_five_percent_on_a_large_group(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    t = Tables(spark, folder)
    # Every ride on one day and every bike in one city: a single large group.
    rides = t.rides.withColumn("start_epoch", F.lit(1719705600).cast("bigint"))
    bikes = t.bikes.withColumn("city_id", F.lit(1).cast("bigint"))
    # Rides on unknown bikes form a second group with a NULL city.
    approx = {r["city_id"]: r for r in m.daily_distinct_riders_approx(rides, bikes).collect()}
    exact = {r["city_id"]: r for r in m.daily_distinct_riders(rides, bikes).collect()}
    assert set(approx) == set(exact) == {1, None}
    for city, want in exact.items():
        assert want["riders"] > 1000
        assert abs(approx[city]["riders_approx"] - want["riders"]) <= 0.05 * want["riders"]
        assert approx[city]["valid_rides"] == want["valid_rides"]


def test_unrounded_shares_sum_to_one(spark, odd):
    shares = jobs.ride_share_unrounded(spark, odd)
    sums = shares.groupBy("day").agg(F.sum("share").alias("s"), F.sum("rides").alias("n"))
    for row in sums.where("n > 0").collect():
        assert abs(row["s"] - 1.0) < 1e-9


def test_report_identities_hold_on_every_row(spark, odd):
    history = city_report_history(spark, Tables(spark, odd), RunClock.of(None), ReportConfig())
    grid = jobs.city_day_grid(spark, odd)
    assert history.count() == grid.count()
    assert history.select("day", "city_id", "city_name").distinct().count() == grid.distinct().count()
    broken = history.where(
        (F.col("gateways_net_cum") != F.col("paytabs_net_cum") + F.col("stripe_net_cum"))
        | (F.col("revenue_ex_bonus") != F.col("revenue") - F.col("bonus_paid"))
        | (F.col("activated_users") > F.col("new_users"))
        | (F.col("active_bikes") > 0) & (F.col("day") != F.lit(RunClock.of(None).day))
    )
    assert broken.count() == 0


def test_result_does_not_depend_on_input_partitioning(spark, odd):
    t = Tables(spark, odd)
    one = Tables.from_frames(spark, **{n: t[n].coalesce(1) for n in
                                      ["rides", "bikes", "trades", "plan_purchases", "plans", "riders",
                                       "ride_payments", "cities"]})
    many = Tables.from_frames(spark, **{n: t[n].repartition(13) for n in
                                       ["rides", "bikes", "trades", "plan_purchases", "plans", "riders",
                                        "ride_payments", "cities"]})
    from cityreport.plans.report import city_daily_report

    a = sorted(map(tuple, city_daily_report(spark, one, RunClock.of(None)).collect()))
    b = sorted(map(tuple, city_daily_report(spark, many, RunClock.of(None)).collect()))
    assert a == b


def test_sketch_and_recount_mix_on_large_and_small_groups(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    t = Tables(spark, folder)
    # Nine bikes in ten move to city 1, so its daily groups are large while
    # the other cities' groups stay small.
    bikes = t.bikes.withColumn(
        "city_id", F.when(F.pmod(F.col("bike_id"), F.lit(10)) != 0, F.lit(1)).otherwise(F.col("city_id"))
    )
    approx = m.daily_distinct_riders_approx(t.rides, bikes)
    exact = m.daily_distinct_riders(t.rides, bikes)
    rows = (
        approx.join(exact, [approx.day.eqNullSafe(exact.day), approx.city_id.eqNullSafe(exact.city_id)])
        .select("riders_approx", "riders")
        .collect()
    )
    assert len(rows) == exact.count() == approx.count()
    assert any(r["riders"] >= 250 for r in rows) and any(r["riders"] < 250 for r in rows)
    for r in rows:
        assert abs(r["riders_approx"] - r["riders"]) <= 0.05 * r["riders"]
        if r["riders"] < 200:
            assert r["riders_approx"] == r["riders"]
