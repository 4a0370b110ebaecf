"""Bikes as they were, restated rows and the repaired report table, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cityreport import jobs
from cityreport.plans import measures as m
from cityreport.plans import restatement
from cityreport.plans import riders
from cityreport.sources import report_store
from cityreport.sources.schemas import REPORT

DAY = 19_800  # 2024-03-18, in days since 1970


def test_a_ride_takes_its_bikes_city_of_that_day_even_if_null(spark):
    rides = spark.createDataFrame(
        [(1, 7, DAY * 86_400 + 5), (2, 7, (DAY + 1) * 86_400), (3, 7, (DAY + 2) * 86_400), (4, 7, None), (5, 8, DAY * 86_400), (6, None, None)],
        "ride_id long, bike_id long, start_epoch long",
    )
    bikes = spark.createDataFrame([(7, 40)], "bike_id long, city_id long")
    copies = spark.createDataFrame([(7, DAY, 1), (7, DAY + 1, None)], "bike_id long, n int, city_id long")
    copies = copies.select("bike_id", F.date_from_unix_date("n").alias("day"), "city_id")
    found = m.rides_with_bike_city(rides, bikes, "ride_id", bike_days=copies)
    assert found.columns == ["bike_id", "ride_id", "start_epoch", "city_id"]
    assert {r["ride_id"]: r["city_id"] for r in found.collect()} == {1: 1, 2: None, 3: 40, 4: 40, 5: None, 6: None}


def _report(spark, rows):
    """Report rows of (hour of the run, day of May, city_id, rides, retained double)."""
    told = [(dt.datetime(2024, 6, 1, hour), dt.date(2024, 5, day), city, rides, part) for hour, day, city, rides, part in rows]
    known = spark.createDataFrame(told, "generated_at timestamp, day date, city_id long, rides long, rides_per_bike double")
    return known.select(*[(F.col(f.name) if f.name in known.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in REPORT])


STORED = [(1, 1, 1, 5, 0.5), (2, 1, 1, 7, 0.5), (2, 1, 1, 7, 0.5), (1, 1, 2, None, None), (1, 2, 1, 3, 0.1), (1, 2, 99, 4, None), (1, 3, 1, 6, 0.3), (2, 3, 1, 6, 0.3)]
FRESH = [(9, 1, 1, 8, 0.5), (9, 1, 2, 0, None), (9, 2, 1, 3, 0.1 + 1e-12), (9, 2, 2, 2, None), (9, 3, 1, 6, 0.3)]


def test_restated_rows_compare_the_latest_version_and_count_null_as_zero(spark):
    found = restatement.restated(_report(spark, STORED), _report(spark, FRESH)).collect()
    assert [(r["day"].day, r["city_id"], r["generated_at"].hour, r["rides_change"], r["new_users_change"]) for r in found] == [(1, 1, 2, 1, 0)]


def test_repair_adds_corrects_and_drops_repeats_once(spark, monkeypatch):
    target = os.path.join(tempfile.mkdtemp(prefix="cityreport-test-"), "report")
    report_store.append_report(_report(spark, STORED), target)
    monkeypatch.setattr(jobs, "city_report_history_dated_bikes", lambda *_: _report(spark, FRESH))
    told = lambda df: sorted((r["day"].day, r["city_id"], r["change"], r["stored_rows"]) for r in df.collect())
    assert told(jobs.report_table_repair(spark, "", target)) == [
        (1, 1, "corrected", 3), (1, 2, "corrected", 1), (2, 2, "added", 0), (3, 1, "repeats removed", 2)
    ]
    rows = sorted((r["day"].day, r["city_id"], r["rides"], r["generated_at"].hour) for r in report_store.read_report(spark, target).collect())
    assert rows == [(1, 1, 8, 9), (1, 2, 0, 9), (2, 1, 3, 1), (2, 2, 2, 9), (2, 99, 4, 1), (3, 1, 6, 2)]
    assert told(jobs.report_table_repair(spark, "", target)) == []


def test_riders_by_period_stay_near_the_exact_count_and_need_no_rides(spark, odd):
    stored = os.path.join(tempfile.mkdtemp(prefix="cityreport-test-"), "summaries")
    got = jobs.riders_by_period(spark, odd, summaries=stored)
    assert sorted(map(str, riders.riders_by_period(spark.read.parquet(stored)).collect())) == sorted(map(str, got.collect()))
    rides = m.valid_rides(spark.read.parquet(f"{odd}/rides.parquet")).where("start_epoch is not null")
    known = rides.join(spark.read.parquet(f"{odd}/bikes.parquet").select("bike_id", "city_id"), "bike_id", "left")
    want = {}
    for r in known.select("user_id", "city_id", F.expr("date_from_unix_date(int(floor(start_epoch / 86400)))").alias("day")).collect():
        starts = {"week": r["day"] - dt.timedelta(days=r["day"].weekday()), "month": r["day"].replace(day=1), "year": r["day"].replace(month=1, day=1)}
        for period, start in starts.items():
            for key in ((period, start, False, r["city_id"]), (period, start, True, None)):
                users, n = want.get(key, (set(), 0))
                want[key] = (users | {r["user_id"]} - {None}, n + 1)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in got.collect()}
    assert found.keys() == want.keys()
    for key, (about, n) in found.items():
        assert n == want[key][1] and abs(about - len(want[key][0])) <= 0.05 * len(want[key][0])
