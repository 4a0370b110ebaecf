"""The command line runs a report and writes the report table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from cityreport import __main__ as cli
from cityreport import jobs
from cityreport.sources import report_store


def test_daily_then_replace_leaves_one_set_for_the_day(spark, sf0001):
    target = os.path.join(tempfile.mkdtemp(prefix="cityreport-cli-"), "report")
    args = ["--source", sf0001, "--target", target, "--as-of", "2024-06-30T22:00:00"]
    cli.main(["daily", *args])
    cli.main(["daily", *args])
    assert report_store.read_report(spark, target).count() == 82
    cli.main(["replace", *args])
    table = report_store.read_report(spark, target)
    want = jobs.city_daily_report(spark, sf0001)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, want.collect()))


def test_catch_up_from_an_empty_table(spark, sf0001):
    target = os.path.join(tempfile.mkdtemp(prefix="cityreport-cli-"), "report")
    cli.main(["catch-up", "--source", sf0001, "--target", target, "--as-of", "2024-01-03T12:00:00"])
    days = {r["day"] for r in report_store.read_report(spark, target).select("day").collect()}
    assert days == {dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)}


def test_a_run_before_the_calendar_has_no_rows(spark, sf0001):
    assert jobs.city_daily_report(spark, sf0001, "2023-12-31T10:00:00").count() == 0
    assert jobs.city_day_grid(spark, sf0001, "2023-12-31T10:00:00").count() == 0


def test_history_writes_one_set_per_day(spark, sf0001):
    target = os.path.join(tempfile.mkdtemp(prefix="cityreport-cli-"), "report")
    args = ["--source", sf0001, "--target", target, "--as-of", "2024-01-10T12:00:00"]
    cli.main(["history", *args])
    cli.main(["history", *args])
    table = report_store.read_report(spark, target)
    per_day = {r["day"]: r["count"] for r in table.groupBy("day").count().collect()}
    assert per_day == {dt.date(2024, 1, d): 41 for d in range(1, 11)}
