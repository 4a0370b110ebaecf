"""Writing the report table: append, replace one day, catch up missing days."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cityreport import jobs
from cityreport.config import ReportConfig, RunClock
from cityreport.plans.report import report
from cityreport.sources import report_store
from cityreport.sources.schemas import REPORT
from cityreport.sources.tables import Tables


def _target(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="cityreport-test-"), name)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_append_creates_the_table_and_reruns_add_a_second_set(spark, sf001):
    target = _target("report")
    first = jobs.sink_append(spark, sf001, target=target)
    assert first.count() == 41
    assert first.schema == REPORT
    second = jobs.sink_append(spark, sf001, target=target)
    rows = second.groupBy(*[c for c in second.columns]).count()
    assert second.count() == 82
    assert rows.where("count != 2").count() == 0


def test_city_daily_report_appends_when_given_a_target(spark, sf0001):
    target = _target("report")
    rows = jobs.city_daily_report(spark, sf0001, target=target)
    assert _rows(report_store.read_report(spark, target)) == _rows(rows)


def test_replace_day_keeps_other_days_and_is_idempotent(spark, sf001):
    target = _target("report")
    tables = Tables(spark, sf001)
    clock = RunClock.of(None)
    earlier = report(spark, tables, clock, ReportConfig(), start=clock.day - dt.timedelta(days=3),
                     end=clock.day - dt.timedelta(days=3))
    report_store.append_report(earlier, target)
    report_store.append_report(earlier, target)
    stale = report(spark, tables, RunClock.of(dt.datetime(2024, 6, 30, 6, 0)), ReportConfig())
    report_store.append_report(stale, target)

    after = jobs.city_daily_report_replace_day(spark, sf001, target)
    day = F.col("day") == F.lit(clock.day)
    assert _rows(after.where(~day)) == sorted(_rows(earlier) * 2)
    expected_today = _rows(jobs.city_daily_report(spark, sf001))
    assert _rows(after.where(day)) == expected_today
    after_rows = _rows(after)

    again = jobs.city_daily_report_replace_day(spark, sf001, target)
    assert _rows(again) == after_rows


def test_catch_up_appends_whole_days_and_resumes(spark, sf001):
    target = _target("report")
    start_run = dt.datetime(2024, 1, 6, 22, 0)
    # An earlier run, up to 2024-01-03.
    partial = jobs.city_report_catch_up(spark, sf001, target, dt.datetime(2024, 1, 3, 22, 0))
    assert sorted({r["day"] for r in partial.collect()}) == [dt.date(2024, 1, d) for d in (1, 2, 3)]

    appended = jobs.city_report_catch_up(spark, sf001, target, start_run)
    days = sorted({r["day"] for r in appended.collect()})
    assert days == [dt.date(2024, 1, d) for d in (4, 5, 6)]
    history = jobs.city_report_history(spark, sf001, start_run).where(F.col("day") >= F.lit(dt.date(2024, 1, 4)))
    assert _rows(appended) == _rows(history)

    table = report_store.read_report(spark, target)
    per_day = {r["day"]: r["count"] for r in table.groupBy("day").count().collect()}
    assert per_day == {dt.date(2024, 1, d): 41 for d in range(1, 7)}

    assert jobs.city_report_catch_up(spark, sf001, target, start_run).count() == 0


def test_scratch_dir_comes_from_the_session(spark):
    path = report_store.new_table_path(spark, "x")
    assert path.startswith(spark.sparkContext.getCheckpointDir())
    assert not os.path.exists(path)


def _stop_at(monkeypatch, step: int) -> None:
    """Let the given folder move, counted from 1, end the run before it happens."""
    move, calls = report_store.Folders.move, []

    def stopping(self, name, to):
        calls.append(name)
        if len(calls) == step:
            raise KeyboardInterrupt
        move(self, name, to)

    monkeypatch.setattr(report_store.Folders, "move", stopping)


def _day_rows(spark, day: dt.date, city_name: str, cities: int = 3):
    """Report rows made up for the tests."""
    rows = spark.range(cities).select(F.lit(day).alias("day"), F.col("id").alias("city_id"), F.lit(city_name).alias("city_name"))
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in REPORT])


@pytest.mark.parametrize("step", [1, 2, 3, 4, 5, 6])
def test_a_stopped_replacement_leaves_whole_days_and_the_next_run_completes_it(spark, monkeypatch, step):
    target = _target("report")
    days = [dt.date(2024, 5, 1), dt.date(2024, 5, 2)]
    both = lambda name: _day_rows(spark, days[0], name).unionByName(_day_rows(spark, days[1], name))
    names = lambda: {r["day"]: (r["names"], r["n"]) for r in report_store.read_report(spark, target).groupBy("day").agg(
        F.collect_set("city_name").alias("names"), F.count("*").alias("n")).collect()}
    report_store.append_report(both("old"), target)

    with monkeypatch.context() as patch:
        _stop_at(patch, step)
        with pytest.raises(KeyboardInterrupt):
            report_store.replace_day(both("new"), target)
    # Each day takes three moves: the old rows aside, the new ones in, the old ones to the archive.
    left = {day: (["new"] if step > 3 * n + 2 else ["old"], 3) for n, day in enumerate(days)}
    assert names() == left
    report_store.finish_replacements(spark, target)
    assert names() == left
    assert spark.read.parquet(target).count() == 6  # any Parquet reader sees the same rows

    report_store.replace_day(both("new"), target)
    assert names() == {day: (["new"], 3) for day in days}


def test_appending_after_a_stopped_replacement_keeps_the_old_rows(spark, monkeypatch):
    target, day = _target("report"), dt.date(2024, 5, 1)
    report_store.append_report(_day_rows(spark, day, "old"), target)
    with monkeypatch.context() as patch:
        _stop_at(patch, 2)
        with pytest.raises(KeyboardInterrupt):
            report_store.replace_day(_day_rows(spark, day, "new"), target)
    report_store.append_report(_day_rows(spark, day, "more"), target)
    assert sorted(r["city_name"] for r in report_store.read_report(spark, target).collect()) == ["more"] * 3 + ["old"] * 3


def test_a_stopped_catch_up_goes_on_after_its_last_whole_day(spark, sf0001, monkeypatch):
    target, run = _target("report"), dt.datetime(2024, 1, 4, 22, 0)
    append, calls = report_store.append_report, []

    def stopping(rows, to):
        calls.append(to)
        if len(calls) == 3:
            raise KeyboardInterrupt
        append(rows, to)

    with monkeypatch.context() as patch:
        patch.setattr(report_store, "append_report", stopping)
        with pytest.raises(KeyboardInterrupt):
            jobs.city_report_catch_up(spark, sf0001, target, run)
    assert report_store.latest_day(spark, target) == dt.date(2024, 1, 2)
    jobs.city_report_catch_up(spark, sf0001, target, run)
    per_day = {r["day"]: r["count"] for r in report_store.read_report(spark, target).groupBy("day").count().collect()}
    assert per_day == {dt.date(2024, 1, d): 41 for d in range(1, 5)}
