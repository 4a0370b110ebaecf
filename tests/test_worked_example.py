"""The report on a hand-made data set whose figures were worked out by hand."""

from __future__ import annotations

import pytest

from cityreport.config import ReportConfig, RunClock
from cityreport.plans import measures as m
from cityreport.plans.report import city_daily_report
from worked_example import AS_OF, CARRY_FORWARD, EXPECTED, tables


def _by_city(df):
    return {r["city_id"]: r for r in df.collect()}


def _check(rows, expected):
    for column, values in expected.items():
        for city, want in zip((0, 1, 2, 3), values):
            got = rows[city][column]
            if want is None:
                assert got is None, f"{column} of city {city}: {got} is not NULL"
            else:
                assert got is not None and float(got) == pytest.approx(want, abs=1e-6), (
                    f"{column} of city {city}: {got} != {want}"
                )


@pytest.fixture(scope="module")
def example(spark):
    return tables(spark)


def test_report_matches_worked_example(spark, example):
    rows = _by_city(city_daily_report(spark, example, RunClock.of(AS_OF)))
    assert sorted(rows) == [0, 1, 2, 3]
    assert rows[1]["city_name"] == "Alpha" and rows[0]["city_name"] == "Unknown"
    _check(rows, EXPECTED)


def test_carry_forward_keeps_totals_over_idle_days(spark, example):
    config = ReportConfig(cumulative="carry_forward")
    rows = _by_city(city_daily_report(spark, example, RunClock.of(AS_OF), config))
    _check(rows, {**EXPECTED, **CARRY_FORWARD})


def test_fresh_gps_drops_the_stale_bike(spark, example):
    rows = _by_city(city_daily_report(spark, example, RunClock.of(AS_OF), ReportConfig(gps_rule="fresh")))
    assert rows[1]["active_bikes"] == 11


def test_shares_of_the_run_day(spark, example):
    shares = {
        (r["day"].isoformat() if r["day"] else None, r["city_id"]): r["share"]
        for r in m.ride_share(example.rides, example.bikes).collect()
    }
    assert float(shares[("2024-03-03", 1)]) == 0.3333
    assert float(shares[("2024-03-03", 2)]) == 0.3333
    assert float(shares[("2024-03-03", 0)]) == 0.1667
    assert float(shares[("2024-03-03", None)]) == 0.1667


def test_unpaid_ride_without_payment_is_reported_apart(spark, example):
    rows = {r["city_id"]: r for r in m.unpaid_debt_rides(example.rides, example.ride_payments, example.bikes).collect()}
    assert rows[0]["unpaid_rides"] == 1 and float(rows[0]["unpaid_amount"]) == 4.0
    assert 1 not in rows


def test_grid_is_empty_before_the_calendar(spark, example):
    import datetime as dt

    grid = m.city_day_grid(spark, example.cities, dt.date(2024, 1, 1), dt.date(2023, 12, 31))
    assert grid.count() == 0
