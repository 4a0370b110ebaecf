"""The main queries equal their SQL statements on random tables full of odd rows."""

from __future__ import annotations

import tempfile

import pytest

import generated_tables
from cityreport import jobs
from cityreport.plans import expected_sql as sql
from rowcompare import assert_same_rows, duck

QUERIES = [
    (jobs.city_report_history, sql.CITY_REPORT_HISTORY_SQL),
    (jobs.city_report_history_carry_forward, sql.CITY_REPORT_HISTORY_CARRY_FORWARD_SQL),
    (jobs.city_daily_report_unrounded_shares, sql.CITY_DAILY_REPORT_UNROUNDED_SHARES_SQL),
    (jobs.join_left_multiway, sql.JOIN_LEFT_MULTIWAY_SQL),
    (jobs.gateway_flows_daily, sql.GATEWAY_FLOWS_DAILY_SQL),
    (jobs.ride_share, sql.RIDE_SHARE_SQL),
    (jobs.plan_allocation, sql.PLAN_ALLOCATION_SQL),
    (jobs.join_right_composite, sql.JOIN_RIGHT_COMPOSITE_SQL),
    (jobs.unpaid_debt_rides, sql.UNPAID_DEBT_RIDES_SQL),
    (jobs.daily_distinct_riders, sql.DAILY_DISTINCT_RIDERS_SQL),
    (jobs.filter_having, sql.FILTER_HAVING_SQL),
    (jobs.active_fleet_unthresholded, sql.ACTIVE_FLEET_UNTHRESHOLDED_SQL),
    (jobs.cities_with_unknown, sql.CITIES_WITH_UNKNOWN_SQL),
]


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_queries_on_generated_tables(spark, seed):
    folder = tempfile.mkdtemp(prefix="cityreport-generated-")
    generated_tables.write(folder, generated_tables.build(seed))
    con = duck(folder)
    for job, statement in QUERIES:
        assert_same_rows(job(spark, folder), con, statement)
