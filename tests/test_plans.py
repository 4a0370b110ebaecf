"""Shape of the physical plans: JVM-only operators, pushed-down filters, no global work."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from cityreport import jobs


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    """Print pushed filters and read schemas in full rather than cut at 100 characters."""
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    yield
    spark.conf.set(key, before)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_daily_report_runs_without_python_or_global_operators(spark, sf001):
    plan = _plan(jobs.city_daily_report(spark, sf001))
    for python_operator in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_operator not in plan
    # Every window is partitioned (by day or by city).
    for window in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert window.strip(), "unpartitioned window"
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # No global sort: sorts only feed windows and sort-merge joins.
    assert not re.search(r"Sort \[[^\]]*\], true", plan)


def test_filters_and_columns_reach_the_ride_scan(spark, sf001):
    plan = _plan(jobs.ride_daily(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "rides" in line)
    assert "PushedFilters: [IsNotNull(status), Not(EqualTo(status,5))]" in scan
    assert "ReadSchema: struct<bike_id:bigint,start_epoch:bigint,status:int,amount:decimal(18,2)," in scan
    assert "ride_id" not in scan.split("ReadSchema")[1]


def test_run_day_fleet_filter_is_an_epoch_range_at_the_scan(spark, sf001):
    plan = _plan(jobs.active_fleet(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "bikes" in line)
    assert "GreaterThanOrEqual(heartbeat_epoch,1719705600)" in scan
    assert "LessThan(heartbeat_epoch,1719792000)" in scan
    assert "In(error_status, [0,7])" in scan


def test_gateway_flows_read_trades_once(spark, sf001):
    plan = _plan(jobs.gateway_flows_daily(spark, sf001))
    assert sum("FileScan parquet" in line and "trades" in line for line in plan.splitlines()) == 1


def test_rides_without_a_bike_are_spread_in_the_bike_join(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.ride_daily(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"SortMergeJoin \[bike_id#\d+L, null_bike_spread#\d+L\]", plan)


def test_activation_scan_is_cut_to_the_report_days(spark, sf0001):
    plan = _plan(jobs.city_daily_report(spark, sf0001))
    assert "GreaterThanOrEqual(start_epoch," in plan
    assert "GreaterThanOrEqual(registered_at," in plan


def test_ride_share_reads_no_spare_columns(spark, sf0001):
    plan = _plan(jobs.ride_share(spark, sf0001))
    assert "discount" not in plan and "duration_s" not in plan
