"""Each job equals an independent SQL statement of its definition, on the test data."""

from __future__ import annotations

import os

import pytest

from cityreport import jobs
from cityreport.plans import expected_sql as sql
from rowcompare import assert_same_rows, duck

CASES = {
    "ride_daily": (jobs.ride_daily, sql.RIDE_DAILY_SQL),
    "ride_share": (jobs.ride_share, sql.RIDE_SHARE_SQL),
    "ride_share_unrounded": (jobs.ride_share_unrounded, sql.RIDE_SHARE_UNROUNDED_SQL),
    "subscription_day_totals": (jobs.subscription_day_totals, sql.SUBSCRIPTION_DAY_TOTALS_SQL),
    "plan_day_totals": (jobs.plan_day_totals, sql.PLAN_DAY_TOTALS_SQL),
    "join_left_day_total": (jobs.join_left_day_total, sql.JOIN_LEFT_DAY_TOTAL_SQL),
    "subscription_allocation": (jobs.subscription_allocation, sql.SUBSCRIPTION_ALLOCATION_SQL),
    "plan_allocation": (jobs.plan_allocation, sql.PLAN_ALLOCATION_SQL),
    "active_fleet": (jobs.active_fleet, sql.ACTIVE_FLEET_SQL),
    "active_fleet_unthresholded": (jobs.active_fleet_unthresholded, sql.ACTIVE_FLEET_UNTHRESHOLDED_SQL),
    "active_fleet_fresh_gps": (jobs.active_fleet_fresh_gps, sql.ACTIVE_FLEET_FRESH_GPS_SQL),
    "paytabs_sales": (jobs.paytabs_sales, sql.PAYTABS_SALES_SQL),
    "paytabs_refunds": (jobs.paytabs_refunds, sql.PAYTABS_REFUNDS_SQL),
    "stripe_sales": (jobs.stripe_sales, sql.STRIPE_SALES_SQL),
    "stripe_refunds": (jobs.stripe_refunds, sql.STRIPE_REFUNDS_SQL),
    "gateway_flows_daily": (jobs.gateway_flows_daily, sql.GATEWAY_FLOWS_DAILY_SQL),
    "registrations": (jobs.registrations, sql.REGISTRATIONS_SQL),
    "same_day_activation": (jobs.same_day_activation, sql.SAME_DAY_ACTIVATION_SQL),
    "ride_debt": (jobs.ride_debt, sql.RIDE_DEBT_SQL),
    "unpaid_debt_rides": (jobs.unpaid_debt_rides, sql.UNPAID_DEBT_RIDES_SQL),
    "join_right_composite": (jobs.join_right_composite, sql.JOIN_RIGHT_COMPOSITE_SQL),
    "daily_distinct_riders": (jobs.daily_distinct_riders, sql.DAILY_DISTINCT_RIDERS_SQL),
    "city_day_grid": (jobs.city_day_grid, sql.CITY_DAY_GRID_SQL),
    "cities_with_unknown": (jobs.cities_with_unknown, sql.CITIES_WITH_UNKNOWN_SQL),
    "run_stamp_as_written": (jobs.run_stamp_as_written, sql.RUN_STAMP_AS_WRITTEN_SQL),
    "date_spine": (jobs.date_spine, sql.DATE_SPINE_SQL),
    "bike_signal_times": (jobs.bike_signal_times, sql.BIKE_SIGNAL_TIMES_SQL),
    "project_alias": (jobs.project_alias, sql.PROJECT_ALIAS_SQL),
    "filter_not_equal": (jobs.filter_not_equal, sql.FILTER_NOT_EQUAL_SQL),
    "filter_equal_and": (jobs.filter_equal_and, sql.FILTER_EQUAL_AND_SQL),
    "filter_in_list": (jobs.filter_in_list, sql.FILTER_IN_LIST_SQL),
    "filter_date_between": (jobs.filter_date_between, sql.FILTER_DATE_BETWEEN_SQL),
    "filter_as_of_day": (jobs.filter_as_of_day, sql.FILTER_AS_OF_DAY_SQL),
    "filter_time_threshold": (jobs.filter_time_threshold, sql.FILTER_TIME_THRESHOLD_SQL),
    "filter_having": (jobs.filter_having, sql.FILTER_HAVING_SQL),
    "join_left_lookup": (jobs.join_left_lookup, sql.JOIN_LEFT_LOOKUP_SQL),
    "join_same_day": (jobs.join_same_day, sql.JOIN_SAME_DAY_SQL),
    "scan_tables": (jobs.scan_tables, sql.SCAN_TABLES_SQL),
    "join_left_multiway": (jobs.join_left_multiway, sql.JOIN_LEFT_MULTIWAY_SQL),
    "revenue_daily": (jobs.revenue_daily, sql.REVENUE_DAILY_SQL),
    "revenue_cumulative": (jobs.revenue_cumulative, sql.REVENUE_CUMULATIVE_SQL),
    "gateway_net": (jobs.gateway_net, sql.GATEWAY_NET_SQL),
    "unit_economics": (jobs.unit_economics, sql.UNIT_ECONOMICS_SQL),
    "activation_funnel": (jobs.activation_funnel, sql.ACTIVATION_FUNNEL_SQL),
    "report_reconciliation": (jobs.report_reconciliation, sql.REPORT_RECONCILIATION_SQL),
    "city_daily_report": (jobs.city_daily_report, sql.CITY_DAILY_REPORT_SQL),
    "city_report_history": (jobs.city_report_history, sql.CITY_REPORT_HISTORY_SQL),
    "city_report_history_dated_bikes": (
        jobs.city_report_history_dated_bikes,
        sql.CITY_REPORT_HISTORY_DATED_BIKES_SQL,
    ),
    "rider_retention": (jobs.rider_retention, sql.RIDER_RETENTION_SQL),
    "bike_overlapping_rides": (jobs.bike_overlapping_rides, sql.BIKE_OVERLAPPING_RIDES_SQL),
    "bike_outages": (jobs.bike_outages, sql.BIKE_OUTAGES_SQL),
    "plan_usage": (jobs.plan_usage, sql.PLAN_USAGE_SQL),
    "report_restatement": (jobs.report_restatement, sql.REPORT_RESTATEMENT_SQL),
    "city_daily_report_fresh_gps": (jobs.city_daily_report_fresh_gps, sql.CITY_DAILY_REPORT_FRESH_GPS_SQL),
    "city_daily_report_unrounded_shares": (
        jobs.city_daily_report_unrounded_shares,
        sql.CITY_DAILY_REPORT_UNROUNDED_SHARES_SQL,
    ),
    "city_daily_report_carry_forward": (
        jobs.city_daily_report_carry_forward,
        sql.CITY_DAILY_REPORT_CARRY_FORWARD_SQL,
    ),
    "city_report_history_carry_forward": (
        jobs.city_report_history_carry_forward,
        sql.CITY_REPORT_HISTORY_CARRY_FORWARD_SQL,
    ),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, statement = CASES[name]
    assert_same_rows(job(spark, path), duck(path), statement)


def test_sort_desc_order(spark, sf001):
    assert_same_rows(jobs.sort_desc(spark, sf001), duck(sf001), sql.SORT_DESC_SQL, ordered=True)
