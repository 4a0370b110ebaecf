"""Runnable jobs: each reads the operational tables from a source and returns a DataFrame.

Every job takes ``(spark, source)`` where ``source`` is a folder of Parquet
extracts, ``catalog:<database>`` or a :class:`~cityreport.sources.tables.JdbcSource`,
plus an optional run time ``as_of`` (UTC; default
:data:`cityreport.config.DEFAULT_AS_OF`). Nothing is collected: the caller
decides whether to write, show or count the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityreport.config import (
    CALENDAR_START,
    UNKNOWN_CITY_ID,
    ReportConfig,
    RunClock,
)
from cityreport.functions.time import run_stamp_text
from cityreport.plans import bikes, demand, restatement, riders, usage
from cityreport.plans import measures as m
from cityreport.plans import report as r
from cityreport.sources import report_store
from cityreport.sources.tables import JdbcSource, Tables, table_row_counts

Source = str | JdbcSource
AsOf = dt.datetime | dt.date | str | None


def _t(spark: SparkSession, source: Source) -> Tables:
    return Tables(spark, source)


# --- the report ------------------------------------------------------------


def city_daily_report(
    spark: SparkSession,
    source: Source,
    as_of: AsOf = None,
    config: ReportConfig = ReportConfig(),
    target: str | None = None,
) -> DataFrame:
    """The run day's report: one row per city plus city 0 'Unknown'.

    With ``target`` the rows are computed once, appended to that report table
    and returned.
    """
    rows = r.city_daily_report(spark, _t(spark, source), RunClock.of(as_of), config)
    if target is not None:
        rows = report_store.computed_once(rows)
        report_store.append_report(rows, target)
    return rows


def city_daily_report_carry_forward(
    spark: SparkSession, source: Source, as_of: AsOf = None, target: str | None = None
) -> DataFrame:
    """The run day's report with running totals carried over idle days."""
    return city_daily_report(spark, source, as_of, ReportConfig(cumulative="carry_forward"), target)


def city_daily_report_fresh_gps(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """The run day's report counting only bikes with a GPS fix under 15 minutes old."""
    return city_daily_report(spark, source, as_of, ReportConfig(gps_rule="fresh"))


def city_daily_report_unrounded_shares(
    spark: SparkSession, source: Source, as_of: AsOf = None
) -> DataFrame:
    """The run day's report splitting company-wide takings by exact ride shares."""
    return city_daily_report(spark, source, as_of, ReportConfig(share_scale=None))


def city_report_history(
    spark: SparkSession,
    source: Source,
    as_of: AsOf = None,
    config: ReportConfig = ReportConfig(),
    target: str | None = None,
) -> DataFrame:
    """The report for every day from the calendar start to the run day.

    With ``target`` the rows are computed once, written to that report table in
    place of the sets it has for those days, and returned.
    """
    rows = r.city_report_history(spark, _t(spark, source), RunClock.of(as_of), config)
    if target is not None:
        rows = report_store.computed_once(rows)
        report_store.replace_day(rows, target)
    return rows


def city_report_history_carry_forward(
    spark: SparkSession, source: Source, as_of: AsOf = None, target: str | None = None
) -> DataFrame:
    """The backfilled report with running totals carried over idle days."""
    return city_report_history(spark, source, as_of, ReportConfig(cumulative="carry_forward"), target)


def city_report_history_dated_bikes(
    spark: SparkSession, source: Source, as_of: AsOf = None, target: str | None = None
) -> DataFrame:
    """The backfilled report with each day's own fleet and ride cities, from the nightly copies of the bikes."""
    return city_report_history(spark, source, as_of, ReportConfig(dated_bikes=True), target)


def report_restatement(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Stored report rows that late facts have since made wrong, with the change in each daily figure."""
    return restatement.restated(_t(spark, source).city_reports, city_report_history_dated_bikes(spark, source, as_of))


def report_table_repair(spark: SparkSession, source: Source, target: str, as_of: AsOf = None) -> DataFrame:
    """Bring a report table in line with today's facts and return every (day, city_id) that changed.

    Missing rows are added, wrong ones replaced and repeats dropped. Only days with a change are
    written, one after another, so a stopped run leaves whole days and the next run does the rest.
    """
    fresh = city_report_history_dated_bikes(spark, source, as_of)
    found = report_store.computed_once(restatement.repaired(report_store.read_report(spark, target), fresh))
    changed = found.where("change is not null").select("row.day", "row.city_id", "change", "stored_rows")
    days = changed.select("day").distinct()
    report_store.replace_day(found.select("row.*").join(days, "day", "left_semi"), target)
    return changed


def sink_append(
    spark: SparkSession, source: Source, as_of: AsOf = None, target: str | None = None
) -> DataFrame:
    """Append the run day's report to a report table and return the table's content.

    Without ``target`` a new table is made in the session's shared scratch
    folder (``spark.checkpoint.dir``).
    """
    target = target or report_store.new_table_path(spark, "report")
    rows = r.city_daily_report(spark, _t(spark, source), RunClock.of(as_of), ReportConfig())
    report_store.append_report(rows, target)
    return report_store.read_report(spark, target)


def city_daily_report_replace_day(
    spark: SparkSession, source: Source, target: str, as_of: AsOf = None
) -> DataFrame:
    """Replace the run day's rows in a report table and return the table's content."""
    clock = RunClock.of(as_of)
    rows = r.city_daily_report(spark, _t(spark, source), clock, ReportConfig())
    report_store.replace_day(rows, target)
    return report_store.read_report(spark, target)


def city_report_catch_up(
    spark: SparkSession,
    source: Source,
    target: str,
    as_of: AsOf = None,
    config: ReportConfig = ReportConfig(),
) -> DataFrame:
    """Append every missing day after the table's latest day up to the run day.

    Returns the rows appended by this run.
    """
    return report_store.catch_up(spark, _t(spark, source), target, RunClock.of(as_of), config)


# --- grid figures ------------------------------------------------------------


def join_left_multiway(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """All report series aligned on the city-day grid, before zero-filling."""
    return r.aligned_series(spark, _t(spark, source), RunClock.of(as_of), ReportConfig())


def revenue_daily(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Daily revenue figures per city on the full grid."""
    return r.grid_figures(spark, _t(spark, source), RunClock.of(as_of), list(r.revenue_daily_columns().values()))


def revenue_cumulative(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Cumulative revenue per city on the full grid."""
    return r.grid_figures(spark, _t(spark, source), RunClock.of(as_of), list(r.revenue_cumulative_columns().values()))


def gateway_net(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """PayTabs and Stripe takings net of refunds on the full grid."""
    return r.grid_figures(spark, _t(spark, source), RunClock.of(as_of), list(r.gateway_net_columns().values()))


def unit_economics(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Per-ride and per-bike figures on the full grid."""
    cols = r.unit_economics_columns()
    order = ["rides", "rides_per_bike", "revenue_per_bike", "avg_ride_price", "active_bikes",
             "ride_minutes", "avg_ride_minutes"]
    return r.grid_figures(spark, _t(spark, source), RunClock.of(as_of), [cols[c] for c in order])


def activation_funnel(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Sign-ups and first-day use per city on the full grid."""
    cols = r.activation_funnel_columns()
    return r.grid_figures(spark, _t(spark, source), RunClock.of(as_of), list(cols.values()))


def city_day_grid(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Every calendar day from the calendar start to the run day, for every report city."""
    clock = RunClock.of(as_of)
    return m.city_day_grid(spark, _t(spark, source).cities, CALENDAR_START, clock.day)


def cities_with_unknown(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Stored cities plus the sentinel city 0 'Unknown'."""
    return m.cities_with_unknown(spark, _t(spark, source).cities)


def run_stamp_as_written(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """The run stamp text as the historical report column holds it, per report city."""
    clock = RunClock.of(as_of)
    ids = _t(spark, source).cities.select("city_id")
    sentinel = spark.range(1).select(F.lit(UNKNOWN_CITY_ID).cast("bigint").alias("city_id"))
    return ids.unionByName(sentinel).distinct().select(
        "city_id", F.lit(run_stamp_text(clock)).alias("stamp")
    )


def report_table_audit(
    spark: SparkSession, source: str, as_of: AsOf = None, report: str | None = None
) -> DataFrame:
    """Days in a report table with a missing, partial or repeated set of city rows.

    ``report`` is the table's folder; by default the source's own ``city_reports.parquet``.
    """
    stored = spark.read.parquet(report or f"{source}/city_reports.parquet").select("day", "city_id")
    return m.report_table_audit(spark, stored, _t(spark, source).cities, CALENDAR_START, RunClock.of(as_of).day)


def report_reconciliation(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Company-wide daily figures beside what the city report shows of them."""
    return r.report_reconciliation(spark, _t(spark, source), RunClock.of(as_of))


def date_spine(
    spark: SparkSession,
    source: Source,
    as_of: AsOf = None,
    start: dt.date = CALENDAR_START,
    end: dt.date | None = None,
) -> DataFrame:
    """Each day of [start, end] with its ride count, zero on idle days."""
    end = RunClock.of(as_of).day if end is None else end
    return m.rides_per_day(spark, _t(spark, source).rides, start, end)


# --- ride series -------------------------------------------------------------


def ride_daily(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Valid rides per (start day, bike city) with running totals."""
    t = _t(spark, source)
    return m.ride_daily(t.rides, t.bikes)


def sort_desc(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """ride_daily, newest day first and cities in descending id; NULLs last."""
    return ride_daily(spark, source).orderBy(F.desc_nulls_last("day"), F.desc_nulls_last("city_id"))


def ride_share(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Each city's share of the day's counted rides, rounded to four decimals."""
    t = _t(spark, source)
    return m.ride_share(t.rides, t.bikes, 4)


def ride_share_unrounded(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Each city's exact share of the day's counted rides, as a double."""
    t = _t(spark, source)
    return m.ride_share(t.rides, t.bikes, None)


def subscription_day_totals(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Company-wide successful subscription sales per trade date."""
    return m.subscription_day_totals(_t(spark, source).trades)


def plan_day_totals(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Company-wide list value of plans started per day."""
    t = _t(spark, source)
    return m.plan_day_totals(t.plan_purchases, t.plans)


def join_left_day_total(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Ride shares with the day's company-wide subscription sales attached."""
    t = _t(spark, source)
    shares = m.ride_share(t.rides, t.bikes, 4)
    return m.shares_with_day_total(shares, m.subscription_day_totals(t.trades)).select(
        "day", "city_id", "share", "day_total"
    )


def subscription_allocation(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Daily subscription sales split across cities by ride share, with running totals."""
    t = _t(spark, source)
    return m.allocated_series(t.rides, t.bikes, m.subscription_day_totals(t.trades), "subscriptions")


def plan_allocation(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Daily plan list value split across cities by ride share, with running totals."""
    t = _t(spark, source)
    totals = m.plan_day_totals(t.plan_purchases, t.plans)
    return m.allocated_series(t.rides, t.bikes, totals, "plan_value")


def daily_distinct_riders(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Distinct riders and valid rides per (start day, bike city)."""
    t = _t(spark, source)
    return m.daily_distinct_riders(t.rides, t.bikes)


def daily_distinct_riders_approx(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Estimated distinct riders and exact valid rides per (start day, bike city)."""
    t = _t(spark, source)
    return m.daily_distinct_riders_approx(t.rides, t.bikes)


def rider_retention(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Share of each sign-up month's riders, per home city, who ride in each later week."""
    t = _t(spark, source)
    return riders.rider_retention(t.riders, t.rides, RunClock.of(as_of))


def riders_by_period(spark: SparkSession, source: Source, summaries: str | None = None) -> DataFrame:
    """Distinct riders per week, month and year, for each city and the whole company.

    Daily summaries of the riders are stored in the folder ``summaries`` (by default a new
    table in the shared scratch folder), and all periods are answered from there. To answer again
    later, call :func:`cityreport.plans.riders.riders_by_period` on the stored table.
    """
    t = _t(spark, source)
    summaries = summaries or report_store.new_table_path(spark, "rider-summaries")
    riders.rider_summaries(t.rides, t.bikes).write.parquet(summaries)
    return riders.riders_by_period(spark.read.parquet(summaries))


# --- fleet -------------------------------------------------------------------


def bike_overlapping_rides(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Rides that start while an earlier ride of the same bike still runs."""
    return bikes.overlapping_rides(_t(spark, source).rides)


def bike_outages(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Every spell in which a bike couldn't be rented, with its length and whether it still lasts."""
    t = _t(spark, source)
    return bikes.outages(t.bikes, t.bike_days, RunClock.of(as_of))


def plan_usage(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Per month of purchase and plan: the rides taken while it ran and their price, beside the list price."""
    t = _t(spark, source)
    return usage.plan_usage(t.plan_purchases, t.plans, t.rides)


def city_ride_forecast(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Expected rides per city for each of the 14 days after the run day."""
    t = _t(spark, source)
    return demand.city_ride_forecast(spark, t.rides, t.bikes, t.cities, RunClock.of(as_of))


def active_fleet(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Run-day fleet per city under the as-written GPS test, cities above 10 bikes."""
    return m.active_fleet(_t(spark, source).bikes, RunClock.of(as_of), "as_written")


def active_fleet_fresh_gps(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Run-day fleet per city with GPS fixes under 15 minutes old, cities above 10 bikes."""
    return m.active_fleet(_t(spark, source).bikes, RunClock.of(as_of), "fresh")


def active_fleet_unthresholded(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Run-day fleet per city under the as-written GPS test, before the size cut."""
    return m.active_fleet(_t(spark, source).bikes, RunClock.of(as_of), "as_written", min_fleet=None)


def bike_signal_times(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Each bike's last heartbeat and GPS fix with their ages at the run time."""
    return m.bike_signal_times(_t(spark, source).bikes, RunClock.of(as_of))


def filter_in_list(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Rentable bikes (error status 0 or 7)."""
    return m.rentable_bikes(_t(spark, source).bikes)


def filter_as_of_day(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Bikes whose last heartbeat fell on the run day."""
    return m.bikes_reporting_on_run_day(_t(spark, source).bikes, RunClock.of(as_of))


def filter_time_threshold(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Bikes passing the as-written GPS test, with the fix text it compares."""
    return m.bikes_passing_gps_as_written(_t(spark, source).bikes, RunClock.of(as_of))


def filter_having(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """(heartbeat day, city) groups with more than 10 rentable bikes passing the GPS test."""
    return m.fleet_by_heartbeat_day(_t(spark, source).bikes, RunClock.of(as_of))


# --- gateways ----------------------------------------------------------------


def paytabs_sales(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """PayTabs takings per trade day and city, with running totals."""
    return m.gateway_flow(_t(spark, source).trades, "paytabs_sales")


def paytabs_refunds(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """PayTabs refunds per trade day and city, with running totals."""
    return m.gateway_flow(_t(spark, source).trades, "paytabs_refunds")


def stripe_sales(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Stripe takings per trade day and city, with running totals."""
    return m.gateway_flow(_t(spark, source).trades, "stripe_sales")


def stripe_refunds(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Stripe refunds per trade day and city, with running totals."""
    return m.gateway_flow(_t(spark, source).trades, "stripe_refunds")


def gateway_flows_daily(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """All four gateway flows per trade day and city, from one pass over trades."""
    return m.gateway_flows_daily(_t(spark, source).trades)


def gateway_refund_rate(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Refunds over sales per city and month for PayTabs and Stripe."""
    return m.gateway_refund_rate(_t(spark, source).trades)


def filter_equal_and(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Successful subscription sales (trade type 6, status 1)."""
    return m.subscription_sales(_t(spark, source).trades)


# --- riders, activation and debt ----------------------------------------------


def registrations(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """New riders per sign-up day and home city, with running totals."""
    return m.registrations(_t(spark, source).riders)


def same_day_activation(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Riders who rode on their sign-up day, per day and home city."""
    t = _t(spark, source)
    return m.same_day_activation(t.rides, t.riders)


def join_same_day(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Valid rides taken on the rider's sign-up day, with the rider's home city."""
    t = _t(spark, source)
    return m.first_day_rides(t.rides, t.riders)


def ride_debt(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Debt collected on unpaid rides per payment day and bike city."""
    t = _t(spark, source)
    return m.ride_debt(t.rides, t.ride_payments, t.bikes)


def join_right_composite(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Unpaid rides with every payment matching both ride and user."""
    t = _t(spark, source)
    return m.debt_pairs(t.rides, t.ride_payments, t.bikes)


def unpaid_debt_rides(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Unpaid rides no payment matches, per bike city."""
    t = _t(spark, source)
    return m.unpaid_debt_rides(t.rides, t.ride_payments, t.bikes)


# --- plain ride operators --------------------------------------------------------


def project_alias(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Rides with decoded start time, day and minutes."""
    return m.decoded_rides(_t(spark, source).rides)


def filter_not_equal(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Valid rides: status neither 5 nor NULL."""
    return m.valid_rides(_t(spark, source).rides)


def filter_date_between(
    spark: SparkSession,
    source: Source,
    as_of: AsOf = None,
    lo: dt.date = CALENDAR_START,
    hi: dt.date | None = None,
) -> DataFrame:
    """Rides whose UTC start date lies in [lo, hi] (default: calendar start to run day)."""
    hi = RunClock.of(as_of).day if hi is None else hi
    return m.rides_in_days(_t(spark, source).rides, lo, hi)


def join_left_lookup(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Each ride with its bike's current city."""
    t = _t(spark, source)
    return m.rides_with_bike_city(t.rides.select("ride_id", "bike_id"), t.bikes, "ride_id").select(
        "ride_id", "bike_id", "city_id"
    )


# --- sources -------------------------------------------------------------------


def scan_tables(spark: SparkSession, source: Source, as_of: AsOf = None) -> DataFrame:
    """Row count of each of the eight tables, loaded with declared names and types."""
    return table_row_counts(_t(spark, source))


# --- streams -------------------------------------------------------------------


def _run_stream(spark: SparkSession, updates: DataFrame, name: str, target: str | None) -> DataFrame:
    from cityreport.streaming.daily_totals import read_maintained, start_maintaining

    target = target or report_store.new_table_path(spark, name)
    query = start_maintaining(updates, target)
    query.awaitTermination()
    return read_maintained(spark, target, updates.schema)


def ride_daily_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily ride totals per bike city maintained from rides read as a stream.

    Processes every file available now, after those an earlier run on the same
    ``target`` has read, then returns the maintained table.
    """
    from cityreport.streaming.daily_totals import read_table_stream, ride_daily_updates

    rides = read_table_stream(spark, source, "rides", max_files_per_trigger)
    updates = ride_daily_updates(rides, _t(spark, source).bikes)
    return _run_stream(spark, updates, "ride-daily-stream", target)


def gateway_flows_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily PayTabs and Stripe sales and refunds per trade city, from trades read as a stream."""
    from cityreport.streaming.daily_totals import gateway_flow_updates, read_table_stream

    trades = read_table_stream(spark, source, "trades", max_files_per_trigger)
    return _run_stream(spark, gateway_flow_updates(trades), "gateway-flows-stream", target)


def registrations_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New riders per sign-up day and home city, from riders read as a stream."""
    from cityreport.streaming.daily_totals import read_table_stream, registration_updates

    sign_ups = read_table_stream(spark, source, "riders", max_files_per_trigger)
    return _run_stream(spark, registration_updates(sign_ups), "registrations-stream", target)


def city_report_live(
    spark: SparkSession,
    source: str,
    as_of: AsOf = None,
    store: str | None = None,
    config: ReportConfig = ReportConfig(),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The run day's report from all facts so far, of which only those that arrived since the last call are read.

    ``store`` keeps what earlier calls have read; without it a new one is begun.
    """
    from cityreport.streaming.live_report import live_report, take_in

    store = store or report_store.new_table_path(spark, "live-report")
    take_in(spark, source, store, max_files_per_trigger)
    return live_report(spark, _t(spark, source), store, RunClock.of(as_of), config)
