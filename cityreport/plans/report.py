"""Assembly of the city report: series aligned on the city-day grid, then formulas.

The report's inputs are eight small (day, city) series. They are built from
the large tables once, joined onto the grid by exact (day, city_id), and
zero-filled after the join. The formulas reproduce the historical report,
including its differing signs (the revenue columns subtract subscription
allocations where the per-bike figures add them) and its running totals
that show 0 on a day the city has no row in a series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.window import WindowSpec
from pyspark.sql import functions as F

from cityreport.config import ReportConfig, RunClock
from cityreport.functions.numeric import figure, ratio, rounded_ratio, zero_if_null
from cityreport.functions.time import epoch_day, run_timestamp
from cityreport.operators.series import calendar_days, running_window
from cityreport.plans import measures as m
from cityreport.sources.schemas import FIGURE, REPORT_COLUMNS
from cityreport.sources.tables import Tables

# Columns of the aligned, not yet zero-filled, series.
ALIGNED_COLUMNS = [
    "day",
    "city_id",
    "city_name",
    "rides",
    "gross",
    "gross_cum",
    "bonus",
    "bonus_cum",
    "minutes",
    "subscriptions",
    "subscriptions_cum",
    "plan_value",
    "plan_value_cum",
    "active_bikes",
    "paytabs_sales",
    "paytabs_sales_cum",
    "paytabs_refunds",
    "paytabs_refunds_cum",
    "stripe_sales",
    "stripe_sales_cum",
    "stripe_refunds",
    "stripe_refunds_cum",
    "new_users",
    "users_cum",
    "activated_users",
    "activated_rides",
    "debt",
    "debt_cum",
]

# The stacked daily values and their types. Each series fills its own
# columns and leaves the others NULL.
VALUE_TYPES = {
    "rides": "bigint",
    "gross": "decimal(38,2)",
    "bonus": "decimal(38,2)",
    "minutes": "double",
    "subscriptions": "decimal(38,6)",
    "plan_value": "decimal(38,6)",
    "active_bikes": "bigint",
    "paytabs_sales": "decimal(38,2)",
    "paytabs_refunds": "decimal(38,2)",
    "stripe_sales": "decimal(38,2)",
    "stripe_refunds": "decimal(38,2)",
    "new_users": "bigint",
    "activated_users": "bigint",
    "activated_rides": "bigint",
    "debt": "decimal(38,2)",
}

# Presence markers (a positive row count where the series has a row): a series
# can have a row whose values are all NULL, and a running total shows only
# where its series has a row.
PRESENCE = ["ride_row", "debt_row", "registration_row"] + [f"{f}_rows" for f in m.GATEWAY_FLOWS]

# Each running total: the daily value it accumulates, the marker of its
# series, and whether a NULL day counts as 0 in it (the Stripe flows).
CUMULATIVES = {
    "gross_cum": ("gross", "ride_row", False),
    "bonus_cum": ("bonus", "ride_row", False),
    "subscriptions_cum": ("subscriptions", "ride_row", False),
    "plan_value_cum": ("plan_value", "ride_row", False),
    "paytabs_sales_cum": ("paytabs_sales", "paytabs_sales_rows", False),
    "paytabs_refunds_cum": ("paytabs_refunds", "paytabs_refunds_rows", False),
    "stripe_sales_cum": ("stripe_sales", "stripe_sales_rows", True),
    "stripe_refunds_cum": ("stripe_refunds", "stripe_refunds_rows", True),
    "users_cum": ("new_users", "registration_row", False),
    "debt_cum": ("debt", "debt_row", False),
}


def ride_allocations(
    daily: DataFrame, subscription_totals: DataFrame, plan_totals: DataFrame, share_scale: int | None
) -> DataFrame:
    """The daily ride values with the subscription and plan allocations.

    Both allocations have one row per ride-share row, which is one row per
    ride_daily row, so the three share their keys.
    """
    shares = m.with_ride_share(daily, share_scale)
    with_totals = shares.join(
        subscription_totals.select("day", F.col("day_total").alias("subscription_total")), "day", "left"
    ).join(plan_totals.select("day", F.col("day_total").alias("plan_total")), "day", "left")
    return with_totals.select(
        "day",
        "city_id",
        "rides",
        "gross",
        "bonus",
        "minutes",
        m.allocation(F.col("subscription_total"), share_scale).alias("subscriptions"),
        m.allocation(F.col("plan_total"), share_scale).alias("plan_value"),
        F.lit(1).alias("ride_row"),
    )


def gateway_series(sums: DataFrame) -> DataFrame:
    """The four gateway flows' daily values, from each flow's sum and row count."""
    values = []
    for name, (_, mode) in m.GATEWAY_FLOWS.items():
        raw = F.col(f"{name}_sum")
        value = F.coalesce(raw, F.lit(0)) if mode == "zero_day" else raw
        values.append(F.when(F.col(f"{name}_rows") > F.lit(0), value).alias(name))
    return sums.select("day", "city_id", *values, *[f"{name}_rows" for name in m.GATEWAY_FLOWS])


def daily_series(
    tables: Tables, clock: RunClock, config: ReportConfig, start: dt.date, end: dt.date
) -> list[DataFrame]:
    """Every series of the report as daily values per (day, city_id), no running totals.

    The four gateway flows come from one conditional aggregate over trades;
    subscription sales have their own scan, whose filter (type 6, status 1)
    and three columns reach the Parquet reader. Activation has no running
    total, so only the days from start to end are computed for it.
    """
    bike_days = tables.bike_days if config.dated_bikes else None
    if bike_days is None:
        fleet = m.active_fleet(tables.bikes, clock, config.gps_rule)
    else:
        fleet = m.dated_fleet(tables.bikes, bike_days, clock, config.gps_rule, start, end)
    return [
        ride_allocations(
            m.ride_daily_base(tables.rides, tables.bikes, bike_days),
            m.subscription_day_totals(tables.trades),
            m.plan_day_totals(tables.plan_purchases, tables.plans),
            config.share_scale,
        ),
        fleet,
        gateway_series(m.trade_flow_sums(tables.trades, list(m.GATEWAY_FLOWS))),
        m.registrations_daily(tables.riders).withColumn("registration_row", F.lit(1)),
        m.same_day_activation(tables.rides, tables.riders, (start, end)),
        m.ride_debt_daily(tables.rides, tables.ride_payments, tables.bikes, bike_days).withColumn("debt_row", F.lit(1)),
    ]


def _running_total(cum: str, window: WindowSpec, carry: bool = False) -> Column:
    """One running total of CUMULATIVES over the per-city window.

    Without ``carry`` it shows only on rows where its series has a row; with
    it the total is carried to every row, 0 before the series' first value.
    """
    value, marker, null_as_zero = CUMULATIVES[cum]
    present = F.col(marker) > F.lit(0)
    contribution = F.coalesce(F.col(value), F.lit(0)) if null_as_zero else F.col(value)
    running = F.sum(F.when(present, contribution)).over(window)
    if carry:
        return F.coalesce(running, F.lit(0)).cast(VALUE_TYPES[value]).alias(cum)
    return F.when(present, running).alias(cum)


def _aligned_on_active_days(grid: DataFrame, series: list[DataFrame]) -> DataFrame:
    """Each series' running totals over its own rows, joined to the grid by exact key.

    Every series is at most one row per (day, city_id), so the grid keeps its
    row count; Spark broadcasts each series from its measured size.
    """
    out = grid
    window = running_window()
    for s in series:
        values = [c for c in VALUE_TYPES if c in s.columns]
        totals = [
            _running_total(cum, window) for cum, (value, _, _) in CUMULATIVES.items() if value in s.columns
        ]
        out = out.join(s.select("day", "city_id", *values, *totals), ["day", "city_id"], "left")
    return out.select(*ALIGNED_COLUMNS)


def _aligned_carried(grid: DataFrame, series: list[DataFrame]) -> DataFrame:
    """All series and one probe row per grid cell stacked, merged per (city, day),
    with every running total carried over days without a row, in one window pass.

    Stacking lets one pass over the series serve both the daily values and
    the carried totals, so no series is computed twice.
    """
    # Union by name: each part brings its own columns and the others are NULL.
    # Grid rows carry the city name; a grid cell has one name, or two for a
    # stored city 0 not named like the sentinel.
    stack = grid.select("day", "city_id", "city_name")
    for s in series:
        stack = stack.unionByName(s, allowMissingColumns=True)
    merged = (
        stack.repartition("city_id")
        .groupBy("city_id", "day")
        .agg(
            F.collect_set("city_name").alias("city_names"),
            *[F.max(c).alias(c) for c in list(VALUE_TYPES) + PRESENCE],
        )
    )
    # Cells off the grid (days before it, NULL days, unknown cities) have no
    # name: they feed the running totals and are then dropped by the explode.
    window = running_window()
    totals = [_running_total(c, window, carry=True) for c in CUMULATIVES]
    values = merged.select("day", "city_id", "city_names", *VALUE_TYPES, *totals)
    return values.select(
        F.explode("city_names").alias("city_name"), *[c for c in ALIGNED_COLUMNS if c != "city_name"]
    ).select(*ALIGNED_COLUMNS)


def aligned_series(
    spark: SparkSession,
    tables: Tables,
    clock: RunClock,
    config: ReportConfig,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """All series at each grid row's exact (day, city_id), NULL where absent.

    The grid runs from ``start`` (default: the calendar start) to ``end``
    (default: the run day). With ``cumulative="active_days"`` a running total
    shows only where its series has a row that day; with ``"carry_forward"``
    it is carried to every grid day, 0 before the series' first row. Rows
    dated before the grid, or NULL-dated, count in every later total.
    """
    start = config.calendar_start if start is None else start
    end = clock.day if end is None else end
    grid = m.city_day_grid(spark, tables.cities, start, end)
    return aligned(grid, daily_series(tables, clock, config, start, end), config)


def aligned(grid: DataFrame, series: list[DataFrame], config: ReportConfig) -> DataFrame:
    """The series at each grid row's (day, city_id), with running totals as the options ask."""
    if config.cumulative == "carry_forward":
        return _aligned_carried(grid, series)
    return _aligned_on_active_days(grid, series)


# --- formulas ----------------------------------------------------------------


class _Figures:
    """Zero-filled decimal(38,6) views of the aligned money columns, built once each."""

    def __init__(self) -> None:
        self._cols: dict[str, Column] = {}

    def __call__(self, name: str) -> Column:
        if name not in self._cols:
            self._cols[name] = figure(name)
        return self._cols[name]


def _named(columns: dict[str, Column]) -> dict[str, Column]:
    return {name: c.alias(name) for name, c in columns.items()}


def revenue_daily_columns(f: _Figures | None = None) -> dict[str, Column]:
    f = f or _Figures()
    g, b, s, mv, d = f("gross"), f("bonus"), f("subscriptions"), f("plan_value"), f("debt")
    return _named(
        {
            "bonus_paid": b,
            "revenue": g - d - (s - mv),
            "revenue_ex_bonus": g - d - (s - mv) - b,
            "subscription_revenue": s,
            "revenue_ex_bonus_with_subs": g - mv - d - b + s,
        }
    )


def revenue_cumulative_columns(f: _Figures | None = None) -> dict[str, Column]:
    f = f or _Figures()
    gc, bc, sc, mc, dc = (
        f("gross_cum"),
        f("bonus_cum"),
        f("subscriptions_cum"),
        f("plan_value_cum"),
        f("debt_cum"),
    )
    return _named(
        {
            "revenue_cum": gc - dc - (sc - mc),
            "revenue_ex_bonus_cum": gc - dc - (sc - mc) - bc + sc,
        }
    )


def gateway_net_columns(f: _Figures | None = None) -> dict[str, Column]:
    f = f or _Figures()
    p, pr, x, xr = f("paytabs_sales"), f("paytabs_refunds"), f("stripe_sales"), f("stripe_refunds")
    pc, prc, xc, xrc = (
        f("paytabs_sales_cum"),
        f("paytabs_refunds_cum"),
        f("stripe_sales_cum"),
        f("stripe_refunds_cum"),
    )
    return _named(
        {
            "paytabs_net": p - pr,
            "paytabs_net_cum": pc - prc,
            "stripe_net": x - xr,
            "stripe_net_cum": xc - xrc,
            "gateways_net_cum": pc - prc + xc - xrc,
        }
    )


def unit_economics_columns(f: _Figures | None = None) -> dict[str, Column]:
    f = f or _Figures()
    n = zero_if_null("rides")
    k = zero_if_null("active_bikes")
    t = F.coalesce(F.col("minutes"), F.lit(0.0))
    # G - M - B + S: the numerator of the per-bike and per-ride price figures.
    net = f("gross") - f("plan_value") - f("bonus") + f("subscriptions")
    return {
        "rides": n.alias("rides"),
        "rides_per_bike": ratio(n, k).alias("rides_per_bike"),
        "revenue_per_bike": ratio(net, k).alias("revenue_per_bike"),
        "avg_ride_price": ratio(net, n).alias("avg_ride_price"),
        "active_bikes": k.alias("active_bikes"),
        "ride_minutes": t.alias("ride_minutes"),
        "avg_ride_minutes": ratio(t, n).alias("avg_ride_minutes"),
    }


def activation_funnel_columns() -> dict[str, Column]:
    a, u, ar = F.col("activated_users"), F.col("new_users"), F.col("activated_rides")
    return {
        "new_users": zero_if_null("new_users").alias("new_users"),
        "users_cum": zero_if_null("users_cum").alias("users_cum"),
        "activated_users": zero_if_null("activated_users").alias("activated_users"),
        "activated_rides": zero_if_null("activated_rides").alias("activated_rides"),
        "activation_pct": rounded_ratio(a * F.lit(100), u, 2).cast("double").alias("activation_pct"),
        "rides_per_activated_user": rounded_ratio(ar, a, 2)
        .cast("double")
        .alias("rides_per_activated_user"),
    }


def report_rows(aligned: DataFrame, clock: RunClock) -> DataFrame:
    """All 29 report columns from aligned series."""
    f = _Figures()
    cols: dict[str, Column] = {
        "generated_at": run_timestamp(clock).alias("generated_at"),
        "day": F.col("day"),
        "city_id": F.col("city_id"),
        "city_name": F.col("city_name"),
    }
    cols.update(unit_economics_columns(f))
    cols.update(activation_funnel_columns())
    cols.update(revenue_daily_columns(f))
    cols.update(revenue_cumulative_columns(f))
    cols.update(gateway_net_columns(f))
    return aligned.select(*[cols[name] for name in REPORT_COLUMNS])


def report(
    spark: SparkSession,
    tables: Tables,
    clock: RunClock,
    config: ReportConfig = ReportConfig(),
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Report rows for every grid day in [start, end] (default: the run day only)."""
    day = clock.day
    start = day if start is None else start
    end = day if end is None else end
    if start < config.calendar_start:
        start = config.calendar_start
    aligned = aligned_series(spark, tables, clock, config, start, end)
    return report_rows(aligned, clock)


def city_daily_report(
    spark: SparkSession, tables: Tables, clock: RunClock, config: ReportConfig = ReportConfig()
) -> DataFrame:
    """One row per city, plus city 0 'Unknown', for the run day."""
    return report(spark, tables, clock, config)


def city_report_history(
    spark: SparkSession, tables: Tables, clock: RunClock, config: ReportConfig = ReportConfig()
) -> DataFrame:
    """The report for every day from the calendar start to the run day."""
    return report(spark, tables, clock, config, start=config.calendar_start)


def grid_figures(
    spark: SparkSession,
    tables: Tables,
    clock: RunClock,
    columns: list[Column],
    config: ReportConfig = ReportConfig(),
) -> DataFrame:
    """Selected report figures on the full grid (calendar start to run day)."""
    aligned = aligned_series(spark, tables, clock, config)
    return aligned.select("day", "city_id", *columns)


# Company-wide figures, from day totals of all facts.
COMPANY_FIGURES = {
    "rides": "rides",
    "bonus_paid": "bonus",
    "revenue": "gross - debt - (subscriptions - plan_value)",
    "subscription_revenue": "subscriptions",
    "paytabs_net": "paytabs_sales - paytabs_refunds",
    "stripe_net": "stripe_sales - stripe_refunds",
    "new_users": "new_users",
}


def report_reconciliation(
    spark: SparkSession, tables: Tables, clock: RunClock, config: ReportConfig = ReportConfig()
) -> DataFrame:
    """Each day's company-wide figures beside the sums of the city report, and what the report leaves out.

    A NULL day holds undated facts, which the report never shows. All parts are day
    or (day, city) totals, stacked and summed by day, so NULL days need no join.
    """
    rides = m.valid_rides(tables.rides).groupBy(epoch_day("start_epoch").alias("day")).agg(
        F.count("amount").alias("rides"), F.sum("amount").alias("gross"), F.sum("discount").alias("bonus")
    )
    flows = [F.col(f"{name}_sum").alias(name) for name in m.GATEWAY_FLOWS]
    shown = city_report_history(spark, tables, clock, config)
    parts = [
        rides,
        m.ride_debt_daily(tables.rides, tables.ride_payments, tables.bikes).select("day", "debt"),
        m.subscription_day_totals(tables.trades).select("day", F.col("day_total").alias("subscriptions")),
        m.plan_day_totals(tables.plan_purchases, tables.plans).select("day", F.col("day_total").alias("plan_value")),
        m.trade_flow_sums(tables.trades, list(m.GATEWAY_FLOWS)).select("day", *flows),
        m.registrations_daily(tables.riders).select("day", "new_users"),
        shown.select("day", *[F.col(name).alias(f"shown_{name}") for name in COMPANY_FIGURES]),
        spark.range(1).select(F.lit(None).cast("date").alias("day")),
    ]
    stacked = calendar_days(spark, config.calendar_start, clock.day)
    for part in parts:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    on_calendar = F.col("day").isNull() | F.col("day").between(F.lit(config.calendar_start), F.lit(clock.day))
    values = [c for c in stacked.columns if c != "day"]
    sums = stacked.where(on_calendar).groupBy("day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(FIGURE).alias(c) for c in values]
    )
    figures = [
        F.struct(
            F.lit(name).alias("figure"),
            F.expr(total).cast(FIGURE).alias("total"),
            F.col(f"shown_{name}").alias("reported"),
        )
        for name, total in COMPANY_FIGURES.items()
    ]
    return sums.select("day", F.inline(F.array(*figures))).withColumn(
        "unreported", (F.col("total") - F.col("reported")).cast(FIGURE)
    )
