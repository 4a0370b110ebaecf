"""The report's series: one function per measure, from tables to (day, city) rows.

Each series is reduced to at most one row per (day, city_id) before anything
is joined to the report grid. Large inputs (rides, trades, payments) are
aggregated with Spark's two-phase hash aggregation, so a hot key such as a
shared corporate account is combined map-side before any shuffle.
NULL days and NULL cities always form groups of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityreport.config import (
    CANCELLED_RIDE,
    MIN_FLEET,
    PAYTABS,
    PAYTABS_SALE_TYPES,
    RENTABLE_BIKE_STATUSES,
    STRIPE,
    SUBSCRIPTION_SALE,
    TRADE_REFUNDED,
    TRADE_SUCCESS,
    UNKNOWN_CITY_ID,
    UNKNOWN_CITY_NAME,
    UNPAID_RIDE,
    RunClock,
)
from cityreport.functions.numeric import ratio, rounded_ratio
from cityreport.functions.time import (
    date_of,
    epoch_day,
    epoch_timestamp,
    gps_passes_as_written,
    gps_passes_fresh,
    month_in_minute_text,
    on_run_day,
)
from cityreport.operators.series import calendar_days, days_array, running_total, running_window
from cityreport.sources.schemas import FIGURE, TOTAL

# --- rides -----------------------------------------------------------------


def valid_rides(rides: DataFrame) -> DataFrame:
    """Rides that count: status neither cancelled (5) nor NULL."""
    return rides.where(F.col("status") != F.lit(CANCELLED_RIDE))


def rides_in_days(rides: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Rides whose UTC start date lies in [lo, hi]; a NULL start is excluded.

    The test is a range on start_epoch, so the Parquet scan skips row groups.
    """
    lo_epoch = (lo - dt.date(1970, 1, 1)).days * 86_400
    hi_epoch = ((hi - dt.date(1970, 1, 1)).days + 1) * 86_400
    return rides.where(
        (F.col("start_epoch") >= F.lit(lo_epoch)) & (F.col("start_epoch") < F.lit(hi_epoch))
    )


def decoded_rides(rides: DataFrame) -> DataFrame:
    """Rides with start as a timestamp and a UTC day, and duration in minutes."""
    return rides.select(
        "ride_id",
        "user_id",
        "bike_id",
        epoch_timestamp("start_epoch").alias("started_at"),
        epoch_day("start_epoch").alias("day"),
        "status",
        "amount",
        "discount",
        (F.col("duration_s") / F.lit(60)).alias("minutes"),
    )


# Rides without a bike id never match a bike. Shuffled by a NULL key they
# would all land in one partition, so they are spread over this many values
# of a second join key; rides with a bike id use 0.
NULL_BIKE_SPREAD = 1024


def rides_with_bike_city(
    rides: DataFrame, bikes: DataFrame, *spread_by: str, bike_days: DataFrame | None = None
) -> DataFrame:
    """Each ride with its bike's current city; unknown bikes give a NULL city.

    With ``bike_days``, the nightly copies of the bikes, a ride takes the city its bike
    had on the ride's start day, even if that is NULL, and the current one only if
    the bike has no copy of that day.

    bikes is a dimension keyed by bike_id. Spark broadcasts it when its
    measured size is below the broadcast threshold and otherwise shuffles
    both sides; a hot bike id on the ride side is split by adaptive skew-join
    handling, which applies to the preserved side of a left join, and rides
    without a bike id are spread by a hash of ``spread_by``, columns that the
    caller reads anyway and that differ from ride to ride.
    """
    spread = F.when(
        F.col("bike_id").isNull(),
        F.pmod(F.xxhash64(*spread_by), F.lit(NULL_BIKE_SPREAD)),
    ).otherwise(F.lit(0))
    # The bikes side's key is 0 for every bike, written as an expression of
    # bike_id so that it stays a join key rather than being folded to a constant.
    dimension = bikes.select(
        "bike_id", "city_id", (F.col("bike_id") * F.lit(0)).alias("null_bike_spread")
    )
    keyed = rides.withColumn("null_bike_spread", spread)
    if bike_days is None:
        return keyed.join(dimension, ["bike_id", "null_bike_spread"], "left").drop("null_bike_spread")
    # Undated rides have no copy to find; the spread keeps them and those without a bike apart.
    dated = bike_days.select(
        "bike_id",
        F.col("day").alias("bike_day"),
        F.struct("city_id").alias("that_day"),
        (F.col("bike_id") * F.lit(0)).alias("null_bike_spread"),
    )
    found = keyed.withColumn("bike_day", epoch_day("start_epoch")).join(
        dated, ["bike_id", "bike_day", "null_bike_spread"], "left"
    )
    known = found.join(dimension.withColumnRenamed("city_id", "city_now"), ["bike_id", "null_bike_spread"], "left")
    city = F.when(F.col("that_day").isNotNull(), F.col("that_day.city_id")).otherwise(F.col("city_now"))
    return known.withColumn("city_id", city).drop("null_bike_spread", "bike_day", "that_day", "city_now")


def ride_daily_base(rides: DataFrame, bikes: DataFrame, bike_days: DataFrame | None = None) -> DataFrame:
    """Valid rides per (start day, bike city), before running totals."""
    r = rides_with_bike_city(
        valid_rides(rides).select("bike_id", "start_epoch", "amount", "discount", "duration_s"),
        bikes,
        "start_epoch",
        "amount",
        bike_days=bike_days,
    )
    return r.groupBy(epoch_day("start_epoch").alias("day"), "city_id").agg(
        F.count("amount").alias("rides"),
        F.sum("amount").cast(TOTAL).alias("gross"),
        F.sum("discount").cast(TOTAL).alias("bonus"),
        (F.sum("duration_s") / F.lit(60)).alias("minutes"),
    )


def ride_daily(rides: DataFrame, bikes: DataFrame) -> DataFrame:
    """Counted rides, gross, bonus and minutes per (day, bike city), with running totals."""
    w = running_window()
    return ride_daily_base(rides, bikes).select(
        "day",
        "city_id",
        "rides",
        "gross",
        F.sum("gross").over(w).alias("gross_cum"),
        "bonus",
        F.sum("bonus").over(w).alias("bonus_cum"),
        "minutes",
    )


def with_ride_share(daily: DataFrame, scale: int | None = 4) -> DataFrame:
    """Adds ``day_rides``, the day's total counted rides (NULL city included),
    and ``share``, the row's rides over it.

    With a scale the share is rounded half up and typed decimal(1+scale, scale);
    without one it is the exact quotient as a double. A zero total gives NULL.
    """
    out = daily.withColumn("day_rides", F.sum("rides").over(Window.partitionBy("day")))
    if scale is None:
        return out.withColumn("share", ratio("rides", "day_rides"))
    share = rounded_ratio("rides", "day_rides", scale).cast(f"decimal({1 + scale},{scale})")
    return out.withColumn("share", share)


def ride_share(rides: DataFrame, bikes: DataFrame, scale: int | None = 4) -> DataFrame:
    """Each city's share of the day's counted rides."""
    return with_ride_share(ride_daily_base(rides, bikes), scale).select(
        "day", "city_id", "rides", "share"
    )


# --- company-wide day totals and their allocation --------------------------


def subscription_sales(trades: DataFrame) -> DataFrame:
    """Successful subscription sales: trade type 6 with status 1."""
    return trades.where(
        (F.col("trade_type") == F.lit(SUBSCRIPTION_SALE)) & (F.col("status") == F.lit(TRADE_SUCCESS))
    )


def subscription_day_totals(trades: DataFrame) -> DataFrame:
    """Subscription sales summed by trade date; city and gateway are ignored."""
    return (
        subscription_sales(trades)
        .groupBy(date_of("traded_at").alias("day"))
        .agg(F.sum("amount").cast(TOTAL).alias("day_total"), F.count(F.lit(1)).alias("trades"))
    )


def plan_day_totals(plan_purchases: DataFrame, plans: DataFrame) -> DataFrame:
    """List value of plans started per day, priced from the plans table.

    Purchases with a NULL or unknown plan count as purchases but add no value.
    """
    priced = plan_purchases.select("plan_id", "started_at").join(
        plans.select("plan_id", "price"), "plan_id", "left"
    )
    return priced.groupBy(date_of("started_at").alias("day")).agg(
        F.sum("price").cast(TOTAL).alias("day_total"), F.count(F.lit(1)).alias("purchases")
    )


def shares_with_day_total(shares: DataFrame, day_totals: DataFrame) -> DataFrame:
    """Attach each day's company-wide total to the day's share rows.

    A NULL day never matches, so its rows get a NULL total.
    """
    return shares.join(day_totals.select("day", "day_total"), "day", "left")


def allocation(day_total: Column, scale: int | None = 4) -> Column:
    """A day total split by the row's ride share, to six decimals, half up.

    With a rounded share the product is exact. Without one the split is
    day_total x rides / day_rides as a single decimal division, so it is
    rounded once, from the exact value.
    """
    if scale is None:
        exact = F.try_divide(
            day_total * F.col("rides").cast("decimal(20,0)"), F.col("day_rides").cast("decimal(20,0)")
        )
        return exact.cast(FIGURE)
    return (day_total * F.col("share")).cast(FIGURE)


def allocated_series(
    rides: DataFrame,
    bikes: DataFrame,
    day_totals: DataFrame,
    value: str,
    scale: int | None = 4,
) -> DataFrame:
    """Company-wide day totals split across cities by ride share, with running totals.

    Sales on a day without a ride-share row appear nowhere.
    """
    shares = with_ride_share(ride_daily_base(rides, bikes), scale)
    alloc = shares_with_day_total(shares, day_totals).withColumn(
        value, allocation(F.col("day_total"), scale)
    )
    return alloc.select(
        "day",
        "city_id",
        "share",
        "day_total",
        value,
        running_total(F.col(value)).alias(f"{value}_cum"),
    )


# --- bikes -----------------------------------------------------------------


def rentable_bikes(bikes: DataFrame) -> DataFrame:
    """Bikes whose error status is 0 or 7; a NULL status is excluded."""
    return bikes.where(F.col("error_status").isin(*RENTABLE_BIKE_STATUSES))


def bikes_reporting_on_run_day(bikes: DataFrame, clock: RunClock) -> DataFrame:
    """Bikes whose last heartbeat fell on the run day (UTC)."""
    return bikes.where(on_run_day("heartbeat_epoch", clock))


def gps_test(clock: RunClock, rule: str = "as_written") -> Column:
    if rule == "as_written":
        return gps_passes_as_written("gps_epoch", clock)
    if rule == "fresh":
        return gps_passes_fresh("gps_epoch", clock)
    raise ValueError(f"unknown gps rule {rule!r}")


def bikes_passing_gps_as_written(bikes: DataFrame, clock: RunClock) -> DataFrame:
    """Bikes passing the report's GPS test as written, with the fix text it compares."""
    return bikes.where(gps_test(clock, "as_written")).withColumn(
        "gps_text", month_in_minute_text("gps_epoch")
    )


def fleet_by_heartbeat_day(bikes: DataFrame, clock: RunClock, min_fleet: int = MIN_FLEET) -> DataFrame:
    """Rentable bikes passing the as-written GPS test per (heartbeat day, city),
    keeping groups with more than ``min_fleet`` bikes, on any day."""
    b = rentable_bikes(bikes).where(gps_test(clock, "as_written"))
    return (
        b.groupBy(epoch_day("heartbeat_epoch").alias("day"), "city_id")
        .agg(F.count("bike_id").alias("bikes"))
        .where(F.col("bikes") > F.lit(min_fleet))
    )


def active_fleet(
    bikes: DataFrame,
    clock: RunClock,
    gps_rule: str = "as_written",
    min_fleet: int | None = MIN_FLEET,
) -> DataFrame:
    """Rentable bikes reporting on the run day and passing the GPS test, per city.

    Cities with ``min_fleet`` bikes or fewer are dropped (None keeps all).
    """
    b = bikes_reporting_on_run_day(rentable_bikes(bikes), clock).where(gps_test(clock, gps_rule))
    counts = b.groupBy("city_id").agg(F.count("bike_id").alias("active_bikes"))
    if min_fleet is not None:
        counts = counts.where(F.col("active_bikes") > F.lit(min_fleet))
    return counts.select(F.lit(clock.day).cast("date").alias("day"), "city_id", "active_bikes")


def dated_fleet(
    bikes: DataFrame, bike_days: DataFrame, clock: RunClock, gps_rule: str, start: dt.date, end: dt.date
) -> DataFrame:
    """``active_fleet`` of every day from start to end, from the bikes as they were that day.

    Each day is judged at the run's time of day. A bike's state is its nightly copy of
    the day or, without one, its current row, which can only count on the day of its own last heartbeat.
    """
    columns = ["bike_id", "city_id", "error_status", "heartbeat_epoch", "gps_epoch"]
    current = rentable_bikes(bikes).select(epoch_day("heartbeat_epoch").alias("day"), *columns)
    current = current.join(bike_days.select("bike_id", "day"), ["bike_id", "day"], "left_anti")
    copies = rentable_bikes(bike_days).where(epoch_day("heartbeat_epoch") == F.col("day"))
    states = copies.select("day", *columns).unionByName(current)
    states = states.where(F.col("day").between(F.lit(start), F.lit(end)))
    time_of_day = clock.epoch_seconds - clock.day_start_epoch
    now = F.unix_date("day").cast("bigint") * F.lit(86_400) + F.lit(time_of_day)
    passes = gps_passes_as_written("gps_epoch", now) if gps_rule == "as_written" else gps_passes_fresh("gps_epoch", now)
    counts = states.where(passes).groupBy("day", "city_id").agg(F.count("bike_id").alias("active_bikes"))
    return counts.where(F.col("active_bikes") > F.lit(MIN_FLEET))


def bike_signal_times(bikes: DataFrame, clock: RunClock) -> DataFrame:
    """Each bike's last heartbeat and GPS fix as timestamps, with ages at the run time."""
    now = F.lit(clock.epoch_seconds)
    return bikes.select(
        "bike_id",
        "city_id",
        epoch_timestamp("heartbeat_epoch").alias("heartbeat_at"),
        epoch_day("heartbeat_epoch").alias("heartbeat_day"),
        epoch_timestamp("gps_epoch").alias("gps_at"),
        (now - F.col("heartbeat_epoch")).alias("heartbeat_age_s"),
        (now - F.col("gps_epoch")).alias("gps_age_s"),
    )


# --- payment gateways ------------------------------------------------------

# Rule of each gateway flow, and how its daily value and running total treat
# NULL amounts: "null" keeps an all-NULL day NULL and the running total NULL
# until a value occurs; "zero_day" turns an all-NULL day into 0; "zero_cum"
# keeps the day NULL but counts it as 0 in the running total.
GATEWAY_FLOWS: dict[str, tuple[str, str]] = {
    "paytabs_sales": ("sales", "null"),
    "paytabs_refunds": ("refunds", "zero_day"),
    "stripe_sales": ("sales", "zero_cum"),
    "stripe_refunds": ("refunds", "zero_cum"),
}


def _in(values: tuple[int, ...]) -> str:
    return ", ".join(str(v) for v in values)


# Each gateway flow's trades, as a predicate on trades.
FLOW_RULES: dict[str, str] = {
    "paytabs_sales": f"status = {TRADE_SUCCESS} AND gateway = {PAYTABS}"
    f" AND trade_type IN ({_in(PAYTABS_SALE_TYPES)})",
    "paytabs_refunds": f"status = {TRADE_REFUNDED} AND gateway = {PAYTABS}",
    "stripe_sales": f"status = {TRADE_SUCCESS} AND gateway = {STRIPE}",
    "stripe_refunds": f"status = {TRADE_REFUNDED} AND gateway = {STRIPE}",
}


def flow_rule(name: str) -> Column:
    return F.expr(FLOW_RULES[name])


def trade_flow_sums(trades: DataFrame, flows: list[str]) -> DataFrame:
    """One pass over trades: per (trade day, trade city), each flow's sum and row count.

    Flows sum paid_amount. Trades matching no flow are filtered at the scan.
    Each flow's ``<flow>_rows`` tells whether the flow had any trade there.
    """
    rules = {name: flow_rule(name) for name in flows}
    any_rule = None
    for rule in rules.values():
        any_rule = rule if any_rule is None else (any_rule | rule)
    aggs = []
    for name, rule in rules.items():
        aggs.append(F.sum(F.when(rule, F.col("paid_amount"))).cast(TOTAL).alias(f"{name}_sum"))
        aggs.append(F.count(F.when(rule, F.lit(1))).alias(f"{name}_rows"))
    return (
        trades.where(any_rule)
        .groupBy(date_of("traded_at").alias("day"), "city_id")
        .agg(*aggs)
    )


def gateway_refund_rate(trades: DataFrame) -> DataFrame:
    """Sales, refunds and refunds / sales per (month, trade city) for each gateway.

    A month is its first day. Sums are 0 where there is nothing to sum, and a rate
    is NULL where sales are 0.
    """
    month = F.trunc("day", "month").alias("month")
    sums = trade_flow_sums(trades, list(GATEWAY_FLOWS)).groupBy(month, "city_id").agg(
        *[F.coalesce(F.sum(f"{name}_sum"), F.lit(0)).cast("decimal(38,2)").alias(name) for name in GATEWAY_FLOWS]
    )
    columns: list[Column | str] = ["month", "city_id"]
    for gateway in ("paytabs", "stripe"):
        sales, refunds = f"{gateway}_sales", f"{gateway}_refunds"
        rate = F.try_divide(F.col(refunds).cast("double"), F.col(sales).cast("double"))
        columns += [sales, refunds, rate.alias(f"{gateway}_refund_rate")]
    return sums.select(*columns)


def _flow_columns(name: str, window: Window) -> list[Column]:
    """The flow's daily value and running total, NULL where the flow has no row."""
    present = F.col(f"{name}_rows") > F.lit(0)
    _, mode = GATEWAY_FLOWS[name]
    raw = F.col(f"{name}_sum")
    day_value = F.coalesce(raw, F.lit(0)) if mode == "zero_day" else raw
    cum_input = F.coalesce(raw, F.lit(0)) if mode == "zero_cum" else day_value
    cum = F.sum(F.when(present, cum_input)).over(window)
    return [
        F.when(present, day_value).alias(name),
        F.when(present, cum).alias(f"{name}_cum"),
    ]


def gateway_flows_from_sums(sums: DataFrame, flows: list[str]) -> DataFrame:
    """Gateway flow columns from ``trade_flow_sums``, rows where any flow is present."""
    present_any = None
    for name in flows:
        p = F.col(f"{name}_rows") > F.lit(0)
        present_any = p if present_any is None else (present_any | p)
    cols: list[Column] = [F.col("day"), F.col("city_id")]
    window = running_window()
    for name in flows:
        cols.extend(_flow_columns(name, window))
    return sums.where(present_any).select(*cols)


def gateway_flows_daily(trades: DataFrame) -> DataFrame:
    """All four gateway flows per (trade day, trade city), with running totals."""
    flows = list(GATEWAY_FLOWS)
    return gateway_flows_from_sums(trade_flow_sums(trades, flows), flows)


def gateway_flow(trades: DataFrame, name: str) -> DataFrame:
    """One gateway flow per (trade day, trade city), with its running total."""
    label, _ = GATEWAY_FLOWS[name]
    out = gateway_flows_from_sums(trade_flow_sums(trades, [name]), [name])
    return out.select(
        "day", "city_id", F.col(name).alias(label), F.col(f"{name}_cum").alias(f"{label}_cum")
    )


# --- riders ----------------------------------------------------------------


def registrations_daily(riders: DataFrame) -> DataFrame:
    """New riders per (sign-up day, home city)."""
    return riders.groupBy(date_of("registered_at").alias("day"), "city_id").agg(
        F.count(F.lit(1)).alias("new_users")
    )


def registrations(riders: DataFrame) -> DataFrame:
    """New riders per (sign-up day, home city), with the running total per city."""
    return registrations_daily(riders).select(
        "day", "city_id", "new_users", running_total(F.col("new_users")).alias("users_cum")
    )


def first_day_rides(rides: DataFrame, riders: DataFrame) -> DataFrame:
    """Valid rides taken on the rider's sign-up day, with the rider's home city.

    The join key includes the day, so a heavy rider's rides spread over
    many partitions instead of landing on one.
    """
    r = valid_rides(rides).select(
        "ride_id", "user_id", epoch_day("start_epoch").alias("day"), "amount"
    )
    u = riders.select("user_id", date_of("registered_at").alias("day"), "city_id")
    return r.join(u, ["user_id", "day"], "inner").select("ride_id", "user_id", "day", "city_id", "amount")


def same_day_activation(
    rides: DataFrame, riders: DataFrame, days: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """Riders who rode on their sign-up day, per (day, home city), with counted rides.

    With ``days`` (first and last) only those days are computed; both scans then
    read only rides and sign-ups of that time.

    Rides are first reduced to one row per (user, day) map-side, which
    combines a shared account's many rides before the join.
    """
    if days is not None:
        first, end = (dt.datetime.combine(d, dt.time()) for d in (days[0], days[1] + dt.timedelta(days=1)))
        registered = F.col("registered_at")
        rides = rides_in_days(rides, *days)
        riders = riders.where(
            (registered >= F.lit(str(first)).cast("timestamp_ntz")) & (registered < F.lit(str(end)).cast("timestamp_ntz"))
        )
    per_user_day = (
        valid_rides(rides)
        .groupBy("user_id", epoch_day("start_epoch").alias("day"))
        .agg(F.count("amount").alias("rides_with_amount"))
    )
    u = riders.select("user_id", date_of("registered_at").alias("day"), "city_id")
    joined = per_user_day.join(u, ["user_id", "day"], "inner")
    return joined.groupBy("day", "city_id").agg(
        F.count_distinct("user_id").alias("activated_users"),
        F.sum("rides_with_amount").alias("activated_rides"),
    )


# --- debt ------------------------------------------------------------------


def unpaid_rides_with_city(rides: DataFrame, bikes: DataFrame, bike_days: DataFrame | None = None) -> DataFrame:
    """Status 2 rides with their bike's city."""
    unpaid = rides.where(F.col("status") == F.lit(UNPAID_RIDE)).select(
        "ride_id", "user_id", "bike_id", "start_epoch", "amount"
    )
    return rides_with_bike_city(unpaid, bikes, "ride_id", bike_days=bike_days)


def debt_pairs(rides: DataFrame, ride_payments: DataFrame, bikes: DataFrame) -> DataFrame:
    """Each unpaid ride with every payment matching its ride and user; rides
    without one are kept once with NULL payment columns.

    Written as an inner join plus an anti join rather than one outer join:
    adaptive skew handling can split either side of an inner join, so a
    ride with a very large number of payments is spread over many tasks.
    The bike's city is looked up once, after both.
    """
    unpaid = rides.where(F.col("status") == F.lit(UNPAID_RIDE)).select("ride_id", "user_id", "bike_id")
    pay = ride_payments.select("payment_id", "ride_id", "user_id", "created_at", "debit")
    matched = unpaid.join(pay, ["ride_id", "user_id"], "inner")
    paid_keys = pay.select("ride_id", "user_id").distinct()
    unmatched = unpaid.join(paid_keys, ["ride_id", "user_id"], "left_anti")
    pairs = matched.unionByName(unmatched, allowMissingColumns=True)
    return rides_with_bike_city(pairs, bikes, "ride_id").select(
        "ride_id", "user_id", "bike_id", "city_id", "payment_id", "created_at", "debit"
    )


def ride_debt_daily(
    rides: DataFrame, ride_payments: DataFrame, bikes: DataFrame, bike_days: DataFrame | None = None
) -> DataFrame:
    """Debt collected on unpaid rides per (payment day, bike city).

    Payments are first summed per (ride, user, day) map-side, so a ride with
    very many payments becomes a handful of rows before the join.
    """
    pay = ride_payments.groupBy(
        "ride_id", "user_id", date_of("created_at").alias("day")
    ).agg(F.sum("debit").alias("debit"))
    pairs = unpaid_rides_with_city(rides, bikes, bike_days).join(pay, ["ride_id", "user_id"], "left")
    return pairs.groupBy("day", "city_id").agg(F.sum("debit").cast(TOTAL).alias("debt"))


def ride_debt(rides: DataFrame, ride_payments: DataFrame, bikes: DataFrame) -> DataFrame:
    """Debt collected on unpaid rides per (payment day, bike city), with running totals."""
    return ride_debt_daily(rides, ride_payments, bikes).select(
        "day", "city_id", "debt", running_total(F.col("debt")).alias("debt_cum")
    )


def unpaid_debt_rides(rides: DataFrame, ride_payments: DataFrame, bikes: DataFrame) -> DataFrame:
    """Unpaid rides that no payment matches, per bike city: the debt the report never shows."""
    paid_keys = ride_payments.select("ride_id", "user_id").distinct()
    unpaid = unpaid_rides_with_city(rides, bikes).join(paid_keys, ["ride_id", "user_id"], "left_anti")
    return unpaid.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("unpaid_rides"), F.sum("amount").cast(TOTAL).alias("unpaid_amount")
    )


# --- distinct riders -------------------------------------------------------


def daily_distinct_riders(rides: DataFrame, bikes: DataFrame) -> DataFrame:
    """Distinct riders and valid rides per (start day, bike city)."""
    r = rides_with_bike_city(valid_rides(rides).select("user_id", "bike_id", "start_epoch"), bikes, "start_epoch", "user_id")
    return r.groupBy(epoch_day("start_epoch").alias("day"), "city_id").agg(
        F.count_distinct("user_id").alias("riders"), F.count(F.lit(1)).alias("valid_rides")
    )


# A theta sketch keeps 2**14 hashed riders per group: smaller groups are counted
# exactly, larger ones with a standard error of 0.8%.
RIDER_SKETCH_LOG_SIZE = 14


def daily_distinct_riders_approx(rides: DataFrame, bikes: DataFrame) -> DataFrame:
    """Estimated distinct riders per (start day, bike city), with exact valid rides.

    Sketches are merged map-side, so no rider list is shuffled. A group whose
    rides all lack a rider counts 0.
    """
    r = rides_with_bike_city(valid_rides(rides).select("user_id", "bike_id", "start_epoch"), bikes, "start_epoch", "user_id")
    return r.groupBy(epoch_day("start_epoch").alias("day"), "city_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("user_id", RIDER_SKETCH_LOG_SIZE)).alias("riders_approx"),
        F.count(F.lit(1)).alias("valid_rides"),
    )


# --- calendar and cities ---------------------------------------------------


def cities_with_unknown(spark: SparkSession, cities: DataFrame) -> DataFrame:
    """Distinct (city_id, city_name) pairs of cities plus the sentinel (0, 'Unknown')."""
    sentinel = spark.createDataFrame(
        [(UNKNOWN_CITY_ID, UNKNOWN_CITY_NAME)], "city_id bigint, city_name string"
    )
    return cities.select("city_id", "city_name").unionByName(sentinel).distinct()


def report_table_audit(
    spark: SparkSession, stored: DataFrame, cities: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Days whose stored report rows miss or repeat cities, with the counts of each.

    Checked are all days from start to end and every other day stored. A full set
    has one row per report city; a city that is no longer listed may be there once.
    """
    listed = cities_with_unknown(spark, cities).groupBy("city_id").agg(F.count(F.lit(1)).alias("times"))
    expected = listed.count()
    rows = stored.groupBy("day", "city_id").agg(F.count(F.lit(1)).alias("n")).join(listed, "city_id", "left")
    found = rows.groupBy("day").agg(
        F.sum("n").alias("stored_rows"),
        F.count("times").alias("present"),
        F.count_if(F.col("n") > F.coalesce("times", F.lit(1))).alias("repeated"),
    )
    days = calendar_days(spark, start, end).join(found, "day", "full")
    return days.select(
        "day",
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        (F.lit(expected) - F.coalesce("present", F.lit(0))).cast("bigint").alias("missing_cities"),
        F.coalesce("repeated", F.lit(0)).alias("repeated_cities"),
    ).where("missing_cities > 0 or repeated_cities > 0")


def city_day_grid(spark: SparkSession, cities: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every day from start to end for every report city.

    Each city row generates its own days, so the grid needs no join.
    """
    return cities_with_unknown(spark, cities).select(
        F.explode(days_array(start, end)).alias("day"), "city_id", "city_name"
    )


def rides_per_day(spark: SparkSession, rides: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Gap-free calendar of [start, end] with each day's ride count (any status)."""
    counts = (
        rides_in_days(rides, start, end)
        .groupBy(epoch_day("start_epoch").alias("day"))
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    days = calendar_days(spark, start, end)
    return days.join(counts, "day", "left").select(
        "day", F.coalesce(F.col("rides"), F.lit(0)).alias("rides")
    )
