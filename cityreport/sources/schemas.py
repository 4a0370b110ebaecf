"""Declared column names and types of the operational tables and the report."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)
FIGURE = T.DecimalType(38, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CITIES = _schema(
    ("city_id", T.LongType()),
    ("city_name", T.StringType()),
    ("note", T.StringType()),
    ("code", T.StringType()),
    ("area_detail", T.StringType()),
    ("area_lat", T.DoubleType()),
    ("area_lng", T.DoubleType()),
    ("currency", T.StringType()),
    ("open_time", T.StringType()),
    ("close_time", T.StringType()),
    ("invite_code", T.StringType()),
    ("extend_info", T.StringType()),
    ("industry_id", T.IntegerType()),
)

PLANS = _schema(
    ("plan_id", T.LongType()),
    ("plan_name", T.StringType()),
    ("price", MONEY),
    ("duration_days", T.IntegerType()),
    ("ride_limit", T.IntegerType()),
)

BIKES = _schema(
    ("bike_id", T.LongType()),
    ("city_id", T.LongType()),
    ("error_status", T.IntegerType()),
    ("heartbeat_epoch", T.LongType()),
    ("gps_epoch", T.LongType()),
    ("battery_pct", T.IntegerType()),
)

BIKE_DAYS = _schema(
    ("bike_id", T.LongType()),
    ("day", T.DateType()),
    ("city_id", T.LongType()),
    ("error_status", T.IntegerType()),
    ("heartbeat_epoch", T.LongType()),
    ("gps_epoch", T.LongType()),
)

RIDERS = _schema(
    ("user_id", T.LongType()),
    ("city_id", T.LongType()),
    ("registered_at", T.TimestampNTZType()),
    ("platform", T.StringType()),
)

RIDES = _schema(
    ("ride_id", T.LongType()),
    ("user_id", T.LongType()),
    ("bike_id", T.LongType()),
    ("start_epoch", T.LongType()),
    ("status", T.IntegerType()),
    ("amount", MONEY),
    ("discount", MONEY),
    ("duration_s", T.LongType()),
)

TRADES = _schema(
    ("trade_id", T.LongType()),
    ("user_id", T.LongType()),
    ("traded_at", T.TimestampNTZType()),
    ("city_id", T.LongType()),
    ("trade_type", T.IntegerType()),
    ("status", T.IntegerType()),
    ("gateway", T.IntegerType()),
    ("amount", MONEY),
    ("paid_amount", MONEY),
    ("gateway_ref", T.StringType()),
)

PLAN_PURCHASES = _schema(
    ("purchase_id", T.LongType()),
    ("user_id", T.LongType()),
    ("plan_id", T.LongType()),
    ("started_at", T.TimestampNTZType()),
    ("ends_at", T.TimestampNTZType()),
)

RIDE_PAYMENTS = _schema(
    ("payment_id", T.LongType()),
    ("ride_id", T.LongType()),
    ("user_id", T.LongType()),
    ("created_at", T.TimestampNTZType()),
    ("debit", MONEY),
    ("source", T.StringType()),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "rides": RIDES,
    "bikes": BIKES,
    "trades": TRADES,
    "plan_purchases": PLAN_PURCHASES,
    "plans": PLANS,
    "riders": RIDERS,
    "ride_payments": RIDE_PAYMENTS,
    "cities": CITIES,
}

# The report table: one row per city and day.
REPORT = _schema(
    ("generated_at", T.TimestampType()),
    ("day", T.DateType()),
    ("city_id", T.LongType()),
    ("city_name", T.StringType()),
    ("rides", T.LongType()),
    ("rides_per_bike", T.DoubleType()),
    ("revenue_per_bike", T.DoubleType()),
    ("avg_ride_price", T.DoubleType()),
    ("bonus_paid", FIGURE),
    ("revenue", FIGURE),
    ("revenue_ex_bonus", FIGURE),
    ("subscription_revenue", FIGURE),
    ("revenue_ex_bonus_with_subs", FIGURE),
    ("revenue_cum", FIGURE),
    ("revenue_ex_bonus_cum", FIGURE),
    ("paytabs_net", FIGURE),
    ("paytabs_net_cum", FIGURE),
    ("stripe_net", FIGURE),
    ("stripe_net_cum", FIGURE),
    ("gateways_net_cum", FIGURE),
    ("active_bikes", T.LongType()),
    ("new_users", T.LongType()),
    ("users_cum", T.LongType()),
    ("ride_minutes", T.DoubleType()),
    ("avg_ride_minutes", T.DoubleType()),
    ("activated_users", T.LongType()),
    ("activated_rides", T.LongType()),
    ("activation_pct", T.DoubleType()),
    ("rides_per_activated_user", T.DoubleType()),
)

REPORT_COLUMNS = [f.name for f in REPORT.fields]

# Tables that only some jobs read: nightly copies of the bikes, and the report as earlier runs stored it.
HISTORY_SCHEMAS: dict[str, T.StructType] = {"bike_days": BIKE_DAYS, "city_reports": REPORT}
