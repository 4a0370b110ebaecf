"""A tiny hand-made data set with a known report, for the run 2024-03-03 12:00:00 UTC.

Every value is made up for the tests. Dates without a time are at 10:00.
"""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from cityreport.sources import schemas
from cityreport.sources.tables import Tables

AS_OF = dt.datetime(2024, 3, 3, 12, 0, 0)


def ts(text: str) -> dt.datetime:
    """'MM-DD' or 'YYYY-MM-DD', optionally with ' HH:MM' (default 10:00)."""
    day, _, clock = text.partition(" ")
    if len(day) == 5:
        day = "2024-" + day
    return dt.datetime.fromisoformat(f"{day} {clock or '10:00'}")


def epoch(text: str) -> int:
    return calendar.timegm(ts(text).timetuple())


def _df(spark: SparkSession, rows: list[dict], schema):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def tables(spark: SparkSession) -> Tables:
    cities = [{"city_id": 1, "city_name": "Alpha"}, {"city_id": 2, "city_name": "Beta"},
              {"city_id": 3, "city_name": "Gamma"}]
    riders = [
        {"user_id": 1, "city_id": 1, "registered_at": ts("2023-12-31")},
        {"user_id": 2, "city_id": 1, "registered_at": ts("03-03")},
        {"user_id": 3, "city_id": 1, "registered_at": ts("03-03")},
        {"user_id": 4, "city_id": 1, "registered_at": ts("03-03")},
        {"user_id": 5, "city_id": 2, "registered_at": ts("03-01")},
        {"user_id": 6, "city_id": 1, "registered_at": None},
    ]
    plans = [{"plan_id": 1, "plan_name": "Month", "price": D("30.00"), "duration_days": 30}]
    purchases = [
        {"purchase_id": 1, "user_id": 1, "plan_id": 1, "started_at": ts("03-01")},
        {"purchase_id": 2, "user_id": 1, "plan_id": 1, "started_at": ts("03-03")},
        {"purchase_id": 3, "user_id": 1, "plan_id": 9, "started_at": ts("03-03")},
    ]
    fresh = {"heartbeat_epoch": epoch("03-03 11:55"), "gps_epoch": epoch("03-03 11:55")}
    bikes = [{"bike_id": i, "city_id": 1, "error_status": 0, **fresh} for i in range(1, 11)]
    bikes += [
        {"bike_id": 11, "city_id": 1, "error_status": 7, **fresh},
        {"bike_id": 12, "city_id": 1, "error_status": 0, "heartbeat_epoch": epoch("03-03 11:55"),
         "gps_epoch": epoch("03-01 08:00")},
        {"bike_id": 13, "city_id": 1, "error_status": 3, **fresh},
        {"bike_id": 14, "city_id": 1, "error_status": 0, "heartbeat_epoch": epoch("03-02 11:55"),
         "gps_epoch": epoch("03-03 11:55")},
        {"bike_id": 15, "city_id": 1, "error_status": 0, "heartbeat_epoch": epoch("03-03 11:55"),
         "gps_epoch": epoch("03-03 13:00")},
    ]
    bikes += [{"bike_id": i, "city_id": 2, "error_status": 0, **fresh} for i in range(21, 31)]
    bikes += [{"bike_id": 40, "city_id": 0, "error_status": 0, **fresh}]
    ride_rows = [
        (1, 1, 1, "2023-12-31", 1, "7", "0", 300),
        (2, 1, 1, "03-01", 2, "10", "1", 600),
        (3, 5, 21, "03-01", 1, "20", "0", 900),
        (4, 2, 1, "03-03", 2, "12", "2", 600),
        (5, 2, 2, "03-03", 1, "8", "0", 300),
        (6, 2, 21, "03-03", 1, "6", "1", 360),
        (7, 1, 1, "03-03", 1, None, "0.5", 120),
        (8, 3, 1, "03-03", 5, "99", "0", 60),
        (9, 3, 1, "03-03", None, "99", "0", 60),
        (10, 1, 999, "03-03", 1, "5", "0", 60),
        (11, 1, 40, "03-03", 2, "4", "0", 240),
        (12, 1, 21, "03-03", 1, "3", "0", 180),
    ]
    rides = [
        {"ride_id": r, "user_id": u, "bike_id": b, "start_epoch": epoch(s), "status": st,
         "amount": None if a is None else D(a), "discount": D(d), "duration_s": sec}
        for r, u, b, s, st, a, d, sec in ride_rows
    ]
    trade_rows = [
        ("03-01", 1, 6, 1, 26, "40", "40"),
        ("03-02", 1, 6, 1, 6, "50", "50"),
        ("03-03", 1, 6, 1, 26, "100", "90"),
        ("03-03", 1, 3, 1, 26, "11", "11"),
        ("03-01", 1, 3, 4, 26, "5", "5"),
        ("03-01", 2, 1, 1, 6, "30", "30"),
        ("03-03", 2, 1, 4, 6, "8", "8"),
        ("03-03", 1, 3, 1, 6, "15", "15"),
    ]
    trades = [
        {"trade_id": i, "user_id": 1, "traded_at": ts(t), "city_id": c, "trade_type": k, "status": s,
         "gateway": g, "amount": D(a), "paid_amount": D(p)}
        for i, (t, c, k, s, g, a, p) in enumerate(trade_rows, start=1)
    ]
    payments = [
        {"payment_id": 1, "ride_id": 2, "user_id": 1, "created_at": ts("03-01"), "debit": D("3")},
        {"payment_id": 2, "ride_id": 4, "user_id": 2, "created_at": ts("03-03"), "debit": D("2")},
        {"payment_id": 3, "ride_id": 4, "user_id": 9, "created_at": ts("03-03"), "debit": D("50")},
        {"payment_id": 4, "ride_id": 5, "user_id": 2, "created_at": ts("03-03"), "debit": D("70")},
    ]
    return Tables.from_frames(
        spark,
        cities=_df(spark, cities, schemas.CITIES),
        riders=_df(spark, riders, schemas.RIDERS),
        plans=_df(spark, plans, schemas.PLANS),
        plan_purchases=_df(spark, purchases, schemas.PLAN_PURCHASES),
        bikes=_df(spark, bikes, schemas.BIKES),
        rides=_df(spark, rides, schemas.RIDES),
        trades=_df(spark, trades, schemas.TRADES),
        ride_payments=_df(spark, payments, schemas.RIDE_PAYMENTS),
    )


N = None
# Expected report for 2024-03-03, per city 0 (Unknown), 1 (Alpha), 2 (Beta), 3 (Gamma).
EXPECTED = {
    "rides": (1, 2, 2, 0),
    "rides_per_bike": (N, 0.166667, N, N),
    "revenue_per_bike": (N, 3.402583, N, N),
    "avg_ride_price": (15.669, 20.4155, 15.6655, N),
    "bonus_paid": (0, 2.5, 1, 0),
    "revenue": (-7.669, -5.331, -14.331, 0),
    "revenue_ex_bonus": (-7.669, -7.831, -15.331, 0),
    "subscription_revenue": (16.67, 33.33, 33.33, 0),
    "revenue_ex_bonus_with_subs": (15.669, 38.831, 31.331, 0),
    "revenue_cum": (-7.669, 3.669, 0.669, 0),
    "revenue_ex_bonus_cum": (9.001, 53.499, 52.999, 0),
    "paytabs_net": (0, 90, 0, 0),
    "paytabs_net_cum": (0, 130, 0, 0),
    "stripe_net": (0, 15, -8, 0),
    "stripe_net_cum": (0, 65, -8, 0),
    "gateways_net_cum": (0, 195, -8, 0),
    "active_bikes": (0, 12, 0, 0),
    "new_users": (0, 3, 0, 0),
    "users_cum": (0, 5, 0, 0),
    "ride_minutes": (4, 17, 9, 0),
    "avg_ride_minutes": (4, 8.5, 4.5, N),
    "activated_users": (0, 1, 0, 0),
    "activated_rides": (0, 3, 0, 0),
    "activation_pct": (N, 33.33, N, N),
    "rides_per_activated_user": (N, 3, N, N),
}

# Values that differ when running totals carry over idle days.
CARRY_FORWARD = {
    "paytabs_net_cum": (0, 125, 0, 0),
    "stripe_net_cum": (0, 65, 22, 0),
    "gateways_net_cum": (0, 190, 22, 0),
    "users_cum": (0, 5, 1, 0),
}
