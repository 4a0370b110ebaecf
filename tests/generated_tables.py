"""Small random operational tables full of odd rows, written as Parquet.

All values are made up for the tests. Each seed gives a different mix of
NULL keys and values, repeated rows, a stored city 0, shared city names,
junk times (epoch 0, far future, before the calendar) and payments naming
the wrong user or a missing ride.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

RUN_DAY = dt.date(2024, 6, 30)
MONEY = pa.decimal128(18, 2)
TS = pa.timestamp("us")

SCHEMAS = {
    "cities": [("city_id", pa.int64()), ("city_name", pa.string()), ("note", pa.string()),
               ("code", pa.string()), ("area_detail", pa.string()), ("area_lat", pa.float64()),
               ("area_lng", pa.float64()), ("currency", pa.string()), ("open_time", pa.string()),
               ("close_time", pa.string()), ("invite_code", pa.string()), ("extend_info", pa.string()),
               ("industry_id", pa.int32())],
    "plans": [("plan_id", pa.int64()), ("plan_name", pa.string()), ("price", MONEY),
              ("duration_days", pa.int32()), ("ride_limit", pa.int32())],
    "bikes": [("bike_id", pa.int64()), ("city_id", pa.int64()), ("error_status", pa.int32()),
              ("heartbeat_epoch", pa.int64()), ("gps_epoch", pa.int64()), ("battery_pct", pa.int32())],
    "riders": [("user_id", pa.int64()), ("city_id", pa.int64()), ("registered_at", TS),
               ("platform", pa.string())],
    "rides": [("ride_id", pa.int64()), ("user_id", pa.int64()), ("bike_id", pa.int64()),
              ("start_epoch", pa.int64()), ("status", pa.int32()), ("amount", MONEY),
              ("discount", MONEY), ("duration_s", pa.int64())],
    "trades": [("trade_id", pa.int64()), ("user_id", pa.int64()), ("traded_at", TS),
               ("city_id", pa.int64()), ("trade_type", pa.int32()), ("status", pa.int32()),
               ("gateway", pa.int32()), ("amount", MONEY), ("paid_amount", MONEY),
               ("gateway_ref", pa.string())],
    "plan_purchases": [("purchase_id", pa.int64()), ("user_id", pa.int64()), ("plan_id", pa.int64()),
                       ("started_at", TS), ("ends_at", TS)],
    "ride_payments": [("payment_id", pa.int64()), ("ride_id", pa.int64()), ("user_id", pa.int64()),
                      ("created_at", TS), ("debit", MONEY), ("source", pa.string())],
}


def _maybe(r: random.Random, value, p_null: float = 0.15):
    return None if r.random() < p_null else value


def _day(r: random.Random) -> dt.date:
    """Mostly the last weeks before the run day, sometimes before the calendar or after the run."""
    pick = r.random()
    if pick < 0.1:
        return dt.date(2023, 12, 20) + dt.timedelta(days=r.randint(0, 15))
    if pick < 0.15:
        return RUN_DAY + dt.timedelta(days=r.randint(1, 300))
    return RUN_DAY - dt.timedelta(days=r.randint(0, 10))


def _moment(r: random.Random) -> dt.datetime:
    return dt.datetime.combine(_day(r), dt.time(r.randint(0, 23), r.randint(0, 59), r.randint(0, 59)))


def _epoch(r: random.Random) -> int:
    if r.random() < 0.05:
        return 0
    return int(_moment(r).replace(tzinfo=dt.timezone.utc).timestamp())


def _money(r: random.Random) -> Decimal:
    return Decimal(r.randint(0, 5000)) / 100


def _with_repeats(r: random.Random, rows: list[dict], share: float = 0.15) -> list[dict]:
    repeats = [dict(row) for row in rows if r.random() < share]
    out = rows + repeats
    r.shuffle(out)
    return out


def build(seed: int) -> dict[str, list[dict]]:
    r = random.Random(seed)
    names = ["Alpha", "Alpha", "Beta ", "GAMMA", "مدينة", "Unknown"]
    city_ids = r.sample([0, 1, 2, 3, 4], k=r.randint(2, 5))
    cities = [{"city_id": c, "city_name": r.choice(names)} for c in city_ids]
    facts_cities = city_ids + [0, 99, None]

    plans = [{"plan_id": 1, "plan_name": "Day", "price": Decimal("4.99"), "duration_days": 1},
             {"plan_id": 2, "plan_name": "Month", "price": Decimal("24.99"), "duration_days": 30},
             {"plan_id": 3, "plan_name": "Trial", "price": None, "duration_days": 7}]

    run_epoch = int(dt.datetime(2024, 6, 30, 22, tzinfo=dt.timezone.utc).timestamp())
    bikes = []
    for b in range(1, 61):
        # Most bikes report on the run day and sit in one busy city, so the
        # more-than-10 fleet cut is crossed.
        if r.random() < 0.75:
            hb = run_epoch - r.randint(-3000, 20 * 3600)
        else:
            hb = run_epoch - r.randint(1, 3) * 86_400
        busy = city_ids[0] if r.random() < 0.6 else r.choice(facts_cities)
        bikes.append({
            "bike_id": b,
            "city_id": _maybe(r, busy, 0.05),
            "error_status": _maybe(r, r.choice([0, 0, 7, 3, 8]), 0.05),
            "heartbeat_epoch": _maybe(r, hb, 0.05),
            "gps_epoch": _maybe(r, hb - r.randint(-7200, 5 * 86_400), 0.1),
        })

    users = list(range(1, 25)) + [1000]
    riders = [{"user_id": u, "city_id": _maybe(r, r.choice(facts_cities)),
               "registered_at": _maybe(r, _moment(r), 0.1)} for u in users]

    rides = []
    for ride_id in range(1, 161):
        user = 1000 if r.random() < 0.2 else _maybe(r, r.choice(users + [77]), 0.05)
        rides.append({
            "ride_id": ride_id,
            "user_id": user,
            "bike_id": _maybe(r, r.randint(1, 63), 0.05),
            "start_epoch": _maybe(r, _epoch(r), 0.05),
            "status": _maybe(r, r.choice([1, 1, 1, 2, 2, 5, 0, 3]), 0.05),
            "amount": _maybe(r, _money(r), 0.1),
            "discount": _maybe(r, (_money(r) / 10).quantize(Decimal("0.01")), 0.1),
            "duration_s": _maybe(r, r.randint(0, 4000), 0.05),
        })

    trades = []
    for trade_id in range(1, 121):
        trades.append({
            "trade_id": trade_id,
            "user_id": r.choice(users),
            "traded_at": _maybe(r, _moment(r), 0.05),
            "city_id": _maybe(r, r.choice(facts_cities), 0.05),
            "trade_type": _maybe(r, r.choice([1, 2, 6, 6, 7, 3, 8]), 0.05),
            "status": _maybe(r, r.choice([1, 1, 4, 4, 0]), 0.05),
            "gateway": _maybe(r, r.choice([26, 26, 6, 6, 1]), 0.05),
            "amount": _maybe(r, _money(r), 0.1),
            "paid_amount": _maybe(r, _money(r), 0.1),
        })

    purchases = [{"purchase_id": i, "user_id": r.choice(users), "plan_id": _maybe(r, r.choice([1, 2, 3, 13]), 0.1),
                  "started_at": _maybe(r, _moment(r), 0.1)} for i in range(1, 31)]

    unpaid = [x for x in rides if x["status"] == 2]
    payments = []
    for payment_id in range(1, 61):
        target = r.choice(unpaid) if unpaid and r.random() < 0.7 else r.choice(rides)
        user = target["user_id"] if r.random() < 0.85 else r.choice(users)
        payments.append({
            "payment_id": payment_id,
            "ride_id": target["ride_id"] if r.random() < 0.95 else 9999,
            "user_id": user if user is not None else 1,
            "created_at": _maybe(r, _moment(r), 0.05),
            "debit": _maybe(r, _money(r), 0.1),
        })

    return {
        "cities": cities,
        "plans": plans,
        "bikes": bikes,
        "riders": riders,
        "rides": rides,
        "trades": _with_repeats(r, trades),
        "plan_purchases": _with_repeats(r, purchases),
        "ride_payments": _with_repeats(r, payments),
    }


def write(folder: str, tables: dict[str, list[dict]]) -> None:
    for name, rows in tables.items():
        schema = pa.schema(SCHEMAS[name])
        columns = {f.name: [row.get(f.name) for row in rows] for f in schema}
        pq.write_table(pa.table(columns, schema=schema), os.path.join(folder, f"{name}.parquet"))
