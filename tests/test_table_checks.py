"""Refund rates and the audit of the report table, on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cityreport import jobs
from cityreport.plans import measures as m


def test_refund_rate(spark):
    at = dt.datetime(2024, 2, 29, 23, 59)
    rows = [
        (at, 1, 1, 1, 26, Decimal(40)), (at, 1, 1, 1, 26, None), (at, 1, 1, 4, 26, Decimal(10)), (at, 1, 1, 4, 6, Decimal(5)),
        (None, None, 1, 1, 6, Decimal(8)), (at, 2, 1, 2, 26, Decimal(9)), (dt.datetime(2024, 2, 1), 1, 1, 1, 26, Decimal(60)),
    ]
    trades = spark.createDataFrame(
        rows, "traded_at timestamp_ntz, city_id long, trade_type int, status int, gateway int, paid_amount decimal(18,2)"
    )
    found = {r["city_id"]: tuple(r) for r in m.gateway_refund_rate(trades).collect()}
    assert found == {
        1: (dt.date(2024, 2, 1), 1, 100, 10, 0.1, 0, 5, None),
        None: (None, None, 0, 0, None, 8, 0, 0.0),
    }


def test_audit_of_missing_partial_and_repeated_days(spark):
    cities = spark.createDataFrame([(1, "a"), (2, "b")], "city_id long, city_name string")
    days = [dt.date(2024, 1, d) for d in range(1, 6)]
    full = [0, 1, 2]
    sets = {0: full, 1: [0, 1], 2: [*full, *full], 3: [*full, 99], 9: [*full, 99, 99]}
    stored = [(dt.date(2024, 1, 1 + d), c) for d, ids in sets.items() for c in ids]
    audit = m.report_table_audit(
        spark, spark.createDataFrame(stored, "day date, city_id long"), cities, days[0], days[-1]
    )
    assert sorted(map(tuple, audit.collect())) == [
        (days[1], 2, 1, 0), (days[2], 6, 0, 3), (days[4], 0, 3, 0), (dt.date(2024, 1, 10), 5, 0, 1),
    ]


def test_audit_reads_the_stored_table(spark, sf0001):
    found = jobs.report_table_audit(spark, sf0001)
    assert found.count() > 0 and found.columns == ["day", "stored_rows", "missing_cities", "repeated_cities"]
