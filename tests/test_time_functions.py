"""Time helpers agree with Python's calendar arithmetic on many epochs."""

from __future__ import annotations

import calendar
import datetime as dt
import random

from pyspark.sql import functions as F

from cityreport.config import RunClock
from cityreport.functions.time import (
    epoch_day,
    gps_passes_as_written,
    month_in_minute_epoch,
    month_in_minute_text,
    run_stamp_text,
)

EPOCH = dt.datetime(1970, 1, 1)


def _epochs() -> list[int]:
    r = random.Random(7)
    fixed = [0, 1, 59, 60, 3599, 86_399, 86_400, -1, -86_401, 1719784800, 1719791999, 1719792000]
    return fixed + [r.randint(-2_000_000_000, 4_000_000_000) for _ in range(500)]


def test_day_text_and_month_for_minute_match_python(spark):
    epochs = _epochs()
    df = spark.createDataFrame([(e,) for e in epochs], "e bigint").select(
        "e",
        epoch_day("e").alias("day"),
        month_in_minute_epoch("e").alias("garbled"),
        month_in_minute_text("e").alias("text"),
    )
    for row in df.collect():
        t = EPOCH + dt.timedelta(seconds=row["e"])
        assert row["day"] == t.date()
        assert row["text"] == t.strftime("%Y-%m-%d %H:%m:%S")
        assert row["garbled"] == calendar.timegm(t.replace(minute=t.month).timetuple())


def test_gps_test_as_written_accepts_old_fixes_and_rejects_null(spark):
    clock = RunClock.of(dt.datetime(2024, 6, 30, 22, 0, 0))
    cases = [
        (clock.epoch_seconds - 30 * 86_400, True),  # a month old: passes
        (clock.epoch_seconds + 20 * 60, True),  # 22:20 in June reads as 22:06, 360 s ahead
        (clock.epoch_seconds + 3600 + 60, False),  # 23:01 reads as 23:06, 3960 s ahead
        (None, None),
    ]
    df = spark.createDataFrame([(e,) for e, _ in cases], "gps_epoch bigint")
    got = [r["ok"] for r in df.select(gps_passes_as_written("gps_epoch", clock).alias("ok")).collect()]
    assert got == [want for _, want in cases]


def test_run_stamp_puts_the_month_in_the_minute_slot():
    assert run_stamp_text(RunClock.of("2024-06-30T22:47:09")) == "2024-06-30 22:06:09"
    assert run_stamp_text(RunClock.of("2024-12-01T05:59:00")) == "2024-12-01 05:12:00"
