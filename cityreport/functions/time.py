"""Time columns: epoch seconds, UTC days and the report's run-stamp text.

All helpers work on UTC arithmetic rather than the session time zone, so a
day boundary is the same whatever zone the Spark session runs in.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

from cityreport.config import GPS_LIMIT_SECONDS, RunClock

_SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(epoch: Column | str) -> Column:
    """UTC date of epoch seconds; NULL stays NULL, 0 is 1970-01-01."""
    return F.date_from_unix_date(F.floor(_col(epoch) / F.lit(_SECONDS_PER_DAY)).cast("int"))


def epoch_timestamp(epoch: Column | str) -> Column:
    """Epoch seconds as a timestamp (an instant)."""
    return F.timestamp_seconds(_col(epoch))


def date_of(ts: Column | str) -> Column:
    """Calendar date of a zone-less date-time column."""
    return F.to_date(_col(ts))


def run_timestamp(clock: RunClock) -> Column:
    """The run time as a timestamp literal, independent of the Python zone."""
    return F.timestamp_micros(F.lit(clock.epoch_micros))


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def month_in_minute_epoch(epoch: Column | str) -> Column:
    """Epoch seconds of a UTC time whose minute is replaced by its month number.

    This is how the report's GPS test reads a fix: the fix is formatted with
    the month code where the minute belongs and then parsed back, so
    10:47:09 in March becomes 10:03:09 on the same day.
    """
    e = _col(epoch)
    minute = F.floor(F.pmod(e, F.lit(3600)) / F.lit(60))
    month = F.month(epoch_day(e))
    return e + (month - minute) * F.lit(60)


def month_in_minute_text(epoch: Column | str) -> Column:
    """UTC time as 'yyyy-MM-dd HH:MM:ss' with the two-digit month as minutes."""
    e = _col(epoch)
    day = epoch_day(e)
    second_of_day = F.pmod(e, F.lit(_SECONDS_PER_DAY))
    hour = F.floor(second_of_day / F.lit(3600))
    second = F.pmod(e, F.lit(60))
    return F.concat(
        F.date_format(day, "yyyy-MM-dd"),
        F.lit(" "),
        _two_digits(hour),
        F.lit(":"),
        _two_digits(F.month(day)),
        F.lit(":"),
        _two_digits(second),
    )


def run_stamp_text(clock: RunClock) -> str:
    """The run time as the report's stamp column writes it (month as minutes)."""
    t = clock.as_of
    return f"{t:%Y-%m-%d} {t:%H}:{t:%m}:{t:%S}"


def _seconds(time: RunClock | Column) -> Column:
    return F.lit(time.epoch_seconds) if isinstance(time, RunClock) else time


def gps_passes_as_written(gps_epoch: Column | str, clock: RunClock | Column) -> Column:
    """The report's GPS test: month-for-minute fix time minus as_of below 900 s.

    Every old fix passes; a NULL fix fails (the comparison is NULL). The run time
    may be a column of epoch seconds.
    """
    return (month_in_minute_epoch(gps_epoch) - _seconds(clock)) < F.lit(
        GPS_LIMIT_SECONDS
    )


def gps_passes_fresh(gps_epoch: Column | str, clock: RunClock | Column) -> Column:
    """A fix no older than 15 minutes and not after the run time."""
    age = _seconds(clock) - _col(gps_epoch)
    return (age >= F.lit(0)) & (age < F.lit(GPS_LIMIT_SECONDS))


def on_run_day(epoch: Column | str, clock: RunClock) -> Column:
    """Epoch seconds falling on the run day, as a range the Parquet scan can use."""
    e = _col(epoch)
    return (e >= F.lit(clock.day_start_epoch)) & (e < F.lit(clock.day_end_epoch))
