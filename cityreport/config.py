"""Business constants and run options of the city report.

The operational systems encode statuses, trade types and payment gateways
as integers; the values below are the ones the report's rules test for.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

# Ride statuses: 5 is a cancelled ride (never counted), 2 an unpaid ride whose
# later payments are collected debt.
CANCELLED_RIDE = 5
UNPAID_RIDE = 2

# Trade statuses: 1 success, 4 refunded.
TRADE_SUCCESS = 1
TRADE_REFUNDED = 4

# Trade type 6 is a subscription sale.
SUBSCRIPTION_SALE = 6

# Payment gateways: 26 is PayTabs, 6 is Stripe.
PAYTABS = 26
STRIPE = 6

# Trade types whose successful PayTabs payments count as takings:
# ride, top-up, subscription sale, debt repayment.
PAYTABS_SALE_TYPES = (1, 2, 6, 7)

# Bike error statuses that mean the bike can be rented.
RENTABLE_BIKE_STATUSES = (0, 7)

# The GPS fix must be less than this many seconds from the run time.
GPS_LIMIT_SECONDS = 900

# A city reports an active fleet only when it has more than this many bikes.
MIN_FLEET = 10

# First day of the report calendar.
CALENDAR_START = dt.date(2024, 1, 1)

# Sentinel city that collects facts whose city is 0.
UNKNOWN_CITY_ID = 0
UNKNOWN_CITY_NAME = "Unknown"

# Default run time: the evening of the last day the operational extracts
# cover. Scheduled runs pass their own as_of.
DEFAULT_AS_OF = dt.datetime(2024, 6, 30, 22, 0, 0)

GPS_RULES = ("as_written", "fresh")
CUMULATIVE_RULES = ("active_days", "carry_forward")


@dataclass(frozen=True)
class ReportConfig:
    """Options of one report run.

    gps_rule: "as_written" keeps the report's historical GPS test, in which the
        fix's minute is replaced by its month and old fixes pass; "fresh"
        requires 0 <= as_of - fix < 900 s on true times.
    cumulative: "active_days" shows a running total only on days the series
        has a row for the city (0 otherwise); "carry_forward" shows the total
        up to the day whether or not the city was active.
    share_scale: decimals a city's ride share is rounded to before it splits
        company-wide takings; None keeps the exact quotient.
    calendar_start: first day of the report grid.
    dated_bikes: take each bike's city and state from its nightly copy of the day
        in question instead of its current row.
    """

    gps_rule: str = "as_written"
    cumulative: str = "active_days"
    share_scale: int | None = 4
    calendar_start: dt.date = CALENDAR_START
    dated_bikes: bool = False

    def __post_init__(self) -> None:
        if self.gps_rule not in GPS_RULES:
            raise ValueError(f"gps_rule must be one of {GPS_RULES}, got {self.gps_rule!r}")
        if self.cumulative not in CUMULATIVE_RULES:
            raise ValueError(
                f"cumulative must be one of {CUMULATIVE_RULES}, got {self.cumulative!r}"
            )
        if self.share_scale is not None and not 0 <= self.share_scale <= 4:
            raise ValueError("share_scale must be between 0 and 4, or None")


@dataclass(frozen=True)
class RunClock:
    """The run time, fixed once per run and read as UTC wall-clock time."""

    as_of: dt.datetime

    @classmethod
    def of(cls, as_of: dt.datetime | dt.date | str | None) -> RunClock:
        if as_of is None:
            value = DEFAULT_AS_OF
        elif isinstance(as_of, str):
            value = dt.datetime.fromisoformat(as_of)
        elif isinstance(as_of, dt.datetime):
            value = as_of
        elif isinstance(as_of, dt.date):
            value = dt.datetime(as_of.year, as_of.month, as_of.day)
        else:
            raise TypeError(f"as_of must be a datetime, date or ISO string, got {type(as_of)}")
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return cls(value)

    @property
    def day(self) -> dt.date:
        return self.as_of.date()

    @property
    def epoch_seconds(self) -> int:
        """Whole UTC seconds since 1970-01-01."""
        return calendar.timegm(self.as_of.timetuple())

    @property
    def epoch_micros(self) -> int:
        return self.epoch_seconds * 1_000_000 + self.as_of.microsecond

    @property
    def day_start_epoch(self) -> int:
        return calendar.timegm(self.day.timetuple())

    @property
    def day_end_epoch(self) -> int:
        """First second of the next day."""
        return self.day_start_epoch + 86_400
