"""Time arithmetic on UTC instants.

Elapsed days are whole 24-hour periods rounded down, computed exactly in
64-bit microseconds: an event one hour after the cut-off is day -1, one hour
before it day 0.  Calendar functions such as `datediff` count midnights
instead and give different numbers.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The observation cut-off of the member data: 2025-07-15 00:00 UTC.
DEFAULT_AS_OF = _dt.datetime(2025, 7, 15, tzinfo=_dt.timezone.utc)

MICROS_PER_DAY = 86_400_000_000

# Placeholder recency for members with no row in a log.
NO_ACTIVITY_DAYS = 999


def as_of_micros(as_of: _dt.datetime = DEFAULT_AS_OF) -> int:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    return int(as_of.timestamp()) * 1_000_000 + as_of.microsecond


def micros(col: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column (NTZ read as UTC)."""
    return F.unix_micros(F.col(col).cast("timestamp") if isinstance(col, str)
                         else col.cast("timestamp"))


def floor_div(numerator: Column, denominator: int) -> Column:
    """Exact integer floor division for 64-bit values, negatives included."""
    d = F.lit(denominator)
    return F.call_function("div", numerator - F.pmod(numerator, d), d)


def elapsed_days(time_col: Column | str, as_of: _dt.datetime = DEFAULT_AS_OF) -> Column:
    """Whole days from `time_col` to `as_of`; negative for later events."""
    return floor_div(F.lit(as_of_micros(as_of)) - micros(time_col), MICROS_PER_DAY)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from `start` to `end`, rounded down."""
    return floor_div(micros(end) - micros(start), MICROS_PER_DAY)


def after(time_col: Column | str, as_of: _dt.datetime = DEFAULT_AS_OF) -> Column:
    """True when the instant lies strictly after `as_of`."""
    return micros(time_col) > F.lit(as_of_micros(as_of))
