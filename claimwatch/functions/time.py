"""Instants, days and trailing ranges, all in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed evaluation instant used when a job is not given one, so reruns give the same answer.
DEFAULT_AS_OF = "2027-01-01T00:00:00Z"
DEFAULT_DAY = "2026-12-31"


def ts_lit(value) -> Column:
    """A timestamp literal from ISO text or a datetime (naive means UTC)."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp")


def date_lit(value) -> Column:
    return F.lit(str(value)).cast("date")


def minus(instant: Column, days: float = 0, hours: float = 0, minutes: float = 0) -> Column:
    micros = int(round(((days * 24 + hours) * 60 + minutes) * 60 * 1_000_000))
    return F.timestamp_micros(F.unix_micros(instant) - F.lit(micros))


def on_day(ts_col, day) -> Column:
    """``ts_col`` falls on UTC calendar ``day``, written as a range so Parquet can skip row groups."""
    start = F.to_timestamp(date_lit(day))
    end = F.to_timestamp(F.date_add(date_lit(day), 1))
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return (c >= start) & (c < end)


def in_trailing_range(ts_col, as_of, since_days: float, until_days: float | None = None) -> Column:
    """as_of - since <= ts and, when ``until_days`` is given, ts <= as_of - until (both inclusive)."""
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    now = ts_lit(as_of)
    cond = c >= minus(now, days=since_days)
    if until_days is not None:
        cond = cond & (c <= minus(now, days=until_days))
    return cond


def week_start(ts_col) -> Column:
    """Monday of the ISO week of an instant."""
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.date_trunc("week", c).cast("date")
