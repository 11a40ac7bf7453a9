"""Date bounds and elapsed times over zone-less timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = str | dt.date | Column


def _date(value: DateLike) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def midnight(value: DateLike, days_before: int = 0, months_before: int = 0) -> Column:
    """Midnight (as ``timestamp_ntz``) at the start of a date.

    ``days_before`` and ``months_before`` move the date back first; months are
    calendar months clamped to the end of the shorter month.
    """
    d = _date(value)
    if months_before:
        d = F.add_months(d, -months_before)
    if days_before:
        d = F.date_sub(d, days_before)
    return d.cast("timestamp_ntz")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds, exact to the microsecond (a double)."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1_000_000.0)


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in whole seconds (a bigint), as clock readings differ."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", start, end)


def hour_start(ts: str | Column) -> Column:
    """The full hour at or before a timestamp, zone-less whatever the session's time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def week_start(ts: str | Column) -> Column:
    """The Monday on or before the date of a timestamp."""
    d = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))
