"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def week_start(col_name: str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(F.col(col_name).cast("date"), "week")


def hour_start(col_name: str) -> Column:
    """Truncate a timestamp to the hour."""
    day = F.col(col_name).cast("date")
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(col_name))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(18, 6)")


def add_weekdays(day: Column, count: Column) -> Column:
    """Add ``count`` weekdays (Monday to Friday) to a date. ``count`` must be positive."""
    monday = F.date_sub(day, F.weekday(day))
    offset = F.least(F.weekday(day), F.lit(4)) + count
    return F.date_add(monday, (F.floor(offset / 5) * 7 + offset % 5).cast("int"))
