"""Date and time columns.

Calendar fields of timestamps are taken in UTC from the epoch value, so a
result never depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F


def as_date(value) -> Column:
    """A date column from a Column, a ``datetime.date`` or ISO text."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def days_between(start, end) -> Column:
    """Whole calendar days from ``start`` to ``end`` (negative if end is earlier).

    Both arguments are Columns or column names.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(e, s)


def epoch_seconds(ts) -> Column:
    """Whole seconds since the epoch of a timestamp column."""
    return F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    seconds = epoch_seconds(ts)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_year(ts) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts) -> Column:
    return F.month(utc_date(ts))


def months_between_dates(start, end) -> Column:
    """Whole calendar months from the month of ``start`` to the month of ``end``."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")
