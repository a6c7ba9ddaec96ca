"""Parsing of the portal's text values and time helpers that do not depend on
the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_flag(c) -> Column:
    """True only when the lower-cased text is ``true``; NULL, ``1`` and ``yes`` are false.

    A plain boolean cast would accept ``yes`` and ``1``, which the portal never means.
    """
    return F.lower(_col(c).cast("string")).eqNullSafe(F.lit("true"))


def coerce_double(c) -> Column:
    """Text to double; unparsable text and NaN become NULL, never an error."""
    v = _col(c).try_cast("double")
    return F.nanvl(v, F.lit(None).cast("double"))


def parse_event_time(c) -> Column:
    """Wall time from ``YYYY-MM-DDTHH:MM:SS.000`` or ``YYYY-MM-DD HH:MM:SS``; bad text is NULL."""
    return _col(c).try_cast("timestamp_ntz")


def utc_date(c) -> Column:
    """Calendar date in UTC of a ``timestamp`` instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))


def month_start(c) -> Column:
    """First day of the month of a date or wall-clock timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def utc_instant(value) -> Column:
    """A ``timestamp`` literal for midnight UTC of a date (or an exact UTC datetime)."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%dT%H:%M:%S.%f")
    else:
        text = dt.date.fromisoformat(str(value)).isoformat() + "T00:00:00"
    return F.lit(text + "Z").cast("timestamp")


def wall_time(value) -> Column:
    """A ``timestamp_ntz`` literal for a date or naive datetime."""
    if isinstance(value, dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return F.lit(dt.date.fromisoformat(str(value)).isoformat() + " 00:00:00").cast("timestamp_ntz")


def to_day(value) -> dt.date:
    """Cut a date, datetime or ISO text to its day."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])
