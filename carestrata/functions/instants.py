"""Date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_year(instant: Column) -> Column:
    return F.year(utc_date(instant))


def first_whole_day(instant: Column) -> Column:
    """Return the first UTC date that starts at or after the timestamp."""
    return F.date_add(utc_date(F.timestamp_micros(F.unix_micros(instant) - 1)), 1)
