"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 24 * 60 * 60


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return a timestamp's bucket index, for buckets of width ``seconds`` starting at the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")
