"""Date and time helpers. Results are ``timestamp_ntz``, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hour, timestamp_add


def start_of_day(date: Column) -> Column:
    """Truncate a date, timestamp or ISO string to midnight; null for an invalid string."""
    return date.try_cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour without ``date_trunc``, which converts via the session time zone."""
    return timestamp_add("HOUR", hour(timestamp), start_of_day(timestamp))
