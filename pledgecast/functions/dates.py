"""UTC calendar arithmetic on epoch seconds, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    substring,
    timestamp_add,
)

SECONDS_PER_DAY = 86_400


def _to_epoch_day(epoch_seconds: Column) -> Column:
    return floor(epoch_seconds / SECONDS_PER_DAY).cast("int")


def to_utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(_to_epoch_day(epoch_seconds))


def format_utc_timestamp(epoch_seconds: Column) -> Column:
    """Format epoch seconds as a UTC timestamp string, e.g. '2021-03-05 14:07:09'."""
    return timestamp_add(
        "SECOND", epoch_seconds, expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("string")


def days_between(start: Column, end: Column) -> Column:
    """Return the UTC calendar days from `start` to `end` (both epoch seconds); negative if `end` is earlier."""
    return _to_epoch_day(end) - _to_epoch_day(start)


def format_month(date_col: Column) -> Column:
    """Format a date or TIMESTAMP_NTZ as year and month, e.g. '2021-03'."""
    return substring(date_col.cast("date").cast("string"), 1, 7)
