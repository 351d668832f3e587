"""UTC date and time expressions. Epoch arithmetic makes them independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    lit,
    timestamp_millis,
    trunc,
    unix_date,
    unix_millis,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# Strict YYYY-MM-DD. Excludes 0000 because the calendar has no year zero.
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def epoch_ms_to_timestamp(milliseconds: Column | str) -> Column:
    """Convert epoch milliseconds, including negative values, to a timestamp."""
    return timestamp_millis(milliseconds)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_millis(instant) / DAY_MS).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(instant), "month")


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to its UTC hour."""
    return timestamp_millis(floor(unix_millis(instant) / HOUR_MS) * HOUR_MS)


def month_label(date_column: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return date_format(date_column, "yyyy-MM")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` string, returning null for other formats or invalid dates."""
    return when(text.rlike(rf"\A{ISO_DATE}\z"), text.try_cast("date"))


def window_bounds(start: Column | date, end: Column | date) -> tuple[Column, Column]:
    """Convert an inclusive UTC date range to inclusive start and exclusive end timestamps."""
    start_day, end_day = (unix_date(lit(day)).cast("long") for day in (start, end))
    return timestamp_millis(start_day * DAY_MS), timestamp_millis(
        (end_day + 1) * DAY_MS
    )
