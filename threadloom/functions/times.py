"""Parse epoch strings into UTC dates and timestamps, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    when,
)

SECONDS_PER_DAY = 86_400
PERIODS = ("day", "week", "month", "quarter", "year")


def parse_epoch_seconds(text: Column) -> Column:
    """Parse a string of 1-10 ASCII digits as epoch seconds. Return null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,10}\z"), text.try_cast("bigint"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse an epoch string as a timestamp, or return null if it is invalid."""
    return timestamp_seconds(parse_epoch_seconds(text))


def parse_utc_date(text: Column) -> Column:
    """Parse an epoch string as a UTC date, or return null if it is invalid."""
    return date_from_unix_date(
        floor(parse_epoch_seconds(text) / SECONDS_PER_DAY).cast("int")
    )


def period_start(date: Column, period: str) -> Column:
    """Truncate a date to the first day of its period. Weeks start on Monday."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    return date if period == "day" else trunc(date, period)


def created_period_start(period: str) -> Column:
    """Truncate a comment's ``created_utc`` to the first day of its UTC period, or return null if it is invalid."""
    return period_start(parse_utc_date(col("created_utc")), period)
