"""Epoch-based time helpers that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate `timestamp` to the start of its period of `duration`, such as its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(to_micros(duration))))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(
        (unix_seconds(period_start(timestamp, DAY)) / 86400).cast("int")
    )


def micros_to_timestamp(micros: int | None) -> Column:
    """Convert epoch microseconds to a timestamp literal, or null if `micros` is None."""
    return timestamp_micros(lit(micros).cast("bigint"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional hours."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(HOUR)


def get_time_bounds(df: DataFrame, time_column: str) -> tuple[Column, Column]:
    """Return the min and max of `time_column` as literals, so filters on them can skip files."""
    min_micros, max_micros = df.select(
        unix_micros(F.min(time_column)), unix_micros(F.max(time_column))
    ).first()
    return micros_to_timestamp(min_micros), micros_to_timestamp(max_micros)
