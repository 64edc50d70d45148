"""UTC timestamp arithmetic and time window helpers."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from foilwake.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def window_index(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window of length ``seconds`` containing the timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def window_start(timestamp: ColumnOrName, seconds: int = 1) -> Column:
    """Return the inclusive start of the epoch-aligned tumbling window containing the timestamp."""
    return timestamp_seconds(window_index(timestamp, seconds) * seconds)


def window_end(timestamp: ColumnOrName, seconds: int = 1) -> Column:
    """Return the exclusive end of the epoch-aligned tumbling window containing the timestamp."""
    return timestamp_seconds((window_index(timestamp, seconds) + 1) * seconds)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(window_index(timestamp, SECONDS_PER_DAY))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the timestamp, from 0 to 23."""
    return pmod(window_index(timestamp, SECONDS_PER_HOUR), 24).cast("int")


def add_seconds(timestamp: ColumnOrName, seconds: float) -> Column:
    """Add ``seconds``, which may be negative, to the timestamp."""
    return timestamp_micros(unix_micros(timestamp) + round(seconds * MICROS_PER_SECOND))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are rejected because they depend on the system time zone."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return lit(timestamp)


def in_lookback_window(
    timestamp: ColumnOrName, lookback: timedelta, as_of: datetime
) -> Column:
    """Check that the timestamp is in the half-open interval ``[as_of - lookback, as_of)``."""
    timestamp = as_column(timestamp)
    return (timestamp >= timestamp_literal(as_of - lookback)) & (
        timestamp < timestamp_literal(as_of)
    )
