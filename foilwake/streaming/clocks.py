"""Time semantics for streaming windows. Each ``with_*_time`` function adds the watermarked ``clock`` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    least,
    lit,
    make_interval,
    session_window,
    timestamp_micros,
    unix_micros,
    when,
)

from foilwake.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    add_seconds,
    window_end,
)
from foilwake.plans.windows import EventClock
from foilwake.streaming.runner import Pace

CLOCK_COLUMN = "clock"

# Spark's watermark starts at the epoch, so events from an instrument that was reset to an earlier
# date would be late from the first batch on. The column is therefore offset by exactly 2,000 years:
# windows stay aligned, and only the year differs in a query's progress reports.
_CLOCK_OFFSET_SECONDS = 730_485 * SECONDS_PER_DAY

# The session clock is scaled only for the 280 years from 1900, which just fits without overflowing a timestamp.
_TIME_SCALE_FACTOR = 1_000
_SCALED_RANGE_START_MICROS = -25_567 * SECONDS_PER_DAY * MICROS_PER_SECOND
_SCALED_RANGE_LENGTH_MICROS = 102_268 * SECONDS_PER_DAY * MICROS_PER_SECOND


def with_event_time(
    events: DataFrame, clock: EventClock, keep: Column | None = None
) -> DataFrame:
    """Watermark by event time and return the events that have a timestamp and satisfy ``keep``.

    Events filtered out by ``keep`` still advance the watermark.
    """
    return _apply_watermark_and_filter(
        _with_clock_column(events, clock.time(), keep), clock.delay_seconds
    )


def with_session_time(
    events: DataFrame, clock: EventClock, gap_seconds: float
) -> tuple[DataFrame, Column]:
    """Return the watermarked events that have a timestamp, and a session window with a gap of ``gap_seconds``.

    Watermarks have millisecond precision, but a session may end at any microsecond, so time from 1900 to 2180 is
    scaled by 1,000. Other times are left unscaled to avoid overflow, which makes their watermark delay 1,000 times longer.
    """

    def to_clock_micros(timestamp: Column) -> Column:
        micros = unix_micros(timestamp)
        clamped_micros = least(
            greatest(micros - _SCALED_RANGE_START_MICROS, lit(0)),
            lit(_SCALED_RANGE_LENGTH_MICROS),
        )
        return (
            micros
            + _CLOCK_OFFSET_SECONDS * MICROS_PER_SECOND
            + (_TIME_SCALE_FACTOR - 1) * clamped_micros
        )

    event_time = clock.time()
    scaled_events = events.withColumns(
        {
            CLOCK_COLUMN: timestamp_micros(to_clock_micros(event_time)),
            "_keep": lit(True),
        }
    )
    scaled_gap = (
        to_clock_micros(add_seconds(event_time, gap_seconds))
        - to_clock_micros(event_time)
    ).cast("decimal(18, 0)") / MICROS_PER_SECOND
    return _apply_watermark_and_filter(
        scaled_events, clock.delay_seconds * _TIME_SCALE_FACTOR
    ), session_window(CLOCK_COLUMN, make_interval(secs=scaled_gap))


def with_processing_time(events: DataFrame, pace: Pace) -> DataFrame:
    """Timestamp and watermark events by processing time.

    Spark reads the time once per micro-batch and logs it, so a retried batch gets the same
    windows. A heartbeat row in every batch closes windows even when no boat is sending.
    """
    now = current_timestamp()
    heartbeats = (
        events.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return _apply_watermark_and_filter(
        _with_heartbeats(
            _with_clock_column(events, now),
            heartbeats,
            window_end(now) if pace.flush else now,
        ),
        0,
    )


def restore_timestamp(column: str = CLOCK_COLUMN) -> Column:
    """Convert a ``clock`` value back to the original timestamp by removing the offset."""
    return add_seconds(column, -_CLOCK_OFFSET_SECONDS)


def restore_window_bounds(df: DataFrame) -> DataFrame:
    """Remove the ``clock`` offset from ``window_start`` and ``window_end``, if present."""
    return df.withColumns(
        {
            name: restore_timestamp(name)
            for name in df.columns
            if name.startswith("window_")
        }
    )


def _with_clock_column(
    df: DataFrame, timestamp: Column, keep: Column | None = None
) -> DataFrame:
    return df.withColumns(
        {
            CLOCK_COLUMN: add_seconds(timestamp, _CLOCK_OFFSET_SECONDS),
            "_keep": lit(True) if keep is None else keep,
        }
    )


def _with_heartbeats(
    events: DataFrame, heartbeats: DataFrame, timestamp: Column
) -> DataFrame:
    """Union the events with heartbeat rows that only advance the watermark."""
    return events.unionByName(
        _with_clock_column(heartbeats, timestamp, lit(False)).select(
            CLOCK_COLUMN, "_keep"
        ),
        allowMissingColumns=True,
    )


def _apply_watermark_and_filter(df: DataFrame, delay_seconds: float) -> DataFrame:
    """Apply the watermark before filtering on ``_keep``, so that dropped rows still advance it.

    The predicate references the watermarked column to stop Spark from pushing it down below the watermark.
    """
    watermarked = df.withWatermark(
        CLOCK_COLUMN, f"{round(delay_seconds * 1000)} milliseconds"
    )
    return watermarked.filter(
        when(col("_keep"), col(CLOCK_COLUMN)) == col(CLOCK_COLUMN)
    ).drop("_keep")
