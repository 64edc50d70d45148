"""Streaming jobs that aggregate the raw boat topic and publish each result when its window closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from foilwake.functions.columns import all_non_empty, total
from foilwake.functions.sailing import (
    is_valid_for_duel,
    is_valid_for_navigation,
    leg_code,
    within_sensor_limits,
)
from foilwake.operators.reduction import WindowedAggregation, window_bounds
from foilwake.plans import windows
from foilwake.schema import WIND_SPEED
from foilwake.sources.events import decode_events
from foilwake.sources.topics import Topic, to_messages
from foilwake.streaming.arrivals import publish_by_arrival
from foilwake.streaming.clocks import (
    CLOCK_COLUMN,
    with_event_time,
    with_session_time,
    with_processing_time,
    restore_timestamp,
    restore_window_bounds,
)
from foilwake.streaming.runner import BACKLOG, Pace, start

ROLLING_WIND_SCHEMA = (
    "boat string, window_start timestamp, window_end timestamp, "
    "readings bigint, avg_wind_speed double, gust double, lull double"
)
SESSION_SCHEMA = "boat string, start_time timestamp, end_time timestamp, events bigint, distance_covered double, furthest_leg bigint"

_DELAYED_CLOCK = windows.TYPED_CLOCK.waiting(seconds=1)

# Shuffle files for repartitioned payloads would otherwise stay on disk until the driver runs garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def navigation_by_arrival(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    progress: str,
    pace: Pace = BACKLOG,
    wall_clock: bool = False,
) -> StreamingQuery:
    """Publish one navigation message per boat and one-second arrival-time window, using all events."""
    events = decode_events(
        source.unordered_stream(spark), [*windows.NAVIGATION_INPUTS, "event_time"]
    )
    return _start_arrival_query(
        events, windows.navigation("event_time"), sink, progress, pace, wall_clock
    )


def navigation_by_event_time(
    spark: SparkSession, source: Topic, sink: Topic, progress: str, pace: Pace = BACKLOG
) -> StreamingQuery:
    """Publish one navigation message per boat and one-second window on ``timestamp``, with a one-second watermark delay."""
    clock = windows.TEXT_CLOCK
    decoded = decode_events(
        source.unordered_stream(spark), [*windows.NAVIGATION_INPUTS, clock.column]
    )
    events = with_event_time(decoded, clock)
    return _publish(
        windows.navigation(restore_timestamp()).windows(events, CLOCK_COLUMN),
        sink,
        progress,
        pace,
    )


def checked_navigation(
    spark: SparkSession, source: Topic, sink: Topic, progress: str, pace: Pace = BACKLOG
) -> StreamingQuery:
    """Publish one navigation message per boat and one-second window on ``time``, using only events with valid readings."""
    decoded = decode_events(
        source.unordered_stream(spark), windows.VALIDATED_NAVIGATION_INPUTS
    )
    events = with_event_time(
        decoded, windows.TYPED_CLOCK, keep=is_valid_for_navigation()
    )
    return _publish(
        windows.build_validated_navigation_aggregation().windows(events, CLOCK_COLUMN),
        sink,
        progress,
        pace,
    )


def duels_by_arrival(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    progress: str,
    pace: Pace = BACKLOG,
    wall_clock: bool = False,
) -> StreamingQuery:
    """Publish one race message per boat, duel and one-second arrival-time window, from events with race tags and a position."""
    events = decode_events(source.unordered_stream(spark), windows.DUEL_INPUTS).filter(
        is_valid_for_duel()
    )
    return _start_arrival_query(
        events, windows.duels("arrival_order"), sink, progress, pace, wall_clock
    )


def rolling_wind(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    progress: str,
    pace: Pace = BACKLOG,
    length: str = "30 seconds",
    slide: str = "5 seconds",
) -> StreamingQuery:
    """Publish each boat's mean wind speed, gust and lull over a sliding window on ``time``."""
    wind_stats = (
        with_event_time(
            _read_boat_events(spark, source, WIND_SPEED).filter(
                within_sensor_limits(WIND_SPEED)
            ),
            _DELAYED_CLOCK,
        )
        .groupBy("boat", window(CLOCK_COLUMN, length, slide))
        .agg(
            count("*").alias("readings"),
            avg(WIND_SPEED).alias("avg_wind_speed"),
            F.max(WIND_SPEED).alias("gust"),
            F.min(WIND_SPEED).alias("lull"),
        )
        .select("boat", *window_bounds(), "readings", "avg_wind_speed", "gust", "lull")
    )
    return _publish(wind_stats, sink, progress, pace)


def boat_sessions(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    progress: str,
    pace: Pace = BACKLOG,
    silence_seconds: float = 60,
) -> StreamingQuery:
    """Publish one message per boat session. An inactivity gap longer than ``silence_seconds`` ends a session."""
    events = _read_boat_events(spark, source, "distance_to_prev", "leg")
    watermarked, session_window = with_session_time(
        events, _DELAYED_CLOCK, silence_seconds
    )
    sessions = (
        watermarked.groupBy("boat", session_window)
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            count("*").alias("events"),
            total("distance_to_prev").alias("distance_covered"),
            F.max(leg_code()).alias("furthest_leg"),
        )
        .drop("session_window")
    )
    return _publish(sessions, sink, progress, pace, order="start_time")


def _start_arrival_query(
    events: DataFrame,
    aggregation: WindowedAggregation,
    sink: Topic,
    progress: str,
    pace: Pace,
    wall_clock: bool,
) -> StreamingQuery:
    if wall_clock:
        return _publish(
            aggregation.windows(with_processing_time(events, pace), CLOCK_COLUMN),
            sink,
            progress,
            pace,
        )
    return publish_by_arrival(events.drop("payload"), aggregation, sink, progress, pace)


def _read_boat_events(spark: SparkSession, source: Topic, *columns: str) -> DataFrame:
    return decode_events(
        source.unordered_stream(spark), ["boat", "event_time", *columns]
    ).filter(all_non_empty("boat"))


def _publish(
    results: DataFrame,
    sink: Topic,
    progress: str,
    pace: Pace,
    order: str = "window_start",
) -> StreamingQuery:
    messages = to_messages(
        restore_window_bounds(results),
        results.columns,
        key="boat",
        order=unix_micros(order),
    )
    return start(
        results.sparkSession,
        sink.stream_writer(messages),
        progress,
        pace,
        _SHUFFLE_CLEANUP_CONF,
    )
