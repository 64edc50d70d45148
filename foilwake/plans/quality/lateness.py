"""Analysis of the late events an event-time job would drop if its watermark advanced after every message.

Spark advances watermarks between micro-batches, so this is an upper bound on what a live job drops.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from foilwake.functions.columns import all_not_null
from foilwake.functions.times import add_seconds, seconds_between, window_end
from foilwake.operators.blocks import assign_range_blocks, with_prefix_aggregates
from foilwake.plans.windows import (
    NAVIGATION_INPUTS,
    TEXT_CLOCK,
    TYPED_CLOCK,
    EventClock,
    navigation,
)
from foilwake.session import materialize
from foilwake.sources.events import decode_events

CANDIDATE_DELAYS = (0.001, 1, 2, 5, 10, 30, 60, 300)


def late_message_audit(messages: DataFrame) -> DataFrame:
    """Report total events, late events, affected windows and maximum lateness per clock and boat."""
    return (
        _compute_event_lateness(messages, ["boat"], (TEXT_CLOCK, TYPED_CLOCK))
        .groupBy("clock", "boat")
        .agg(
            count("*").alias("events"),
            count("lateness").alias("late_events"),
            count_distinct(when(all_not_null("lateness"), col("window_end"))).alias(
                "late_windows"
            ),
            F.max("lateness").alias("worst_seconds"),
        )
    )


def sweep_watermark_delays(
    messages: DataFrame, delays: Sequence[float] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the events that would be dropped as late, per clock and candidate watermark delay in seconds."""
    lateness = col("lateness")
    late_counts = [
        struct(
            lit(float(delay)).alias("delay_seconds"),
            count_if(lateness >= delay).alias("late_events"),
        )
        for delay in delays
    ]
    return (
        _compute_event_lateness(
            messages, [], (TEXT_CLOCK.waiting(0), TYPED_CLOCK.waiting(0))
        )
        .groupBy("clock")
        .agg(count("*").alias("events"), array(*late_counts).alias("losses"))
        .select("clock", inline("losses"), "events")
        .withColumn("late_share", col("late_events") / col("events"))
    )


def aggregate_on_time_navigation(messages: DataFrame) -> DataFrame:
    """Aggregate the event-time navigation windows closed by the final watermark, excluding late events."""
    clock = TEXT_CLOCK
    events = _prepare_events(messages, NAVIGATION_INPUTS, [clock])
    final_watermark = events.agg(
        add_seconds(F.max(clock.name), -clock.delay_seconds)
    ).scalar()
    on_time_events = _with_preceding_max_time(events, [clock]).filter(
        _lateness_seconds(clock).isNull()
    )
    windows = navigation(clock.name).windows(
        on_time_events, clock.name, count("*").alias("events")
    )
    return windows.filter(col("window_end") <= final_watermark)


def _compute_event_lateness(
    messages: DataFrame, columns: Sequence[str], clocks: Sequence[EventClock]
) -> DataFrame:
    """Return ``window_end`` and ``lateness`` for each event and ``clock`` with a non-null timestamp."""
    lateness_structs = [
        struct(
            lit(clock.name).alias("clock"),
            window_end(clock.name).alias("window_end"),
            _lateness_seconds(clock).alias("lateness"),
        )
        for clock in clocks
    ]
    events = _with_preceding_max_time(
        _prepare_events(messages, columns, clocks), clocks
    )
    return events.select(*columns, inline(array(*lateness_structs))).filter(
        all_not_null("window_end")
    )


def _prepare_events(
    messages: DataFrame, columns: Iterable[str], clocks: Iterable[EventClock]
) -> DataFrame:
    """Decode events once, add a timestamp column per clock and assign range blocks in arrival order."""
    decoded = decode_events(messages, [*columns, *(clock.column for clock in clocks)])
    events = decoded.select(
        "message_id", *columns, *(clock.time().alias(clock.name) for clock in clocks)
    )
    return assign_range_blocks(materialize(events), "message_id")


def _with_preceding_max_time(
    events: DataFrame, clocks: Iterable[EventClock]
) -> DataFrame:
    time_columns = {f"newest_{clock.name}": col(clock.name) for clock in clocks}
    return with_prefix_aggregates(events, [], "message_id", F.max, **time_columns)


def _lateness_seconds(clock: EventClock) -> Column:
    """Return the seconds from the event's window end to the watermark, or null if the event is on time."""
    lateness = seconds_between(
        window_end(clock.name),
        add_seconds(f"newest_{clock.name}", -clock.delay_seconds),
    )
    return when(lateness >= 0, lateness)
