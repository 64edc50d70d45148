"""Per-second aggregations of typed samples, shared by streaming, backfill and repair jobs."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    max_by,
    struct,
    when,
    window,
)

from foilwake.functions.columns import ColumnOrName, all_non_empty
from foilwake.functions.parsing import parse_time
from foilwake.functions.sailing import is_foiling, leg_code
from foilwake.operators.reduction import (
    ONE_SECOND,
    WindowedAggregation,
    max_aggregate,
    latest,
    mean,
    total,
)
from foilwake.schema import (
    DUEL_TAGS,
    HEADING,
    LATITUDE,
    LONGITUDE,
    SPEED,
    WIND_DIRECTION,
    WIND_SPEED,
)

# Identifies a duel regardless of the reporting boat: the race and its two boats in sorted order.
DUEL_KEY = ("race_number", "boat_a", "boat_b")

NAVIGATION_NUMBERS = ("vmc", "vmg", HEADING, WIND_DIRECTION, WIND_SPEED)
NAVIGATION_INPUTS = ("boat", "foiling", "leg", *NAVIGATION_NUMBERS)
VALIDATED_NAVIGATION_INPUTS = (
    "boat",
    "foiling",
    "leg",
    "event_time",
    SPEED,
    "vmg",
    HEADING,
    WIND_DIRECTION,
    WIND_SPEED,
)
DUEL_INPUTS = (
    *DUEL_TAGS,
    *NAVIGATION_NUMBERS,
    *("event_time", "foiling", "leg", "direction", "bord", "maneuver"),
    *(
        SPEED,
        LATITUDE,
        LONGITUDE,
        "twa",
        "twavalue",
        "cwa",
        "cwavalue",
        "distance_to_start",
        "distance_to_prev",
    ),
)

NAVIGATION_SCHEMA = (
    "boat string, timestamp timestamp, window_start timestamp, window_end timestamp, "
    "avg_speed double, avg_vmg double, avg_heading double, avg_true_wind_direction double, "
    "avg_true_wind_speed double, is_foiling bigint, leg bigint"
)
VALIDATED_NAVIGATION_SCHEMA = (
    "boat string, window_start timestamp, window_end timestamp, avg_speed double, avg_vmg double, "
    "avg_heading double, avg_true_wind_speed double, avg_true_wind_direction double, is_foiling bigint, leg bigint"
)
DUEL_SCHEMA = (
    "boat string, race_number string, opponent string, timestamp timestamp, window_start timestamp, "
    "window_end timestamp, avg_speed double, avg_vmg double, avg_vmc double, avg_heading double, "
    "avg_true_wind_direction double, avg_true_wind_speed double, avg_twa double, avg_cwa double, "
    "latitude double, longitude double, avg_latitude double, avg_longitude double, is_foiling bigint, "
    "leg_number bigint, leg_name string, distance_to_start double, distance_covered double, "
    "direction string, bord string, maneuver string"
)


class EventClock(NamedTuple):
    """An event-time field with its wire name and the watermark delay allowed for late events."""

    name: str
    column: str
    read: Callable[[str], Column]
    delay_seconds: float

    def time(self) -> Column:
        """Return the event time from this field, or null if it is missing."""
        return self.read(self.column)

    def waiting(self, seconds: float) -> EventClock:
        """Return a copy with the given watermark delay."""
        return self._replace(delay_seconds=seconds)


TEXT_CLOCK = EventClock("timestamp", "timestamp_text", parse_time, delay_seconds=1.0)
TYPED_CLOCK = EventClock("time", "event_time", col, delay_seconds=0.001)


def navigation(time_column: ColumnOrName) -> WindowedAggregation:
    """Build the navigation aggregation per boat and window, timestamped with the maximum ``time_column``.

    ``avg_speed`` is the speed made good along the course.
    """
    return WindowedAggregation(
        ["boat"],
        timestamp=max_aggregate(time_column),
        avg_speed=mean("vmc"),
        avg_vmg=mean("vmg"),
        avg_heading=mean(HEADING),
        avg_true_wind_direction=mean(WIND_DIRECTION),
        avg_true_wind_speed=mean(WIND_SPEED),
        is_foiling=max_aggregate(is_foiling().cast("bigint")),
        leg=max_aggregate(leg_code()),
    )


def build_validated_navigation_aggregation() -> WindowedAggregation:
    """Build the navigation aggregation for validated events; here ``avg_speed`` is the speed over ground."""
    return WindowedAggregation(
        ["boat"],
        avg_speed=mean(SPEED),
        avg_vmg=mean("vmg"),
        avg_heading=mean(HEADING),
        avg_true_wind_speed=mean(WIND_SPEED),
        avg_true_wind_direction=mean(WIND_DIRECTION),
        is_foiling=max_aggregate(is_foiling().cast("bigint")),
        leg=max_aggregate(leg_code()),
    )


def duels(order: ColumnOrName) -> WindowedAggregation:
    """Build the aggregation of performance, position, race status and tactics per boat, duel and window.

    Position and tactics fields each take their latest non-null value, ordered by ``order``.
    """
    return WindowedAggregation(
        DUEL_TAGS,
        timestamp=max_aggregate("event_time"),
        avg_speed=mean(SPEED),
        avg_vmg=mean("vmg"),
        avg_vmc=mean("vmc"),
        avg_heading=mean(HEADING),
        avg_true_wind_direction=mean(WIND_DIRECTION),
        avg_true_wind_speed=mean(WIND_SPEED),
        avg_twa=mean(coalesce("twavalue", "twa")),
        avg_cwa=mean(coalesce("cwavalue", "cwa")),
        latitude=latest(LATITUDE, order),
        longitude=latest(LONGITUDE, order),
        avg_latitude=mean(LATITUDE),
        avg_longitude=mean(LONGITUDE),
        is_foiling=max_aggregate(is_foiling().cast("bigint")),
        leg_number=max_aggregate(leg_code()),
        leg_name=latest("leg", order),
        distance_to_start=latest("distance_to_start", order),
        distance_covered=total("distance_to_prev"),
        **{name: latest(name, order) for name in ("direction", "bord", "maneuver")},
    )


def pair_boats_by_second(
    events: DataFrame, time_column: str, order: Column, **values: Column
) -> DataFrame:
    """Return one row per duel and one-second window of ``time_column`` in which both boats sent an event.

    The structs ``a`` and ``b`` hold the values from each boat's latest event by ``order``; ``boat_a``
    sorts first. Both boats share one grouping key, which avoids a self-join.
    """
    value_struct = struct(*(value.alias(name) for name, value in values.items()))
    boat, opponent = col("boat"), col("opponent")
    return (
        events.filter(all_non_empty(*DUEL_TAGS) & (boat != opponent))
        .groupBy(
            "race_number",
            least(boat, opponent).alias("boat_a"),
            greatest(boat, opponent).alias("boat_b"),
            window(time_column, ONE_SECOND),
        )
        .agg(
            max_by(value_struct, when(boat < opponent, order)).alias("a"),
            max_by(value_struct, when(boat > opponent, order)).alias("b"),
        )
        .filter(isnotnull("a") & isnotnull("b"))
        .select(*DUEL_KEY, col("window.start").alias("window_start"), "a", "b")
    )
