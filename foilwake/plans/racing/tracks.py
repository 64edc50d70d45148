"""Track processing: gap, jump and proximity detection, resampling, simplification and smoothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    max_by,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from foilwake.functions.columns import is_finite
from foilwake.functions.geo import KNOTS_PER_METRE_PER_SECOND, haversine_metres
from foilwake.functions.sailing import (
    SENSOR_LIMITS,
    has_gps_fix,
    within_sensor_limits,
    is_valid_position,
)
from foilwake.functions.times import seconds_between, window_start
from foilwake.operators.proximity import find_pairs_within_distance
from foilwake.operators.simplify import simplify_lines
from foilwake.schema import LATITUDE, LONGITUDE, SPEED, WIND_SPEED
from foilwake.sources.archive import (
    TRACK_POINT_KEY,
    TRACK_KEY,
    TRACK_TIMELINE,
    track_points,
)


def telemetry_gaps(telemetry: DataFrame) -> DataFrame:
    """Find gaps longer than one second in each track and count the one-second windows they leave empty."""
    seconds = seconds_between("previous.event_time", "event_time")
    return TRACK_TIMELINE.with_previous(
        track_points(telemetry, "leg"), ["leg"], where=seconds > 1
    ).select(
        *TRACK_KEY,
        col("previous.event_time").alias("gap_start"),
        col("event_time").alias("gap_end"),
        seconds.alias("seconds"),
        (unix_seconds("event_time") - unix_seconds("previous.event_time") - 1).alias(
            "empty_windows"
        ),
        col("previous.leg").alias("leg"),
    )


def detect_position_jumps(
    telemetry: DataFrame, max_knots: float = SENSOR_LIMITS[SPEED][1]
) -> DataFrame:
    """Find valid positions whose implied speed from the previous valid position exceeds ``max_knots``."""
    metres = haversine_metres(
        f"previous.{LATITUDE}", f"previous.{LONGITUDE}", LATITUDE, LONGITUDE
    )
    implied_knots = (
        metres
        / seconds_between("previous.event_time", "event_time")
        * KNOTS_PER_METRE_PER_SECOND
    )
    valid_fixes = track_points(telemetry, LATITUDE, LONGITUDE).filter(
        is_valid_position()
    )
    return TRACK_TIMELINE.with_previous(
        valid_fixes, [LATITUDE, LONGITUDE], where=implied_knots > max_knots
    ).select(
        *TRACK_POINT_KEY,
        col("previous.event_time").alias("previous_time"),
        col(LATITUDE).alias("latitude"),
        col(LONGITUDE).alias("longitude"),
        metres.alias("metres"),
        implied_knots.alias("knots"),
    )


def resample(telemetry: DataFrame, max_gap_seconds: int = 5) -> DataFrame:
    """Resample tracks to whole seconds, interpolating speed across short gaps and forward-filling the leg."""
    event_time = col("event_time")
    previous_time = col("previous.event_time")
    speed = col(SPEED)
    previous_speed = col(f"previous.{SPEED}")

    # Each point generates the whole seconds in the interval (previous_time, event_time].
    last_second = unix_seconds(event_time)
    first_second = when(
        seconds_between(previous_time, event_time) <= max_gap_seconds,
        unix_seconds(previous_time) + 1,
    ).when(event_time == window_start(event_time), last_second)
    points = TRACK_TIMELINE.fill_forward(
        track_points(telemetry, SPEED, "leg").filter(within_sensor_limits(SPEED)), "leg"
    )
    intervals = TRACK_TIMELINE.with_previous(
        points, [SPEED, "leg"], where=first_second <= last_second
    )

    grid_time = timestamp_seconds("second")
    is_measured = grid_time == event_time
    weight = seconds_between(previous_time, grid_time) / seconds_between(
        previous_time, event_time
    )
    return intervals.withColumn(
        "second", explode(sequence(first_second, last_second))
    ).select(
        *TRACK_KEY,
        grid_time.alias("grid_time"),
        when(is_measured, speed)
        .otherwise(previous_speed + weight * (speed - previous_speed))
        .alias("speed"),
        is_measured.alias("measured"),
        when(is_measured, col("leg")).otherwise(col("previous.leg")).alias("leg"),
    )


def simplify(telemetry: DataFrame, tolerance_metres: float = 5.0) -> DataFrame:
    """Simplify each track to a polyline that stays within ``tolerance_metres`` of every dropped point."""
    points = track_points(telemetry, "x", "y").filter(is_finite("x") & is_finite("y"))
    return simplify_lines(points, TRACK_KEY, "event_time", tolerance_metres)


def smooth_sensors(telemetry: DataFrame, time_constant: float = 3.0) -> DataFrame:
    """Smooth speed and wind speed along each track as on-board displays do; ``time_constant`` is in seconds."""
    points = track_points(telemetry, SPEED, WIND_SPEED).filter(
        within_sensor_limits(SPEED, WIND_SPEED)
    )
    return TRACK_TIMELINE.damp(points, [SPEED, WIND_SPEED], time_constant).select(
        *TRACK_POINT_KEY,
        col(SPEED).alias("damped_speed"),
        col(WIND_SPEED).alias("damped_wind_speed"),
    )


def detect_close_encounters(
    telemetry: DataFrame, max_metres: float = 50.0
) -> DataFrame:
    """Find pairs of boats whose latest fixes in the same second are within ``max_metres``, across all races."""
    latest_fixes = (
        track_points(telemetry, LATITUDE, LONGITUDE)
        .filter(has_gps_fix())
        .groupBy(*TRACK_KEY, window_start("event_time").alias("window_start"))
        .agg(
            max_by(LATITUDE, "event_time").alias("latitude"),
            max_by(LONGITUDE, "event_time").alias("longitude"),
        )
    )
    return find_pairs_within_distance(
        latest_fixes, max_metres, same=["window_start"], party="boat"
    ).select(
        "window_start",
        col("a.boat").alias("boat_a"),
        col("a.race_number").alias("race_a"),
        col("b.boat").alias("boat_b"),
        col("b.race_number").alias("race_b"),
        "metres",
    )
