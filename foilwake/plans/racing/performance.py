"""Boat performance metrics: maneuvers, foiling runs, speed polars and sustained speed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    floor,
    lit,
    max_by,
    rint,
    struct,
    try_divide,
    unix_micros,
    when,
)

from foilwake.functions.columns import finite_or_null, all_non_empty, all_not_null
from foilwake.functions.display import map_lookup
from foilwake.functions.sailing import (
    is_foiling,
    is_racing,
    within_sensor_limits,
    valid_reading_or_null,
)
from foilwake.functions.times import MICROS_PER_SECOND, seconds_between
from foilwake.operators.statistics import describe
from foilwake.operators.timeline import sum_between
from foilwake.schema import SPEED, WIND_SPEED
from foilwake.sources.archive import TRACK_KEY, TRACK_TIMELINE, track_points

MANEUVERS = ("tack", "gybe")

# A longer gap in a track ends a maneuver or foiling run, since the state during the gap is unknown.
MAX_GAP_SECONDS = 2


def compute_maneuver_losses(
    telemetry: DataFrame, context_seconds: int = 5
) -> DataFrame:
    """Return each tack and gybe with its mean entry speed, minimum speed and mean exit speed."""
    context_micros = context_seconds * MICROS_PER_SECOND
    speed = col("speed")

    def mean_speed(window: WindowSpec, start_offset: int, end_offset: int) -> Column:
        reading_count = sum_between(
            speed.isNotNull().cast("int"), window, start_offset, end_offset
        )
        return try_divide(
            sum_between(speed, window, start_offset, end_offset), reading_count
        )

    def compute_context_speeds(window: WindowSpec) -> dict[str, Column]:
        return {
            "before": mean_speed(window, -context_micros, -1),
            "after": mean_speed(window, 1, context_micros),
        }

    points = track_points(
        telemetry,
        maneuver=map_lookup(
            "maneuver", {name: code for code, name in enumerate(MANEUVERS)}
        ),
        speed=valid_reading_or_null(SPEED),
        foiling=is_foiling(),
    )
    maneuvers = TRACK_TIMELINE.runs(
        TRACK_TIMELINE.with_surroundings(
            points, compute_context_speeds, context_seconds, context_seconds
        ),
        state=col("maneuver"),
        max_gap_seconds=MAX_GAP_SECONDS,
        first=(F.min, struct("event_time", "before")),
        last=(F.max, struct("event_time", "after")),
        min_speed=(F.min, speed),
        stayed_foiling=(bool_and, "foiling"),
    )
    return maneuvers.select(
        *TRACK_KEY,
        map_lookup("state", dict(enumerate(MANEUVERS))).alias("maneuver"),
        "start_time",
        "end_time",
        "points",
        col("first.before").alias("entry_speed"),
        "min_speed",
        col("last.after").alias("exit_speed"),
        "stayed_foiling",
    )


def detect_foiling_runs(telemetry: DataFrame) -> DataFrame:
    """Find continuous foiling runs, ignoring points with no foiling state.

    ``touchdown`` is true if a non-foiling point follows the run within ``MAX_GAP_SECONDS``, and false
    if the run ends at a data gap or at the end of the track.
    """
    points = track_points(
        telemetry,
        foiling=when(all_non_empty("foiling"), is_foiling()),
        speed=valid_reading_or_null(SPEED),
        distance=finite_or_null("distance_to_prev"),
    )
    foiling_runs = TRACK_TIMELINE.runs(
        points.filter(all_not_null("foiling")),
        state=when(col("foiling"), True),
        max_gap_seconds=MAX_GAP_SECONDS,
        distance=(F.sum, "distance"),
        max_speed=(F.max, "speed"),
    )
    return foiling_runs.select(
        *TRACK_KEY,
        "start_time",
        "end_time",
        "points",
        finite_or_null(coalesce("distance", lit(0.0))).alias("distance_covered"),
        "max_speed",
        (seconds_between("end_time", "next_time") <= MAX_GAP_SECONDS)
        .eqNullSafe(True)
        .alias("touchdown"),
    )


def speed_polar(
    telemetry: DataFrame,
    wind_step: int = 2,
    angle_step: int = 10,
    target_quantile: float = 0.9,
) -> DataFrame:
    """Compute mean speed and target speed (an exact quantile) per boat, wind speed bin and wind angle bin."""
    wind_angle = F.abs(coalesce(finite_or_null("twavalue"), col("twa")))
    is_valid = (
        is_racing() & within_sensor_limits(SPEED, WIND_SPEED) & (wind_angle <= 180)
    )
    points = track_points(
        telemetry,
        SPEED,
        wind_bin=when(is_valid, floor(col(WIND_SPEED) / wind_step) * wind_step),
        angle_bin=when(is_valid, floor(wind_angle / angle_step) * angle_step),
    )
    group_keys = ("boat", "wind_bin", "angle_bin")
    return describe(
        points.filter(all_not_null("wind_bin")),
        group_keys,
        col(SPEED),
        {"target_speed": target_quantile},
    ).select(
        *group_keys,
        col("value_count").alias("points"),
        col("mean_value").alias("avg_speed"),
        "target_speed",
    )


def compute_best_sustained_speed(
    telemetry: DataFrame, window_seconds: int = 10
) -> DataFrame:
    """Compute each track's highest mean speed over a trailing window, along with its peak speed.

    A window qualifies if it averages at least one point per second and has a point in its first second.
    Mean speeds are compared to nine decimal places, and ties go to the earliest window.
    """
    start_offset = 1 - window_seconds * MICROS_PER_SECOND

    def compute_sustained_speed(window: WindowSpec) -> dict[str, Column]:
        point_count = sum_between(lit(1), window, start_offset, 0)
        first_second_count = sum_between(
            lit(1), window, start_offset, (1 - window_seconds) * MICROS_PER_SECOND
        )
        mean_speed = sum_between(col(SPEED), window, start_offset, 0) / point_count
        return {
            "sustained": when(
                (point_count >= window_seconds) & (first_second_count > 0), mean_speed
            )
        }

    best_speed = F.max("sustained")
    peak_speed = F.max(SPEED)
    ranking_key = struct(rint(col("sustained") * 1e9), -unix_micros("event_time"))
    return (
        TRACK_TIMELINE.with_surroundings(
            track_points(telemetry, SPEED).filter(within_sensor_limits(SPEED)),
            compute_sustained_speed,
            window_seconds,
        )
        .groupBy(*TRACK_KEY)
        .agg(
            count("sustained").alias("spans"),
            # Cap at the peak speed: floating-point error can push the mean of identical readings above it.
            when(best_speed > peak_speed, peak_speed)
            .otherwise(best_speed)
            .alias("best_speed"),
            max_by("event_time", when(all_not_null("sustained"), ranking_key)).alias(
                "end_time"
            ),
            peak_speed.alias("peak_speed"),
        )
    )
