"""Heading and wind aggregations over the race areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    avg,
    col,
    cos,
    count,
    count_distinct,
    degrees,
    floor,
    hypot,
    inline,
    least,
    lit,
    pmod,
    radians,
    sin,
    struct,
    when,
)

from foilwake.functions.columns import all_not_null
from foilwake.functions.sailing import (
    has_gps_fix,
    within_sensor_limits,
    valid_reading_or_null,
)
from foilwake.functions.times import window_start
from foilwake.schema import HEADING, LATITUDE, LONGITUDE, WIND_DIRECTION, WIND_SPEED
from foilwake.sources.archive import TRACK_KEY, samples, track_points

DIRECTIONS = (HEADING, WIND_DIRECTION)

# Below this mean resultant length, the readings cancel out and the circular mean is undefined.
_MIN_RESULTANT_LENGTH = 1e-9


def compute_direction_means(telemetry: DataFrame, window_seconds: int = 1) -> DataFrame:
    """Compute arithmetic and circular means of heading and wind direction per track and window.

    The arithmetic mean of 359 and 1 is 180; the circular mean is 0. ``steadiness`` is the mean
    resultant length: 1 if all readings agree and 0 if they cancel out.
    """

    def aggregate_direction(field: str) -> Column:
        return struct(
            lit(field).alias("field"),
            count(field).alias("readings"),
            avg(field).alias("arithmetic_mean"),
            avg(sin(radians(field))).alias("east"),
            avg(cos(radians(field))).alias("north"),
        )

    resultant_length = hypot("east", "north")
    has_direction = resultant_length >= _MIN_RESULTANT_LENGTH
    bearing = F.round(pmod(degrees(atan2("east", "north")), 360), 4) % 360
    return (
        track_points(
            telemetry, **{field: valid_reading_or_null(field) for field in DIRECTIONS}
        )
        .groupBy(
            *TRACK_KEY, window_start("event_time", window_seconds).alias("window_start")
        )
        .agg(array(*map(aggregate_direction, DIRECTIONS)).alias("fields"))
        .select("*", inline("fields"))
        .filter(col("readings") > 0)
        .select(
            *TRACK_KEY,
            "field",
            "window_start",
            "readings",
            "arithmetic_mean",
            when(has_direction, bearing).alias("circular_mean"),
            when(has_direction, least(resultant_length, lit(1.0)))
            .otherwise(0.0)
            .alias("steadiness"),
        )
    )


def compute_wind_field(
    telemetry: DataFrame, cells_per_degree: int = 512, window_seconds: int = 300
) -> DataFrame:
    """Aggregate wind speed by grid cell and window across all boats, whether racing or practising."""
    grid_columns = {
        "window_start": window_start("event_time", window_seconds),
        "lat_cell": floor(col(LATITUDE) * cells_per_degree),
        "lon_cell": floor(col(LONGITUDE) * cells_per_degree),
    }
    valid_samples = telemetry.filter(
        all_not_null("event_time") & has_gps_fix() & within_sensor_limits(WIND_SPEED)
    )
    return (
        samples(
            valid_samples.withColumns(grid_columns), *grid_columns, "boat", WIND_SPEED
        )
        .groupBy(*grid_columns)
        .agg(
            count("*").alias("samples"),
            count_distinct("boat").alias("boats"),
            avg(WIND_SPEED).alias("avg_wind_speed"),
            F.min(WIND_SPEED).alias("min_wind_speed"),
            F.max(WIND_SPEED).alias("max_wind_speed"),
        )
    )
