"""Detect faulty sensors whose readings still pass the range checks.

Each sensor is compared with a *reference value*, the same quantity derived from other sensors: speed
from the distance between GPS fixes, heading from the course over ground, wind direction from that
course and the wind angle, and position from the previous fix, speed and course. Wind speed has no
onboard reference, so it is compared with the other boats in the race or the race's median wind,
whichever is closer. Baselines for the offset from the reference and the change from the previous
reading are estimated per boat, using quantiles so that faults do not skew them. There are three fault types:

* ``stuck``: the reading repeats for longer than its baseline repeat rate can explain;
* ``drift``: the reading deviates from its reference for a sustained period;
* ``jump``: the reading changes far more abruptly than usual, with no matching change in its reference.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    count_if,
    greatest,
    hypot,
    lag,
    least,
    lit,
    percentile_approx,
    posexplode,
    positive,
    radians,
    sin,
    struct,
    try_divide,
    when,
)

from foilwake.functions.columns import finite_or_null, all_not_null
from foilwake.functions.display import map_lookup
from foilwake.functions.geo import (
    EARTH_RADIUS_METRES,
    KNOTS_PER_METRE_PER_SECOND,
    signed_angle,
)
from foilwake.functions.sailing import has_gps_fix, valid_reading_or_null
from foilwake.functions.times import seconds_between, window_start
from foilwake.operators.blocks import BLOCK_COLUMN
from foilwake.operators.lookup import Lookup
from foilwake.operators.timeline import Timeline
from foilwake.schema import (
    HEADING,
    LATITUDE,
    LONGITUDE,
    SPEED,
    WIND_DIRECTION,
    WIND_SPEED,
)
from foilwake.session import materialize
from foilwake.sources.archive import (
    TRACK_POINT_KEY,
    TRACK_KEY,
    TRACK_TIMELINE,
    track_points,
)

_COURSE = "course_over_ground_value"
_CALCULATED_SPEED = "speed_over_ground_calculated"
POSITION = "position"

# Monitored sensors and their tolerances. Smaller deviations are never faults, however stable the sensor is. Position
# deviation is the difference, in knots, between the observed velocity and that implied by speed and course.
SENSORS = {
    SPEED: 1.0,
    HEADING: 5.0,
    WIND_DIRECTION: 5.0,
    WIND_SPEED: 2.0,
    POSITION: 2.0,
}

MAX_GAP_SECONDS = 2
MIN_FAULT_SECONDS = 2
STUCK_PROBABILITY_THRESHOLD = 1e-6
DRIFT_SPREAD_FACTOR = 2
JUMP_FACTOR = 6

_FAULT_TYPES = ("stuck", "jump", "drift")
_STUCK, _JUMP, _DRIFT = range(len(_FAULT_TYPES))
_SENSOR_TIMELINE = Timeline(
    (*TRACK_KEY, "sensor"), "event_time", TRACK_TIMELINE.block_seconds
)


def detect_sensor_faults(telemetry: DataFrame) -> DataFrame:
    """Return one row per sensor fault on a track, with its time range and point count.

    ``deviation`` is the jump size or, for other faults, the maximum deviation from the reference, in
    the sensor's own unit. It is null for a stuck sensor with no reference value.
    """
    readings = _extract_sensor_readings(telemetry)
    readings_with_baselines = Lookup(
        _compute_sensor_baselines(readings), ["boat", "sensor"]
    ).attach(readings, spread_by="event_time")

    offset_deviation = F.abs(col("offset") - col("usual_offset"))
    is_jump = col("step") > col("step_limit")
    fault = (
        when(col("repeats"), _STUCK)
        .when(is_jump, _JUMP)
        .when(offset_deviation > col("offset_limit"), _DRIFT)
    )
    fault_intervals = _SENSOR_TIMELINE.runs(
        readings_with_baselines.select(
            *TRACK_POINT_KEY,
            "sensor",
            "repeat_rate",
            fault.alias("fault"),
            "step",
            offset_deviation.alias("departure"),
        ),
        state=col("fault"),
        max_gap_seconds=MAX_GAP_SECONDS,
        deviation=(
            F.max,
            when(col("fault") == _JUMP, col("step")).otherwise(col("departure")),
        ),
        repeat_rate=(F.max, "repeat_rate"),
    )
    state = col("state")
    is_sustained = seconds_between("start_time", "end_time") >= MIN_FAULT_SECONDS
    is_improbable = col("repeat_rate") ** col("points") < STUCK_PROBABILITY_THRESHOLD
    return fault_intervals.filter(
        (state == _JUMP) | (is_sustained & ((state == _DRIFT) | is_improbable))
    ).select(
        *TRACK_KEY,
        map_lookup("sensor", dict(enumerate(SENSORS))).alias("sensor"),
        map_lookup(state, dict(enumerate(_FAULT_TYPES))).alias("fault"),
        "start_time",
        "end_time",
        "points",
        "deviation",
    )


def _extract_sensor_readings(telemetry: DataFrame) -> DataFrame:
    """Return one row per point and valid reading, with its reference ``offset``, ``step`` and ``repeats`` flag."""
    sensor_features = {
        SPEED: _scalar_sensor_features(SPEED, lambda point: point[_CALCULATED_SPEED]),
        HEADING: _scalar_sensor_features(
            HEADING, lambda point: point[_COURSE], signed_angle
        ),
        WIND_DIRECTION: _scalar_sensor_features(
            WIND_DIRECTION,
            lambda point: finite_or_null(point[_COURSE] + point["twa"]),
            signed_angle,
        ),
        WIND_SPEED: _scalar_sensor_features(
            WIND_SPEED, lambda _: lit(None).cast("double")
        ).withField("offset", _wind_offset()),
        POSITION: _position_features(),
    }
    points = _build_point_context(telemetry)
    median_winds = points.groupBy("race_number").agg(
        percentile_approx(f"now.{WIND_SPEED}", 0.5).alias("usual_wind")
    )
    return (
        Lookup(median_winds, ["race_number"])
        .attach(points, spread_by="event_time")
        .select(
            *TRACK_POINT_KEY,
            posexplode(array(*(sensor_features[name] for name in SENSORS))).alias(
                "sensor", "evidence"
            ),
        )
        .filter(all_not_null("evidence"))
        .select(*TRACK_POINT_KEY, "sensor", "evidence.*")
    )


def _build_point_context(telemetry: DataFrame) -> DataFrame:
    """Return current (``now``) and previous (``before``) values, and other boats' mean wind that second (``rivals``)."""
    values = {
        name: valid_reading_or_null(name)
        for name in (SPEED, HEADING, WIND_DIRECTION, WIND_SPEED)
    }
    values |= {
        name: finite_or_null(name) for name in (_CALCULATED_SPEED, _COURSE, "twa")
    }
    values |= {name: when(has_gps_fix(), col(name)) for name in (LATITUDE, LONGITUDE)}
    points = track_points(telemetry, **values).select(
        *TRACK_POINT_KEY, struct("event_time", *values).alias("now")
    )

    def get_previous_point(window: WindowSpec) -> dict[str, Column]:
        within_max_gap = (
            seconds_between(lag("event_time").over(window), "event_time")
            <= MAX_GAP_SECONDS
        )
        return {"before": when(within_max_gap, lag("now").over(window))}

    partition_keys = ("second", "race_number")

    def aggregate_opponent_wind(agg_func: Callable[[str], Column]) -> Column:
        wind_agg = agg_func(f"now.{WIND_SPEED}")
        own_boat_agg = coalesce(
            wind_agg.over(Window.partitionBy(*partition_keys, "boat")), lit(0)
        )
        return wind_agg.over(Window.partitionBy(*partition_keys)) - own_boat_agg

    lagged_points = TRACK_TIMELINE.with_surroundings(
        points, get_previous_point, MAX_GAP_SECONDS
    ).drop(BLOCK_COLUMN)
    lagged_points = lagged_points.withColumn(
        "second", window_start("event_time")
    ).repartition(*partition_keys)
    return materialize(
        lagged_points.withColumn(
            "rivals",
            try_divide(aggregate_opponent_wind(F.sum), aggregate_opponent_wind(count)),
        )
    )


def _scalar_sensor_features(
    name: str,
    get_reference: Callable[[Column], Column],
    wrap: Callable[[Column], Column] = positive,
) -> Column:
    """Build fault features for a scalar sensor. For angles, ``wrap`` maps a difference to the shortest signed angle."""
    current, previous = col("now"), col("before")
    delta = wrap(current[name] - previous[name])
    reference_delta = wrap(get_reference(current) - get_reference(previous))
    return _build_feature_struct(
        all_not_null(current[name]),
        offset=wrap(current[name] - get_reference(current)),
        # Take the smaller value so that neither a real turn nor a glitch in the reference counts as a jump.
        step=least(F.abs(delta), F.abs(wrap(delta - reference_delta))),
        repeats=(delta == 0) & ~reference_delta.eqNullSafe(0),
    )


def _wind_offset() -> Column:
    """Return the wind speed offset from the other boats' mean or the race median, whichever is closer.

    A gust also affects the other boats, and a fault on another boat leaves the median intact, so
    only a deviation from both indicates a fault.
    """
    opponent_offset, median_offset = (
        col("now")[WIND_SPEED] - col(name) for name in ("rivals", "usual_wind")
    )
    return when(F.abs(median_offset) < F.abs(opponent_offset), median_offset).otherwise(
        opponent_offset
    )


def _position_features() -> Column:
    """Build fault features for position.

    Only cross-track motion counts as an offset, since along-track error could also be a speed sensor fault.
    """
    current, previous = col("now"), col("before")
    to_knots = (
        EARTH_RADIUS_METRES
        * KNOTS_PER_METRE_PER_SECOND
        / seconds_between(previous.event_time, current.event_time)
    )
    north = radians(current[LATITUDE] - previous[LATITUDE]) * to_knots
    east = (
        radians(signed_angle(current[LONGITUDE] - previous[LONGITUDE]))
        * cos(radians(current[LATITUDE]))
        * to_knots
    )
    course = radians(current[_COURSE])
    along_track = north * cos(course) + east * sin(course)
    cross_track = east * cos(course) - north * sin(course)
    is_unchanged = (current[LATITUDE] == previous[LATITUDE]) & (
        current[LONGITUDE] == previous[LONGITUDE]
    )
    return _build_feature_struct(
        all_not_null(current[LATITUDE]),
        offset=cross_track,
        step=hypot(along_track - current[SPEED], cross_track),
        repeats=is_unchanged & (current[SPEED] > SENSORS[POSITION]),
    )


def _build_feature_struct(has_reading: Column, **features: Column) -> Column:
    return when(
        has_reading, struct(*(value.alias(name) for name, value in features.items()))
    )


def _compute_sensor_baselines(readings: DataFrame) -> DataFrame:
    """Compute the median offset, offset and step thresholds, and repeat rate per boat and sensor."""
    sensor_stats = readings.groupBy("boat", "sensor").agg(
        percentile_approx("offset", [0.2, 0.5, 0.8], 1000).alias("offsets"),
        percentile_approx(when(~col("repeats"), col("step")), 0.95, 1000).alias(
            "large_step"
        ),
        ((count_if("repeats") + 1) / (count("repeats") + 2)).alias("repeat_rate"),
    )
    tolerance = map_lookup("sensor", dict(enumerate(SENSORS.values())))
    p20, median, p80 = (col("offsets")[index] for index in range(3))
    return sensor_stats.select(
        "boat",
        "sensor",
        median.alias("usual_offset"),
        greatest(DRIFT_SPREAD_FACTOR * (p80 - p20), tolerance).alias("offset_limit"),
        greatest(JUMP_FACTOR * col("large_step"), tolerance).alias("step_limit"),
        # Cap the repeat rate so that a permanently stuck sensor is still flagged.
        least("repeat_rate", lit(0.9)).alias("repeat_rate"),
    )
