"""Match racing expressions and validation rules for the typed sample columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnotnull, when

from foilwake.functions.columns import all_non_empty, all_not_null
from foilwake.schema import (
    DUEL_TAGS,
    HEADING,
    LATITUDE,
    LONGITUDE,
    SPEED,
    WIND_DIRECTION,
    WIND_SPEED,
)

# Race phases in chronological order. Each phase's index is its leg code.
LEGS = (
    "prestart",
    "up1",
    "down1",
    "up2",
    "down2",
    "up3",
    "down3",
    "up4",
    "down4",
    "up5",
    "postrace",
)
UNKNOWN_LEG = -1
FIRST_LEG = LEGS.index("up1")
FINISHED = LEGS.index("postrace")

# Inclusive range of plausible readings for each sensor, in knots or degrees.
SENSOR_LIMITS = {
    SPEED: (0, 60),
    WIND_SPEED: (0, 60),
    HEADING: (0, 360),
    WIND_DIRECTION: (0, 360),
    LATITUDE: (-90, 90),
    LONGITUDE: (-180, 180),
    "twa": (-180, 180),
}

# Sensor columns whose values wrap around every 360 degrees.
ANGLE_COLUMNS = (HEADING, WIND_DIRECTION, LONGITUDE, "twa")


def leg_code() -> Column:
    """Return the sample's leg code, from 0 (prestart) to 10 (postrace), or -1 if unknown."""
    when_clauses = " ".join(
        f"WHEN '{leg}' THEN {code}" for code, leg in enumerate(LEGS)
    )
    return expr(f"CAST(CASE leg {when_clauses} ELSE {UNKNOWN_LEG} END AS BIGINT)")


def is_racing() -> Column:
    """Check that the leg is not null, prestart or postrace. Unrecognized legs count as racing."""
    return isnotnull("leg") & ~col("leg").isin(LEGS[0], LEGS[FINISHED])


def is_foiling() -> Column:
    """Check that the boat reports ``foiling`` (case-insensitive, without trimming). Never returns null."""
    return expr(r"coalesce(foiling RLIKE r'^(?i)foiling\z', false)")


def within_sensor_limits(*sensors: str) -> Column:
    """Check that all the given sensors' readings are in range. Null and NaN never pass."""
    return expr(
        " AND ".join(
            "{0} >= {1} AND {0} <= {2}".format(name, *SENSOR_LIMITS[name])
            for name in sensors
        )
    )


def valid_reading_or_null(sensor: str) -> Column:
    """Return the sensor reading, or null if it is out of range."""
    return when(within_sensor_limits(sensor), col(sensor))


def is_valid_position() -> Column:
    """Check that latitude and longitude are in range."""
    return within_sensor_limits(LATITUDE, LONGITUDE)


def has_gps_fix() -> Column:
    """Check for a valid position other than (0, 0), which GPS receivers report when they have no fix."""
    return is_valid_position() & ((col(LATITUDE) != 0) | (col(LONGITUDE) != 0))


def is_valid_for_navigation() -> Column:
    """Check the validated navigation job's requirements: a boat, an event time and four in-range readings."""
    return (
        all_non_empty("boat")
        & all_not_null("event_time")
        & within_sensor_limits(SPEED, HEADING, WIND_SPEED, WIND_DIRECTION)
    )


def is_valid_for_duel() -> Column:
    """Check the duel job's requirements: a non-null boat, race and opponent, and a valid position."""
    return all_not_null(*DUEL_TAGS) & is_valid_position()
