"""Geospatial distance and angle calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, pmod, radians, sin, sqrt

from foilwake.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_METRES = 6_371_000.0
KNOTS_PER_METRE_PER_SECOND = 3600 / 1852


def haversine_metres(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the haversine distance in metres between two positions given in degrees."""
    sin_half_dlat = sin(radians(as_column(lat_b) - as_column(lat_a)) / 2)
    sin_half_dlon = sin(radians(as_column(lon_b) - as_column(lon_a)) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_METRES * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def to_ecef(
    latitude: ColumnOrName, longitude: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Convert a position to spherical ECEF coordinates in metres, avoiding date line and pole discontinuities."""
    lat = radians(latitude)
    lon = radians(longitude)
    xy_radius = EARTH_RADIUS_METRES * cos(lat)
    return xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_METRES * sin(lat)


def signed_angle(degrees: Column) -> Column:
    """Normalize an angle to the range [-180, 180) degrees."""
    return pmod(degrees + 180, 360) - 180
