"""Telemetry field definitions and schemas for the other record types."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

TEXT, NUMERIC, TIME = "text", "numeric", "time"

_SQL_TYPES = {TEXT: "string", NUMERIC: "double", TIME: "timestamp"}
_COLUMN_RENAMES = {"time": "event_time", "timestamp": "timestamp_text"}


class Field(NamedTuple):
    """A field definition: its name in JSON events and CSV headers, and its data type."""

    wire_name: str
    kind: str

    @property
    def column(self) -> str:
        """The field's column name in typed tables."""
        return _COLUMN_RENAMES.get(self.wire_name, self.wire_name.lower())


# Fields sent and logged by the boats, in wire format order.
FIELDS = (
    Field("asset_id", TEXT),
    Field("timestamp", TEXT),
    Field("source", TEXT),
    Field("heading_value", NUMERIC),
    Field("gnss_position_altitude", NUMERIC),
    Field("gnss_position_latitude", NUMERIC),
    Field("gnss_position_longitude", NUMERIC),
    Field("speed_over_ground_value", NUMERIC),
    Field("course_over_ground_value", NUMERIC),
    Field("true_wind_direction_value", NUMERIC),
    Field("true_wind_speed_value", NUMERIC),
    Field("time", TIME),
    Field("tstamp", TEXT),
    Field("boat", TEXT),
    Field("TWA", NUMERIC),
    Field("TWAvalue", NUMERIC),
    Field("race_course_course_axis", NUMERIC),
    Field("CWA", NUMERIC),
    Field("CWAvalue", NUMERIC),
    Field("VMG", NUMERIC),
    Field("VMC", NUMERIC),
    Field("X", NUMERIC),
    Field("Y", NUMERIC),
    Field("Yrolling", TEXT),
    Field("duration", NUMERIC),
    Field("time_to_prev", NUMERIC),
    Field("distance_to_prev", NUMERIC),
    Field("speed_over_ground_calculated", NUMERIC),
    Field("status", TEXT),
    Field("foiling", TEXT),
    Field("direction", TEXT),
    Field("bord", TEXT),
    Field("class", TEXT),
    Field("turn", TEXT),
    Field("tack", TEXT),
    Field("gybe", TEXT),
    Field("maneuver", TEXT),
    Field("distance_to_start", NUMERIC),
    Field("distance_derivative", NUMERIC),
    Field("time_to_tack", NUMERIC),
    Field("time_to_gybe", NUMERIC),
    Field("time_to_turn", NUMERIC),
    Field("cumulative_VMG", NUMERIC),
    Field("leg", TEXT),
    Field("Ydist", NUMERIC),
    Field("race_number", TEXT),
    Field("opponent", TEXT),
)

COLUMNS = tuple(field.column for field in FIELDS)
NUMERIC_COLUMNS = tuple(field.column for field in FIELDS if field.kind == NUMERIC)
TEXT_COLUMNS = tuple(field.column for field in FIELDS if field.kind == TEXT)

SPEED = "speed_over_ground_value"
HEADING = "heading_value"
WIND_SPEED = "true_wind_speed_value"
WIND_DIRECTION = "true_wind_direction_value"
LATITUDE = "gnss_position_latitude"
LONGITUDE = "gnss_position_longitude"

DUEL_TAGS = ("boat", "race_number", "opponent")
METRIC_LABELS = (
    "job",
    "instance",
    "topic",
    "host",
    "cpu",
    "output",
    "operator_name",
    "request_type",
)

SAMPLE_SCHEMA = ", ".join(
    f"{field.column} {_SQL_TYPES[field.kind]}" for field in FIELDS
)
TELEMETRY_SCHEMA = f"sample_id bigint, ingest_time timestamp, {SAMPLE_SCHEMA}"
MESSAGE_SCHEMA = (
    "message_id bigint, topic string, ingest_time timestamp, payload string"
)
LOG_LINE_SCHEMA = "file_path string, line_no bigint, line_text string"
POINT_SCHEMA = (
    "measurement string, boat string, race_number string, opponent string, "
    "point_time timestamp, field string, value double"
)
POINT_WRITE_SCHEMA = f"write_id bigint, {POINT_SCHEMA}"
METRIC_SERIES_SCHEMA = ", ".join(
    f"{name} string" for name in ("metric", *METRIC_LABELS)
)
METRIC_SCHEMA = f"{METRIC_SERIES_SCHEMA}, ts timestamp, value double"

_FIELDS_BY_COLUMN = {field.column: field for field in FIELDS}


def get_fields(columns: Iterable[str]) -> list[Field]:
    """Return the field definitions for the given column names, deduplicated and in input order."""
    return [_FIELDS_BY_COLUMN[column] for column in dict.fromkeys(columns)]
