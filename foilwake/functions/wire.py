"""Serialization helpers for outgoing messages."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import array, btrim, isnotnull, lit, struct, to_json, when

from foilwake.functions.columns import ColumnOrName

# ISO-8601 in UTC. Event timestamps use milliseconds; results preserve their inputs' microsecond precision.
_TIMESTAMP_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}
_MESSAGE_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def to_json_message(cols: Iterable[ColumnOrName]) -> Column:
    """Serialize the columns as a JSON object with explicit nulls and ISO-8601 UTC timestamps."""
    return to_json(struct(*cols), _MESSAGE_JSON_OPTIONS)


def to_iso_millis(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO-8601 truncated to milliseconds, e.g. ``2026-05-04T12:00:00.000Z``.

    Uses ``to_json`` because, unlike ``date_format``, it accepts an explicit time zone.
    """
    return when(
        isnotnull(timestamp),
        btrim(to_json(array(timestamp), _TIMESTAMP_JSON_OPTIONS), lit('["]')),
    )


def format_timestamp(timestamp: datetime) -> str:
    """Format a Python datetime the same way as :func:`to_iso_millis`."""
    return (
        timestamp.astimezone(timezone.utc)
        .isoformat(timespec="milliseconds")
        .replace("+00:00", "Z")
    )
