"""Convert result messages to points for the dashboards. A point is one timestamped value in a tagged series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_keys,
    max_by,
    nullif,
    octet_length,
    transform_values,
    try_element_at,
    when,
)

from foilwake.functions.columns import is_finite
from foilwake.functions.display import map_lookup
from foilwake.functions.parsing import parse_rfc3339
from foilwake.operators.projection import with_columns_once
from foilwake.schema import DUEL_TAGS
from foilwake.sources.events import string_value, with_json_members
from foilwake.sources.tables import last_per_key

# Result topics and the measurement each maps to in the store.
NAVIGATION_TOPIC = "boat_data_navigation"
DUEL_TOPIC = "boat_race_data"
NAVIGATION, DUEL = "navigazione", "BoatvsBoat"
MEASUREMENTS = {NAVIGATION_TOPIC: NAVIGATION, DUEL_TOPIC: DUEL}

MAX_PAYLOAD_BYTES = 1_000_000

# Reasons the store may reject a message.
_TOO_LARGE = "too_large"
_NOT_AN_OBJECT = "not_an_object"
_NO_TIMESTAMP = "no_timestamp"
REJECTION_REASONS = (_TOO_LARGE, _NOT_AN_OBJECT, _NO_TIMESTAMP)

# Numeric fields of the navigation and duel result messages.
NAVIGATION_FIELDS = (
    "avg_speed",
    "avg_vmg",
    "avg_heading",
    "avg_true_wind_direction",
    "avg_true_wind_speed",
    "is_foiling",
    "leg",
)
DUEL_FIELDS = (
    "avg_speed",
    "avg_vmg",
    "avg_vmc",
    "avg_heading",
    "avg_true_wind_direction",
    "avg_true_wind_speed",
    "avg_twa",
    "avg_cwa",
    "latitude",
    "longitude",
    "avg_latitude",
    "avg_longitude",
    "is_foiling",
    "leg_number",
    "distance_to_start",
    "distance_covered",
)

POINT_KEY = ("measurement", *DUEL_TAGS, "point_time", "field")


def get_latest_points(writes: DataFrame) -> DataFrame:
    """Return the latest finite value for each point, with its ``write_id``."""
    return (
        writes.filter(is_finite("value"))
        .groupBy(*POINT_KEY)
        .agg(
            max_by("value", "write_id").alias("value"),
            F.max("write_id").alias("write_id"),
        )
    )


def parse_result_messages(messages: DataFrame) -> DataFrame:
    """Parse result topic messages, adding ``members``, ``point_time`` and ``refusal`` (the rejection reason, if any)."""
    is_too_large = octet_length("payload") > MAX_PAYLOAD_BYTES
    size_checked = messages.filter(col("topic").isin(*MEASUREMENTS)).withColumns(
        {"too_large": is_too_large, "payload": when(~is_too_large, col("payload"))}
    )
    parsed = with_json_members(size_checked, mark_strings=True)
    timestamped = with_columns_once(
        parsed, {"point_time": parse_rfc3339(get_string_member("timestamp"))}
    )
    rejection_reason = (
        when(col("too_large"), _TOO_LARGE)
        .when(isnull("members"), _NOT_AN_OBJECT)
        .when(isnull("point_time"), _NO_TIMESTAMP)
    )
    return timestamped.withColumn("refusal", rejection_reason).drop("too_large")


def point_writes(
    messages: DataFrame, *passthrough_cols: str, last_by: str | None = None
) -> DataFrame:
    """Return one write per numeric JSON member, with the message ID as ``write_id``, plus ``passthrough_cols``.

    Messages that are oversized, malformed or lack a valid timestamp are dropped. There is no fixed schema, so
    a new numeric member becomes a new field; strings never do, even numeric ones.

    If ``last_by`` names a passthrough column, messages with identical point keys are deduplicated to the last by that column.
    """
    is_duel = col("topic") == DUEL_TOPIC

    def parse_numeric_field(field: Column, raw_value: Column) -> Column:
        is_tag = (field == "boat") | (is_duel & field.isin(*DUEL_TAGS))
        is_number = (raw_value >= "-") & (raw_value < ":")
        return when(is_number & ~is_tag, raw_value.try_cast("double"))

    tagged_messages = (
        parse_result_messages(messages)
        .filter(isnotnull("point_time"))
        .select(
            col("message_id").alias("write_id"),
            map_lookup("topic", MEASUREMENTS).alias("measurement"),
            get_string_member("boat").alias("boat"),
            *(
                when(is_duel, get_string_member(tag)).alias(tag)
                for tag in ("race_number", "opponent")
            ),
            "point_time",
            map_filter(
                transform_values("members", parse_numeric_field),
                lambda _, value: is_finite(value),
            ).alias("numbers"),
            *passthrough_cols,
        )
    )
    if last_by:
        dedup_key = ("point_time", *DUEL_TAGS, "measurement", "fields")
        tagged_messages = last_per_key(
            tagged_messages.withColumn("fields", map_keys("numbers")),
            dedup_key,
            last_by,
        )
    # With a plain explode, Spark would infer a filter on ``numbers`` and parse the payload two more times.
    writes = tagged_messages.select(
        "*", explode_outer("numbers").alias("field", "value")
    )
    return writes.filter(isnotnull("value")).select(
        "write_id", *POINT_KEY, "value", *passthrough_cols
    )


def get_string_member(name: str) -> Column:
    """Return the named member of a parsed message if it is a non-empty string, otherwise null."""
    return nullif(string_value(try_element_at("members", lit(name))), lit(""))
