"""Audits of data that the jobs' permissive parsing and validation silently set to null or drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    json_object_keys,
    least,
    posexplode,
    when,
)

from foilwake.functions.columns import string_array_literal, all_not_null
from foilwake.functions.parsing import parse_epoch_nanos, parse_number, parse_time
from foilwake.functions.sailing import (
    is_valid_for_duel,
    is_valid_for_navigation,
    is_racing,
    within_sensor_limits,
    is_valid_position,
)
from foilwake.functions.times import seconds_between
from foilwake.functions.wire import to_iso_millis
from foilwake.schema import (
    FIELDS,
    HEADING,
    NUMERIC,
    SPEED,
    TIME,
    WIND_DIRECTION,
    WIND_SPEED,
)
from foilwake.sources.archive import samples
from foilwake.sources.events import select_members, string_value, with_json_members

_MISSING, _NULL, _EMPTY, _INVALID, _BARE, _QUOTED = range(6)
_FIELD_COUNTS = {
    "missing_count": [_MISSING],
    "null_count": [_NULL],
    "empty_count": [_EMPTY],
    "invalid_count": [_INVALID],
    "valid_count": [_BARE, _QUOTED],
    "quoted_count": [_QUOTED],
}


def audit_fields(messages: DataFrame) -> DataFrame:
    """Count the events in which each schema field is missing, null, empty, unparseable or valid.

    ``quoted_count`` is the number of valid values encoded as JSON strings.
    """
    field_names = [field.wire_name for field in FIELDS]
    member = col("member")
    field_index = col("place")
    field_name = get(string_array_literal(field_names), field_index)
    field_kind = get(string_array_literal(field.kind for field in FIELDS), field_index)
    outcome = (
        when(
            member.isNull(),
            when(array_contains("present", field_name), _NULL).otherwise(_MISSING),
        )
        .when(col("text") == "", _EMPTY)
        .when((field_kind == NUMERIC) & parse_number("text").isNull(), _INVALID)
        .when((field_kind == TIME) & parse_time("text").isNull(), _INVALID)
        .when(isnotnull(string_value(member)), _QUOTED)
        .otherwise(_BARE)
    )
    outcome_counts = (
        with_json_members(messages, field_names, mark_strings=True)
        .withColumn("present", json_object_keys("payload"))
        .select(
            "present",
            posexplode(when(isnotnull("members"), select_members(field_names))).alias(
                "place", "member"
            ),
        )
        .withColumn("text", coalesce(string_value(member), member))
        .groupBy("place", outcome.alias("outcome"))
        .count()
    )
    # Emit a row for every field, even when there are no events.
    all_fields = messages.sparkSession.range(len(FIELDS), numPartitions=1).selectExpr(
        "int(id) AS place"
    )
    return (
        outcome_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy(field_name.alias("field"))
        .agg(
            *(
                F.sum(
                    when(col("outcome").isin(outcomes), col("count")).otherwise(0)
                ).alias(column)
                for column, outcomes in _FIELD_COUNTS.items()
            )
        )
    )


def build_validation_report(telemetry: DataFrame) -> DataFrame:
    """Count, per boat, the samples that fail each validation rule and those that pass each job's full filter."""
    rules = {
        "no_time": all_not_null("event_time"),
        "bad_speed": within_sensor_limits(SPEED),
        "bad_heading": within_sensor_limits(HEADING),
        "bad_wind_speed": within_sensor_limits(WIND_SPEED),
        "bad_wind_direction": within_sensor_limits(WIND_DIRECTION),
        "bad_position": is_valid_position(),
        "no_race": all_not_null("race_number", "opponent"),
        "not_racing": is_racing(),
    }
    flags = {name: ~is_valid.eqNullSafe(True) for name, is_valid in rules.items()}
    flags |= {
        "navigation_ok": is_valid_for_navigation(),
        "duel_ok": is_valid_for_duel(),
    }
    return (
        samples(telemetry.withColumns(flags), "boat", *flags)
        .groupBy("boat")
        .agg(
            count("*").alias("samples"), *(count_if(name).alias(name) for name in flags)
        )
    )


def normalize_timestamps(telemetry: DataFrame) -> DataFrame:
    """Normalize each sample's three timestamps, select the preferred one and check that they agree.

    The order of precedence is typed timestamp, timestamp string, then epoch nanoseconds. Two or more
    non-null timestamps agree if they are less than a millisecond apart.
    """
    time_columns = ("event_time", "text_time", "nanos_time")
    parsed = samples(
        telemetry,
        "event_time",
        parse_time("timestamp_text").alias("text_time"),
        parse_epoch_nanos("tstamp").alias("nanos_time"),
    )
    is_comparable = sum(isnotnull(column).cast("int") for column in time_columns) > 1
    return parsed.select(
        "sample_id",
        "text_time",
        "nanos_time",
        coalesce(*time_columns).alias("best_time"),
        to_iso_millis(coalesce(*time_columns)).alias("iso_text"),
        when(
            is_comparable,
            seconds_between(least(*time_columns), greatest(*time_columns)) < 0.001,
        ).alias("clocks_agree"),
    )
