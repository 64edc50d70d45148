"""Tests for payload decoding and topic reads and writes. The malformed payloads are synthetic."""

import pytest
from pyspark.sql.functions import col, encode, lit

from foilwake.plans.dashboards.points import (
    NAVIGATION_TOPIC,
    parse_result_messages,
    point_writes,
)
from foilwake.plans.quality.audits import audit_fields
from foilwake.plans.windows import DUEL_INPUTS, duels
from foilwake.schema import MESSAGE_SCHEMA
from foilwake.sources.events import decode_events
from foilwake.sources.topics import (
    JsonLines,
    KafkaTopic,
    RecordFolder,
    to_messages,
    read_results,
    resolve_topic,
)
from tests.awkward import MALFORMED_PAYLOADS
from tests.builders import NOON, at, make_df, collect_dicts, collect_sorted_tuples

CONNECTOR_SCHEMA = (
    "partition bigint, offset bigint, topic string, timestamp timestamp, value string"
)


def decode_payloads(spark, payloads, *columns):
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        ({"message_id": i, "payload": text} for i, text in enumerate(payloads)),
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(
            decode_events(messages_df, columns), "message_id", *columns
        )
    ]


def test_string_and_typed_json_values_decode_to_same_event(spark):
    payloads = [
        '{"VMC": "12.5", "turn": "true", "X": ""}',
        '{"VMC": 12.5, "turn": true, "X": null}',
    ]
    assert (
        decode_payloads(spark, payloads, "vmc", "turn", "x")
        == [(12.5, "true", None)] * 2
    )


def test_invalid_field_decodes_to_null_without_affecting_other_fields(spark):
    payload = '{"VMC": "n/a", "VMG": {"value": 1}, "X": true, "time": 5, "Y": 2, "boat": "AUK"}'
    assert decode_payloads(
        spark, [payload], "vmc", "vmg", "x", "event_time", "y", "boat"
    ) == [(None,) * 4 + (2.0, "AUK")]


def test_drops_payloads_that_are_not_a_single_json_object(spark):
    payloads = [
        *MALFORMED_PAYLOADS,
        '{"X": NaN}',
        '{"boat": "A",}',
        '{"boat": "A"},null] x',
        "{}",
        ' {"boat": ""}\n',
    ]
    assert decode_payloads(spark, payloads, "boat") == [(None,), ("",)]


def test_field_names_match_exactly_and_only_at_top_level(spark):
    payload = '{"vmc": 1, "BOAT": "A", "race": "R1", "extra": {"boat": "B", "VMC": 2}}'
    assert decode_payloads(spark, [payload], "vmc", "boat", "race_number") == [
        (None, None, None)
    ]


def test_numbers_in_text_fields_preserve_original_formatting(spark):
    literals = [
        "1.50",
        "1e3",
        "0.00001",
        "-0",
        "12345678.9",
        "1778932800000000000",
        "7",
    ]
    payloads = [
        f'{{"status": "\\"Yrolling\\": 1.500", "Yrolling" : {text} , "X": 1.5}}'
        for text in literals
    ]
    assert decode_payloads(spark, payloads, "yrolling") == [
        (text,) for text in literals
    ]


def test_nested_keys_do_not_affect_top_level_text_fields(spark):
    cases = {
        '{"race_number":"1.5","x":{"race_number":1.50}}': "1.5",
        '{"race_number":1.50,"x":{"race_number":2}}': "1.50",
        '{"x":[{"race_number":1.500}],"race_number":1.50,"status":"race_number"}': "1.50",
        '{"\\u0072ace_number":"1.5","x":{"race_number":1.50}}': "1.5",
    }
    assert decode_payloads(spark, cases, "race_number") == [
        (text,) for text in cases.values()
    ]


def test_duplicate_key_in_nested_object_does_not_affect_parsing(spark):
    payload = '{"timestamp":"2026-05-16T12:00:00Z","status":{"k":1,"k":2},"avg_speed":3,"VMC":null,"leg":"4"}'
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [{"topic": NAVIGATION_TOPIC, "ingest_time": NOON, "payload": payload}],
    )
    assert collect_sorted_tuples(point_writes(messages_df), "field", "value") == [
        ("avg_speed", 3.0)
    ]
    assert collect_sorted_tuples(parse_result_messages(messages_df), "refusal") == [
        (None,)
    ]

    counts = {
        field: tuple(row)
        for field, *row in collect_sorted_tuples(audit_fields(messages_df))
    }
    expected = [
        (0, 0, 0, 0, 1, 0),
        (0, 1, 0, 0, 0, 0),
        (0, 0, 0, 0, 1, 1),
        (1, 0, 0, 0, 0, 0),
    ]
    assert [counts[field] for field in ("status", "VMC", "leg", "boat")] == expected


@pytest.mark.parametrize("kind", [RecordFolder, JsonLines])
def test_results_round_trip_through_topic(spark, tmp_path, kind):
    schema = "boat string, timestamp timestamp, speed double"
    results_df = make_df(
        spark,
        schema,
        [
            {"boat": 'Ø"\nRN', "timestamp": at(0.000001), "speed": 0.1 + 0.2},
            {"boat": ""},
            {},
        ],
    )
    topic = kind(str(tmp_path / "topic"), name="results")
    topic.publish(
        to_messages(
            results_df, results_df.columns, key="boat", order=lit(1).cast("bigint")
        )
    )

    assert collect_sorted_tuples(
        read_results(spark, topic, schema)
    ) == collect_sorted_tuples(results_df)
    assert (
        "results",
        '{"boat":null,"timestamp":null,"speed":null}',
    ) in collect_sorted_tuples(topic.read(spark), "topic", "payload")
    assert (
        topic.read(spark)
        .filter(col("payload").contains('"2026-05-16T12:00:00.000001Z"'))
        .count()
        == 1
    )


def test_resolves_topic_type_from_location():
    assert resolve_topic("/data/in", "boats") == RecordFolder("/data/in", name="boats")
    assert resolve_topic("jsonl:/data/in") == JsonLines("/data/in")
    with pytest.raises(ValueError, match="kafka://servers/topic"):
        resolve_topic("kafka://broker.example:9092")


def test_kafka_reads_from_earliest_offset_with_caller_options():
    topic = resolve_topic(
        "kafka://one.example:9092,two.example:9092/boats?kafka.security.protocol=SSL",
        batch_limit=500,
    )
    common_options = {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "kafka.security.protocol": "SSL",
    }
    read_options = {
        "subscribe": "boats",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.read_options == common_options | read_options | {
        "maxRecordsPerPartition": "100000"
    }
    assert topic.write_options == common_options | {"topic": "boats"}


def test_kafka_records_keep_their_order_within_a_partition(spark):
    partition_offsets = [(0, 5), (1, 5), (0, 6)]
    rows = [
        {"partition": p, "offset": o, "topic": "boats", "timestamp": NOON, "value": "é"}
        for p, o in partition_offsets
    ]
    records_df = make_df(spark, CONNECTOR_SCHEMA, rows)
    first, other_partition, second = collect_dicts(
        KafkaTopic.from_records(
            records_df.withColumn("value", encode("value", "UTF-8"))
        )
    )

    assert first["message_id"] < other_partition["message_id"] < second["message_id"]
    assert (first["topic"], first["ingest_time"], first["payload"]) == (
        "boats",
        NOON,
        "é",
    )


def test_boat_events_across_kafka_partitions_are_ordered_by_arrival(spark):
    records = [(0, 9_000, 0.1, "first"), (1, 3, 0.2, "second"), (1, 4, 0.2, "last")]
    rows = [
        {"partition": p, "offset": o, "timestamp": at(s), "value": f'{{"bord": "{b}"}}'}
        for p, o, s, b in records
    ]
    events_df = decode_events(
        KafkaTopic.from_records(make_df(spark, CONNECTOR_SCHEMA, rows)), DUEL_INPUTS
    )
    assert collect_sorted_tuples(
        duels("arrival_order").windows(events_df, "ingest_time"), "bord"
    ) == [("last",)]
