"""Test named reports against hand-computed results on small synthetic inputs, some deliberately malformed."""

import json

import pytest

from foilwake.catalog import QUERIES
from foilwake.plans.dashboards.points import (
    DUEL_TOPIC,
    MAX_PAYLOAD_BYTES,
    NAVIGATION_TOPIC,
)
from foilwake.plans.monitoring import metrics
from foilwake.schema import FIELDS, HEADING, NUMERIC_COLUMNS, SPEED, WIND_SPEED
from tests.builders import (
    at,
    make_event,
    format_iso_timestamp,
    collect_sorted_tuples,
    write_capture,
)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query on a capture of only the given tables and collects its rows."""

    def run_query(query_name, *columns, **tables):
        defaults = {"boat": "AUK", "race_number": "R1", "ingest_time": at(0)}
        tables_with_ids = {
            table: [
                {"sample_id": index, "message_id": index, **defaults, **row}
                for index, row in enumerate(rows)
            ]
            for table, rows in tables.items()
        }
        return collect_sorted_tuples(
            QUERIES[query_name](spark, write_capture(tmp_path, **tables_with_ids)),
            *columns,
        )

    return run_query


def make_log_lines(**file_contents):
    return [
        {"file_path": f"{name}.csv", "line_no": line_no, "line_text": line}
        for name, text in file_contents.items()
        for line_no, line in enumerate(text.split("\n"), 1)
    ]


def result(ingest_seconds, topic=NAVIGATION_TOPIC, **payload_fields):
    return {
        "topic": topic,
        "ingest_time": at(ingest_seconds),
        "payload": json.dumps(
            {"timestamp": format_iso_timestamp(at(0)), **payload_fields}
        ),
    }


def test_log_profile_requires_data_rows_and_leg_column(answer):
    lines = make_log_lines(
        fine="leg\nprestart",
        header_only="leg\n",
        legless="X\n1",
        blank="",
        late_header="\nleg\nup1",
    )
    assert answer("log_profile_summary", boat_log_lines=lines) == [(5, 2, 3)]


def test_header_drift_reports_each_difference_once(answer):
    first, second, *middle, last = (field.wire_name for field in FIELDS)
    headers = {
        "same": [first, second, *middle, last],
        "swapped": [second, first, *middle, last],
        "changed": [first, second, *middle, first, first, "extra"],
    }
    assert answer(
        "log_header_drift",
        boat_log_lines=make_log_lines(**{k: ",".join(v) for k, v in headers.items()}),
    ) == [
        ("changed.csv", "missing", last),
        ("changed.csv", "repeated", first),
        ("changed.csv", "undeclared", "extra"),
        ("swapped.csv", "reordered", None),
    ]


def test_event_is_late_once_watermark_reaches_window_end(answer):
    messages = [
        make_event(2),
        make_event(0.9),
        make_event(0.1),
        make_event(1.5),
        make_event(2.001, boat="TERN"),
        make_event(1.5, timestamp="junk"),
    ]
    assert answer("late_message_audit", boat_messages=messages) == [
        ("time", "AUK", 5, 3, 2, 0.999),
        ("time", "TERN", 1, 0, 0, None),
        ("timestamp", "AUK", 4, 2, 1, 0.0),
        ("timestamp", "TERN", 1, 0, 0, None),
    ]


def test_longer_watermark_delay_drops_fewer_events(answer):
    actual = answer(
        "watermark_delay_sweep",
        boat_messages=[make_event(40), make_event(39.5), make_event(34), make_event(0)],
    )
    dropped_by_delay = {0.001: 2, 1: 2, 2: 2, 5: 2, 10: 1, 30: 1, 60: 0, 300: 0}
    assert actual == [
        (time_field, *entry, 4, entry[1] / 4)
        for time_field in ("time", "timestamp")
        for entry in dropped_by_delay.items()
    ]


def test_rejected_message_is_counted_under_first_matching_reason(answer):
    padding = MAX_PAYLOAD_BYTES - len(result(0, note="")["payload"])
    messages = [
        result(0, note="x" * padding),
        result(1, note="x" * (padding + 1)),
        *(result(2) | {"payload": payload} for payload in (None, "[]", "{} {}")),
        *(result(299, timestamp=timestamp) for timestamp in ("2026-05-16T12:00:00", 5)),
        result(300),
        result(0, topic="test"),
    ]
    assert answer("store_refusal_report", result_messages=messages) == [
        (NAVIGATION_TOPIC, at(0), 7, 1, 1, 3, 2),
        (NAVIGATION_TOPIC, at(300), 1, 1, 0, 0, 0),
    ]


def test_only_lag_over_five_seconds_counts_as_missed_refresh(answer):
    messages = [
        result(ingest_seconds, DUEL_TOPIC, window_end=format_iso_timestamp(at(1)))
        for ingest_seconds in (0.5, 6, 8.5)
    ]
    messages += [
        result(9, DUEL_TOPIC),
        result(9, DUEL_TOPIC, window_end=format_iso_timestamp(at(1)), timestamp=None),
    ]
    assert answer("result_delivery_lag", result_messages=messages) == [
        (DUEL_TOPIC, at(0), 3, 4.0, 7.5, 1)
    ]


def test_recalibration_uses_shortest_angle_difference_and_last_log_line_per_point(
    answer,
):
    archived = [
        {"event_time": at(second), HEADING: heading}
        for second, heading in enumerate([359, 10, None, 20, 30])
    ]
    exported = [(0, 100), (0, 1), (1, 10), (2, 5), (3, ""), (9, 50)]
    csv_body = "".join(
        f"\nAUK,R1,{format_iso_timestamp(at(second))},{heading}"
        for second, heading in exported
    )
    lines = make_log_lines(AUK=f"boat,race_number,time,{HEADING}{csv_body}")
    actual = answer(
        "log_recalibration_report", boat_telemetry=archived, boat_log_lines=lines
    )
    assert {
        ("AUK", HEADING, 4, 1, 1, 1, 1.0, 2.0),
        ("AUK", SPEED, 4, 0, 0, 0, None, None),
    } < set(actual)


def test_crossings_require_same_leg_and_no_long_time_gap(answer):
    positions = [
        (0, "up1", -1, 0),
        (1, "up1", 1, 7),
        (3, "down1", -1, 4),
        (4, "down1", 1, 0),
        (7, "down1", -1, 9),
    ]
    points = [
        {
            "boat": boat,
            "opponent": opponent,
            "event_time": at(second),
            "leg": leg,
            "x": x * scale,
            "y": y * scale,
        }
        for second, leg, x, y in positions
        for boat, opponent, scale in [("AUK", "TERN", 1), ("TERN", "AUK", 0)]
    ]
    points += [
        points[-2] | {"event_time": at(8), "leg": "up2", "x": 1},
        points[-1] | {"event_time": at(8)},
    ]
    actual = answer(
        "duel_crossings",
        "window_start",
        "leg_number",
        "ahead",
        "metres",
        boat_telemetry=points,
    )
    assert actual == [
        (at(1), 1, "AUK", 7.0),
        (at(3), 2, "TERN", 4.0),
        (at(4), 2, None, 0.0),
    ]


def test_approach_window_covers_ten_seconds_before_first_boat_starts(answer):
    speeds = {-10.001: 50, -10: 20, -1: 30, -0.5: 61, 0: 40}
    points = [
        {"event_time": at(second), SPEED: speed, "foiling": "Foiling"}
        for second, speed in speeds.items()
    ]
    points += [
        {"boat": "TERN", "event_time": at(0), "leg": "up1"},
        {"race_number": "R2", "event_time": at(0)},
    ]
    assert answer("start_report", boat_telemetry=points) == [
        ("R1", "AUK", at(0), 2, 25.0, at(-1), 30.0, None, 1),
        ("R1", "TERN", at(0), 0, *[None] * 5),
    ]


def test_lead_changes_break_ties_by_name_and_skip_single_boat_legs(answer):
    leg_start_times = {
        "A": {"up1": 0, "down1": 12.5, "up2": 20, "postrace": 30},
        "B": {"up1": 1, "down1": 10, "postrace": 30},
    }
    points = [
        {"boat": boat, "event_time": at(s), "leg": leg}
        for boat in leg_start_times
        for leg, s in leg_start_times[boat].items()
    ]
    assert answer("leg_lead_changes", boat_telemetry=points) == [
        ("R1", 2, "B", "A", at(10), 2.5, False),
        ("R1", 10, "A", "B", at(30), 0.0, True),
    ]


def test_speed_polar_bins_both_tacks_together_and_interpolates_target_speed(answer):
    readings = [
        (10, 12, 40, 0),
        (20, 13.9, None, -49.9),
        (30, 12, float("nan"), 45),
        (5, 14, 180, 0),
        (9, 12, 181, 45),
    ]
    points = [
        {
            "event_time": at(second),
            "leg": "up1",
            **dict(zip((SPEED, WIND_SPEED, "twavalue", "twa"), values)),
        }
        for second, values in enumerate(readings)
    ]
    assert answer("speed_polar", boat_telemetry=points) == [
        ("AUK", 12, 40, 3, 20.0, pytest.approx(28.0)),
        ("AUK", 14, 180, 1, 5.0, 5.0),
    ]


def test_field_audit_counts_each_value_in_one_category(answer):
    messages = [
        make_event(0),
        *(
            make_event(0, VMG=value)
            for value in (None, "", "NaN", True, [1], " 2 ", "-.5", 3)
        ),
    ]
    actual = answer(
        "message_field_audit", boat_messages=[*messages, {"payload": '{"VMG": 1'}]
    )
    assert len(actual) == 47 and {
        ("VMG", 1, 1, 1, 3, 3, 2),
        ("time", 0, 0, 0, 0, 9, 9),
    } < set(actual)


def test_broker_overview_uses_latest_reading_per_series_and_window(answer):
    readings = [
        (metrics.MESSAGES_IN, "a", 0, 100),
        (metrics.MESSAGES_IN, "a", 20, 1),
        (metrics.MESSAGES_IN, "a", 20, 2),
        (metrics.MESSAGES_IN, "a", 25, float("nan")),
        (metrics.MESSAGES_IN, "b", 29.9, 5),
        (metrics.MESSAGES_IN, "b", 30, 9),
        *((metrics.QUEUE_TIME, job, 0, 4) for job in "ab"),
        *(
            (metrics.PRODUCE_LATENCY, job, 0, value)
            for job, value in [("a", 1), ("b", 2)]
        ),
    ]
    samples = [
        {"metric": metric, "job": job, "ts": at(s), "value": value}
        for metric, job, s, value in readings
    ]
    assert answer("broker_overview", metric_samples=samples) == [
        ("messages_in", None, at(0), 7.0, 2),
        ("messages_in", None, at(30), 9.0, 1),
        ("produce_latency", None, at(0), 1.5, 2),
        ("queue_time", "a", at(0), 4.0, 1),
        ("queue_time", "b", at(0), 4.0, 1),
    ]


def test_throughput_reports_bytes_and_peak_messages_per_second(answer):
    messages = [
        {"ingest_time": at(s), "payload": text}
        for s, text in [(0.9, "é"), (1, None), (1.9, "abc"), (60, "")]
    ]
    assert answer(
        "topic_throughput",
        boat_messages=messages,
        result_messages=[{"topic": "test", "payload": "{}"}],
    ) == [
        ("boat_data", at(0), 3, 5, 3, 3 / 60, 2),
        ("boat_data", at(60), 1, 0, 0, 1 / 60, 1),
        ("test", at(0), 1, 2, 2, 1 / 60, 1),
    ]


def test_describe_lists_all_numeric_columns_when_no_boat_is_racing(answer):
    actual = answer(
        "telemetry_describe", boat_telemetry=[{"leg": "prestart", SPEED: 5}]
    )
    assert actual == [(column, 0, 0, *[None] * 7) for column in sorted(NUMERIC_COLUMNS)]
