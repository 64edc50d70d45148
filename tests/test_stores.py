"""Tests for the series store, navigation table and sample archive: idempotent merges and partition pruning."""

import json
import math
import re
from datetime import timedelta
from pathlib import Path

from foilwake.definitions import get_sql_definition
from foilwake.plans.archive.navigation import NavigationTable, arrived_in_time
from foilwake.plans.archive.samples import SampleArchive
from foilwake.plans.dashboards import panels
from foilwake.plans.dashboards.points import (
    DUEL,
    DUEL_TOPIC,
    NAVIGATION,
    NAVIGATION_TOPIC,
)
from foilwake.plans.dashboards.store import SeriesStore
from foilwake.schema import COLUMNS, MESSAGE_SCHEMA
from foilwake.sources.captures import CAPTURE_END, Capture
from foilwake.sources.reports import Reports
from tests.builders import (
    at,
    make_df,
    format_iso_timestamp,
    telemetry,
    collect_sorted_tuples,
)
from tests.compare import run_sql


def test_reloading_results_is_idempotent(spark, tmp_path, awkward_capture):
    capture = Capture(spark, awkward_capture)
    store = SeriesStore(spark, str(tmp_path / "store"))
    store.import_writes(capture.point_writes())
    store.load(capture.result_messages())
    initial_points = collect_sorted_tuples(store.points())

    store.load(capture.result_messages())
    store.import_writes(capture.point_writes())
    assert collect_sorted_tuples(store.points()) == initial_points
    assert {row[-1] for row in initial_points} == {"kept", "inserted", "replaced"}


def make_speed_message_df(spark, message_id, speed, ingest_time=None):
    payload = json.dumps(
        {"boat": "AUK", "timestamp": format_iso_timestamp(at(0)), "avg_speed": speed}
    )
    message = {
        "message_id": message_id,
        "topic": NAVIGATION_TOPIC,
        "ingest_time": ingest_time,
        "payload": payload,
    }
    return make_df(spark, MESSAGE_SCHEMA, [message])


def test_new_backlog_overwrites_stored_points_when_message_ids_reset(spark, tmp_path):
    store = SeriesStore(spark, str(tmp_path / "store"))
    for message_id, speed in [(900, 1.5), (0, 2.5), (900, 1.5)]:
        store.load(make_speed_message_df(spark, message_id, speed))
    assert collect_sorted_tuples(store.points(), "value", "old_value", "action") == [
        (2.5, 1.5, "replaced")
    ]


def test_stream_keeps_latest_message_by_ingest_time_regardless_of_load_order(
    spark, tmp_path
):
    store = SeriesStore(spark, str(tmp_path / "store"))
    for message_id, speed, ingest_time, expected in [
        (9, 1, at(9), 1),
        (8, 2, at(8), 1),
        (0, 3, at(10), 3),
    ]:
        store.load(
            make_speed_message_df(spark, message_id, speed, ingest_time),
            stream="results",
        )
        assert collect_sorted_tuples(store.points(), "value") == [(expected,)]


def test_load_shuffles_messages_before_explode_and_points_only_once(
    spark, tmp_path, awkward_capture, written_plans
):
    SeriesStore(spark, str(tmp_path)).load(
        Capture(spark, awkward_capture).result_messages()
    )
    [plan] = written_plans(tmp_path)
    points_plan, messages_plan = plan.split("Generate explode")
    assert (points_plan.count("Exchange"), points_plan.count("Sort ")) == (1, 1)
    assert (
        re.search("WindowGroupLimit .* Partial", messages_plan)
        and plan.count("from_json(") == 1
    )


def test_load_stores_only_latest_numeric_value_per_field(spark, tmp_path):
    def make_message(message_id, json_fields, topic=NAVIGATION_TOPIC):
        return {
            "message_id": message_id,
            "topic": topic,
            "payload": f'{{"timestamp":"{format_iso_timestamp(at(0))}",{json_fields}}}',
        }

    # Synthetic messages with duplicates, missing fields and invalid values.
    messages = [
        make_message(1, '"boat":"AUK","a":1,"b":1,"c":1'),
        make_message(2, '"boat":"AUK","a":2,"b":2,"c":2'),
        make_message(3, '"boat":"AUK","a":3,"b":3,"c":1e999'),
        *[make_message(4, '"boat":"AUK","a":4,"b":"4","c":null')] * 2,
        make_message(5, '"boat":"AUK"'),
        make_message(None, '"boat":"AUK","a":0'),
        make_message(6, '"boat":null,"a":6,"b":6,"b":-6'),
        make_message(7, '"boat":"","a":7,"opponent":7'),
        make_message(8, '"boat":8,"a":8,"opponent":8', DUEL_TOPIC),
        {"message_id": 9, "topic": NAVIGATION_TOPIC, "payload": None},
    ]
    store = SeriesStore(spark, str(tmp_path / "store"))
    for batch in ([], messages):
        store.load(make_df(spark, MESSAGE_SCHEMA, batch))
    assert collect_sorted_tuples(
        store.table.versions(), "measurement", "boat", "field", "value", "write_id"
    ) == [
        (DUEL, None, "a", 8.0, 8),
        (NAVIGATION, None, "a", 7.0, 7),
        (NAVIGATION, None, "b", 6.0, 6),
        (NAVIGATION, None, "opponent", 7.0, 7),
        (NAVIGATION, "AUK", "a", 4.0, 4),
        (NAVIGATION, "AUK", "b", 3.0, 3),
        (NAVIGATION, "AUK", "c", 2.0, 2),
    ]


def test_panel_query_prunes_partitions_by_measurement_and_hour(
    spark, tmp_path, awkward_capture
):
    writes_df = Capture(spark, awkward_capture).point_writes()
    store = SeriesStore(spark, str(tmp_path / "store"))
    store.import_writes(writes_df)
    recent_df = store.points(DUEL, since=CAPTURE_END - panels.LOOKBACK)

    required_partitions = {
        (f"measurement_folder={DUEL}", "day=2026-05-16", f"hour={hour}")
        for hour in (15, 16)
    }
    pruned_files = [
        path
        for path in Path(store.table.path).rglob("*.parquet")
        if path.parts[-4:-1] not in required_partitions
    ]
    assert pruned_files
    for path in pruned_files:
        path.write_text(
            "Made-up damage, which would fail any query that opens the file."
        )
    assert collect_sorted_tuples(
        panels.duel_gauges(recent_df, CAPTURE_END)
    ) == collect_sorted_tuples(panels.duel_gauges(writes_df, CAPTURE_END))


def test_duel_dashboard_shows_both_boats_and_excludes_others(spark, awkward_capture):
    duel_df = panels.filter_by_duel(
        Capture(spark, awkward_capture).point_writes(), "TERN", "AUK"
    )
    assert set(
        collect_sorted_tuples(
            panels.duel_gauges(duel_df, CAPTURE_END), "boat", "opponent"
        )
    ) == {("AUK", "TERN"), ("TERN", "AUK")}


def test_repair_updates_only_windows_with_late_samples_and_is_idempotent(
    spark, tmp_path
):
    def make_sample(seconds, delay, vmc):
        return {
            "event_time": at(seconds),
            "ingest_time": at(seconds + delay),
            "vmc": vmc,
        }

    archive_df = telemetry(
        spark,
        [
            make_sample(-86_400, 0, 9),
            make_sample(0, 0, 1),
            make_sample(1, 1.9, 5),
            make_sample(0, 2, 3),
            make_sample(7, 60, 4),
        ],
    )
    table = NavigationTable(spark, str(tmp_path / "table"))
    is_on_time = arrived_in_time(at(30))
    table.load(archive_df.filter(is_on_time))
    previous_day_glob = f"table/*/day={at(0).date() - timedelta(days=1)}/*"
    previous_day_paths = sorted(tmp_path.glob(previous_day_glob))

    for _ in range(2):
        table.repair(archive_df.union(archive_df), late=~is_on_time)
        assert collect_sorted_tuples(
            table.read(), "window_start", "samples", "avg_speed", "action"
        ) == [
            (at(-86_400), 1, 9.0, "kept"),
            (at(0), 2, 2.0, "revised"),
            (at(1), 1, 5.0, "kept"),
            (at(7), 1, 4.0, "inserted"),
        ]
    assert (
        previous_day_paths
        and sorted(tmp_path.glob(previous_day_glob)) == previous_day_paths
    )


def test_merge_logs_is_idempotent_and_quarantines_rows_with_null_keys(
    spark, tmp_path, awkward_capture
):
    capture = Capture(spark, awkward_capture)
    archive = SampleArchive(spark, str(tmp_path / "samples"))
    first_reports, second_reports = (
        Reports(str(tmp_path / "reports")) for _ in range(2)
    )
    archive.load(capture.telemetry())
    archive.merge_logs(capture.logs(), first_reports)
    initial_samples = collect_sorted_tuples(archive.read())
    archive.merge_logs(capture.logs(), second_reports)

    assert collect_sorted_tuples(archive.read()) == initial_samples
    assert set(COLUMNS) < set(archive.read().columns)
    null_key_query = f"""SELECT file_path, line_no FROM ({get_sql_definition("typed_logs")})
        WHERE boat IS NULL OR race_number IS NULL OR event_time IS NULL"""
    quarantined_rows = collect_sorted_tuples(
        spark.read.parquet(first_reports.path("quarantine")), "file_path", "line_no"
    )
    assert quarantined_rows
    assert quarantined_rows == sorted(
        tuple(row.values())
        for row in run_sql(awkward_capture, null_key_query).to_pylist()
    )


def test_load_and_merge_logs_each_shuffle_and_sort_once(
    spark, tmp_path, awkward_capture, written_plans
):
    capture = Capture(spark, awkward_capture)
    archive = SampleArchive(spark, str(tmp_path / "samples"))
    archive.load(capture.telemetry())
    archive.merge_logs(capture.logs(), Reports(str(tmp_path / "reports")))
    plans = written_plans(archive.table.path)
    assert [(plan.count("Exchange"), plan.count("Sort ")) for plan in plans] == [
        (1, 1),
        (1, 1),
    ]


def test_archive_deduplicates_samples_and_drops_rows_with_missing_keys(spark, tmp_path):
    archive = SampleArchive(spark, str(tmp_path / "samples"))
    archive.load(telemetry(spark, []))
    assert archive.read().isEmpty()

    hot_key_rows = [{"event_time": at(0), "vmc": index} for index in range(1500)]
    duplicate_rows = [{"event_time": at(1), "sample_id": 7, "vmc": 1}] * 2
    corrected_rows = [
        {"event_time": at(2), "vmc": 2},
        {"event_time": at(2), "vmc": math.nan},
    ]
    null_id_rows = [
        {"event_time": at(3), "vmc": 3},
        {"event_time": at(3), "sample_id": None, "vmc": 4},
    ]
    missing_key_rows = [
        {"event_time": None},
        {"event_time": at(4), "boat": None},
        {"event_time": at(4), "race_number": ""},
    ]
    archive.load(
        telemetry(
            spark,
            hot_key_rows
            + duplicate_rows
            + corrected_rows
            + null_id_rows
            + missing_key_rows,
        )
    )
    stored_rows = collect_sorted_tuples(archive.table.versions(), "event_time", "vmc")
    assert stored_rows == [(at(0), 1499.0), (at(1), 1.0), (at(2), None), (at(3), 3.0)]
