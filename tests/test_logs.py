"""Tests for reading, publishing, exporting and profiling folders of CSV logs. The logs are synthetic."""

import csv
import json
import math
import re
from collections import Counter
from datetime import datetime, timezone
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from foilwake.operators.lookup import Lookup
from foilwake.plans.logs import load, publish, queries
from foilwake.plans.logs.profile import LogProfile
from foilwake.schema import COLUMNS, FIELDS, LATITUDE, LONGITUDE, NUMERIC, SPEED
from foilwake.sources.captures import CAPTURE_END, Capture
from foilwake.sources.events import decode_events
from foilwake.sources.logs import BoatLogs
from foilwake.sources.reports import Reports
from foilwake.sources.topics import JsonLines, RecordFolder
from tests.brute_force import group_rows
from tests.builders import at, collect_dicts, collect_sorted_tuples, write_log_folder
from tests.compare import assert_matches_definition, assert_same_rows

TIMESTAMP = "2026-05-16T16:00:00.000Z"
NUMERIC_NAMES = {field.wire_name for field in FIELDS if field.kind == NUMERIC}


@pytest.fixture
def reports(tmp_path):
    return Reports(str(tmp_path / "reports"))


def make_boat_logs(spark, folder, **csv_by_boat):
    folder.mkdir()
    for boat, text in csv_by_boat.items():
        (folder / f"{boat}.csv").write_bytes(text.encode())
    return BoatLogs.from_folder(spark, str(folder))


def read_report(spark, reports, name):
    return spark.read.parquet(reports.path(name))


def read_csv_rows(capture):
    """Parse log rows with Python's CSV reader, yielding (line record, row index within its file, cells by column name)."""
    lines = [
        line
        for line in pq.read_table(f"{capture}/boat_log_lines.parquet").to_pylist()
        if line["line_text"]
    ]
    for header, *rows in group_rows(lines, "file_path", order="line_no").values():
        [column_names] = csv.reader([header["line_text"]])
        for index, line in enumerate(rows):
            cells = dict(enumerate(*csv.reader([line["line_text"]])))
            yield line, index, {
                name: cells.get(column_names.index(name)) for name in column_names
            }


def parse_numeric_cell(cell):
    well_formed = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell or ""
    )
    return float(cell) if well_formed and math.isfinite(float(cell)) else None


def collect_published_messages(messages_df):
    rows = collect_sorted_tuples(messages_df)
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: (*row[2:-1], json.loads(row[-1])) for row in rows}


def test_log_lines_are_independent_of_input_partitioning(
    spark, settings, tmp_path, awkward_capture
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    logs = BoatLogs.from_folder(
        spark, write_log_folder(awkward_capture, tmp_path / "a folder")
    )
    settings({"spark.sql.files.maxPartitionBytes": "5000"})
    assert_same_rows(logs.lines, Capture(spark, awkward_capture).logs().lines)


@pytest.mark.parametrize("query", [queries.log_typed_load, queries.log_column_kinds])
def test_named_queries_accept_a_folder_of_csv_files(
    spark, tmp_path, awkward_capture, query
):
    assert_matches_definition(
        query(spark, write_log_folder(awkward_capture, tmp_path)),
        query.__name__,
        awkward_capture,
    )


@pytest.mark.parametrize("query", [queries.log_typed_load, queries.log_text_profile])
def test_results_are_unchanged_when_headers_exceed_broadcast_threshold(
    spark, monkeypatch, awkward_capture, query
):
    for module in ("foilwake.sources.logs", "foilwake.plans.logs.profile"):
        monkeypatch.setattr(
            f"{module}.Lookup", partial(Lookup, broadcast_bytes=0, rows_per_task=20)
        )
    assert_matches_definition(
        query(spark, awkward_capture), query.__name__, awkward_capture
    )


def test_reads_only_files_for_selected_boats(spark, tmp_path, awkward_capture):
    logs = BoatLogs.from_folder(
        spark, write_log_folder(awkward_capture, tmp_path), boats=["AUK", "ØRN"]
    )
    assert collect_sorted_tuples(logs.files, "file_path") == [
        ("a/AUK.csv",),
        ("a/ØRN.csv",),
        ("b c+%/AUK.csv",),
    ]
    assert collect_sorted_tuples(
        logs.lines.select("file_path").distinct()
    ) == collect_sorted_tuples(logs.files, "file_path")


def test_handles_crlf_line_endings_bom_and_empty_files(spark, tmp_path):
    logs = make_boat_logs(
        spark, tmp_path / "logs", AUK="﻿leg,X\r\nup1,1.5\r\n", VOID=""
    )
    assert collect_sorted_tuples(
        logs.typed(["leg", "x"]), "file_boat", "line_no", "leg", "x"
    ) == [("AUK", 2, "up1", 1.5)]
    report = collect_sorted_tuples(
        LogProfile(logs).file_report(), "file_path", "size_bytes", "total_rows", "ok"
    )
    assert report == [("AUK.csv", 19, 1, True), ("VOID.csv", 0, 0, False)]


def test_raises_if_folder_is_missing_or_has_no_csv_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("leg\nup1\n")
    with pytest.raises(FileNotFoundError, match="does not exist"):
        BoatLogs.from_folder(spark, str(tmp_path / "elsewhere"))
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        BoatLogs.from_folder(spark, str(tmp_path))


def test_fleet_replay_matches_python_csv_reader(spark, any_capture):
    expected = {}
    for line, index, cells in read_csv_rows(any_capture):
        event = cells | {"time": TIMESTAMP, "timestamp": TIMESTAMP}
        column_values = (
            Path(line["file_path"]).stem,
            event.get("boat"),
            event.get(SPEED),
            TIMESTAMP,
        )
        if index > 0:
            expected[line["file_path"], index] = (
                *column_values,
                len(event),
                list(event.values()).count(""),
                event,
            )
    assert (
        collect_published_messages(queries.fleet_log_publish(spark, any_capture))
        == expected
    )


def test_match_replay_publishes_typed_rows_for_both_boats(spark, any_capture):
    expected = {}
    for line, _, cells in read_csv_rows(any_capture):
        boat = Path(line["file_path"]).stem
        if {boat, cells.get("opponent")} == {"AUK", "TERN"} and cells.get(
            "race_number"
        ) == "RR1_Match_1":
            event = {
                name: (
                    parse_numeric_cell(cell) if name in NUMERIC_NAMES else cell or None
                )
                for name, cell in cells.items()
            }
            event["time"] = TIMESTAMP
            column_values = map(
                event.get, ("boat", "opponent", "leg", SPEED, "time", "timestamp")
            )
            expected[line["file_path"], line["line_no"]] = (boat, *column_values, event)

    assert {row[0] for row in expected.values()} == {"AUK", "TERN"}
    swapped_match = publish.Match("TERN", "AUK", "RR1_Match_1")
    assert (
        collect_published_messages(queries.match_log_publish(spark, any_capture))
        == expected
    )
    assert (
        collect_published_messages(
            queries.match_log_publish(spark, any_capture, swapped_match)
        )
        == expected
    )


def test_fleet_replay_applies_row_range_per_file_skips_empty_lines_and_uses_current_time(
    spark, tmp_path, reports
):
    long_log = "X\n" + "".join(f"{index}\n\n" for index in range(3_000))
    logs = make_boat_logs(
        spark, tmp_path / "logs", AUK=long_log, TERN="X\n" + "7\n" * 1_000, GULL="X\n"
    )
    sink = JsonLines(str(tmp_path / "topic"))
    start_time = datetime.now(timezone.utc).replace(microsecond=0)
    publish.publish_fleet(logs, sink, reports, rows=range(999, 2_002))

    events = collect_sorted_tuples(
        decode_events(sink.read(spark), ["x", "event_time"]), "x", "event_time"
    )
    assert [x for x, _ in events] == [7, *range(999, 2_002)]
    assert all(
        start_time <= event_time <= datetime.now(timezone.utc)
        for _, event_time in events
    )
    assert collect_sorted_tuples(read_report(spark, reports, "sent")) == [
        ("AUK.csv", 1_003),
        ("GULL.csv", 0),
        ("TERN.csv", 1),
    ]
    assert collect_sorted_tuples(read_report(spark, reports, "left_out")) == [
        ("AUK.csv", 1_997),
        ("TERN.csv", 999),
    ]


@pytest.mark.parametrize(
    "other_log, problem",
    [
        ({}, ("TERN", None, "no log file")),
        (
            {"TERN": "race,opponent\nR1,AUK\n"},
            ("TERN", "TERN.csv", "no column race_number"),
        ),
    ],
)
def test_match_replay_publishes_valid_log_and_reports_missing_or_invalid_log(
    spark, tmp_path, reports, other_log, problem
):
    logs = make_boat_logs(
        spark,
        tmp_path / "logs",
        AUK="race_number,opponent,X\nR1,TERN,junk\nR2,TERN,1\n",
        **other_log,
    )
    sink = RecordFolder(str(tmp_path / "topic"))
    publish.publish_match(
        logs,
        publish.Match("AUK", "TERN", "R1"),
        sink,
        reports,
        publish.Stamps(CAPTURE_END),
    )

    [(payload,)] = collect_sorted_tuples(sink.read(spark), "payload")
    assert json.loads(payload) == {
        "race_number": "R1",
        "opponent": "TERN",
        "X": None,
        "time": TIMESTAMP,
    }
    assert collect_sorted_tuples(read_report(spark, reports, "problems")) == [problem]
    assert collect_sorted_tuples(read_report(spark, reports, "sent")) == [
        ("AUK", 1, 1),
        ("TERN", 0, 1),
    ]


def test_replay_timestamps_advance_per_published_row_within_each_file(spark, tmp_path):
    csv_template = "race_number,opponent,X\nR1,{0},0\nR2,{0},1\n\nR1,{0},2\n"
    logs = make_boat_logs(
        spark,
        tmp_path / "logs",
        AUK=csv_template.format("TERN"),
        TERN=csv_template.format("AUK"),
    )
    fleet_topic, match_topic = (
        RecordFolder(str(tmp_path / name)) for name in ("fleet", "match")
    )
    timestamps = publish.Stamps(at(0), step_millis=50)
    reports_folder = str(tmp_path / "reports")
    publish.publish_fleet(logs, fleet_topic, Reports(reports_folder), stamps=timestamps)
    publish.publish_match(
        logs,
        publish.Match("AUK", "TERN", "R1"),
        match_topic,
        Reports(reports_folder),
        timestamps,
    )

    for topic, published_rows in [(fleet_topic, [0, 1, 2]), (match_topic, [0, 2])]:
        actual = collect_sorted_tuples(
            decode_events(topic.read(spark), ["x", "event_time"]),
            "x",
            "event_time",
            "ingest_time",
        )
        assert actual == sorted(
            [
                (x, at(index / 20), at(index / 20))
                for index, x in enumerate(published_rows)
            ]
            * 2
        )


def test_match_requires_two_different_boats():
    with pytest.raises(ValueError, match="different boats"):
        publish.Match("AUK", "AUK", "R1")


def test_exported_matches_decode_to_original_log_rows(
    spark, tmp_path, reports, awkward_capture
):
    logs = Capture(spark, awkward_capture).logs()
    folder = tmp_path / "races"
    manifest = collect_dicts(publish.export_matches(logs, str(folder), reports))

    expected_df = (
        logs.typed()
        .filter("race_number IS NOT NULL AND opponent <> file_boat")
        .select(*COLUMNS)
    )
    assert_same_rows(
        decode_events(JsonLines(str(folder)).read(spark)).select(*COLUMNS), expected_df
    )
    manifest_counts = {
        race: sum(entry["row_count"] for entry in entries)
        for (race,), entries in group_rows(manifest, "race_number").items()
    }
    for race_folder in folder.glob("race=*"):
        lines = [
            line
            for part_file in race_folder.glob("part-*")
            for line in part_file.read_bytes().splitlines()
        ]
        [(race, count)] = Counter(
            json.loads(line)["race_number"] for line in lines
        ).items()
        assert manifest_counts.pop(race) == count
    assert not manifest_counts
    problems = collect_sorted_tuples(
        read_report(spark, reports, "problems"), "file_path", "problem"
    )
    assert ("b c+%/TERN.csv", "no column race_number") in problems


def test_repeated_export_overwrites_only_affected_race_partitions(spark, tmp_path):
    folder = str(tmp_path / "races")
    for run, rows in enumerate(["R1,TERN,1\nR2,TERN,2\nR2,TERN,3\n", "R2,TERN,4\n"]):
        logs = make_boat_logs(
            spark, tmp_path / f"logs{run}", AUK=f"race_number,opponent,X\n{rows}"
        )
        publish.export_matches(logs, folder, Reports(str(tmp_path / "reports")))
    assert collect_sorted_tuples(
        decode_events(JsonLines(folder).read(spark), ["x"]), "x"
    ) == [(1.0,), (4.0,)]


def test_repeated_backfill_overwrites_only_affected_day_partitions(spark, tmp_path):
    header = f"boat,race_number,opponent,{LATITUDE},{LONGITUDE},time,VMG\n"
    for run, rows in enumerate(
        [[("04 12:00:00", 1), ("05 00:00:00", 2)], [("05 23:59:59", 3)]]
    ):
        text = "".join(f"AUK,R1,TERN,1,1,2026-05-{time},{vmg}\n" for time, vmg in rows)
        duels_df = load.backfill_duels(
            make_boat_logs(spark, tmp_path / f"logs{run}", AUK=header + text),
            str(tmp_path / "duels"),
        )
    assert collect_sorted_tuples(duels_df, "avg_vmg") == [(1.0,), (3.0,)]


def test_profiling_a_folder_writes_all_reports(
    spark, tmp_path, reports, awkward_capture
):
    LogProfile(
        BoatLogs.from_folder(
            spark, write_log_folder(awkward_capture, tmp_path / "logs")
        )
    ).write(reports)

    query_by_report = {
        name: f"log_{name}"
        for name in (
            "leg_distribution",
            "numeric_profile",
            "text_profile",
            "boolean_profile",
        )
    }
    for report, query in (
        query_by_report
        | {"files": "log_profile_report", "summary": "log_profile_summary"}
    ).items():
        assert_matches_definition(
            read_report(spark, reports, report), query, awkward_capture
        )

    files = pq.read_table(
        sorted(Path(reports.path("files")).glob("part-*"))
    ).to_pylist()
    assert [row["file_path"] for row in files] == sorted(
        row["file_path"] for row in files
    )
    profiled_paths = {
        path
        for path, in collect_sorted_tuples(
            read_report(spark, reports, "column_kinds"), "file_path"
        )
    }
    assert (
        profiled_paths
        == {row["file_path"] for row in files if row["ok"]}
        != {row["file_path"] for row in files}
    )
