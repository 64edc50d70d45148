"""Replay recorded logs as JSON events, with timestamps rewritten to simulate live telemetry."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_remove,
    array_repeat,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    size,
    struct,
    timestamp_millis,
    to_json,
    transform,
    unix_millis,
    when,
)

from foilwake.functions.columns import all_not_null
from foilwake.functions.parsing import parse_number, split_csv_line
from foilwake.functions.times import timestamp_literal
from foilwake.functions.wire import to_iso_millis, to_json_message, format_timestamp
from foilwake.operators.blocks import BLOCK_COLUMN, with_row_index
from foilwake.schema import FIELDS, NUMERIC, SPEED
from foilwake.sources.logs import (
    BoatLogs,
    cell_at,
    file_boat,
    header_columns,
    column_index,
)
from foilwake.sources.reports import Reports
from foilwake.sources.tables import safe_folder_name
from foilwake.sources.topics import Topic

# Row indexes are zero-based within each file.
ALL_ROWS = range(sys.maxsize)

MATCH_COLUMNS = ("opponent", "race_number")

_LINES_PER_BLOCK = 2_000


@dataclass(frozen=True)
class Match:
    """One race between two different boats, in either order."""

    boat: str
    opponent: str
    race: str

    def __post_init__(self) -> None:
        if self.boat == self.opponent:
            raise ValueError(
                f"A match needs two different boats, not {self.boat} twice"
            )


@dataclass(frozen=True)
class Stamps:
    """Timestamps for replayed rows: each file begins at ``start`` and advances by ``step_millis`` per row."""

    start: datetime
    step_millis: int = 0

    @classmethod
    def now(cls) -> Stamps:
        """Use the current UTC time for all rows."""
        return cls(datetime.now(timezone.utc))

    def at(self, row_offset: Column) -> Column:
        """Return the timestamp string for the row at ``row_offset`` among its file's replayed rows."""
        if not self.step_millis:
            return lit(format_timestamp(self.start))
        return to_iso_millis(
            timestamp_millis(
                unix_millis(timestamp_literal(self.start))
                + row_offset * self.step_millis
            )
        )


def build_fleet_messages(
    logs: BoatLogs, stamps: Stamps, rows: range = ALL_ROWS
) -> DataFrame:
    """Build all-string JSON payloads for a row range of each file, overwriting ``time`` and ``timestamp``.

    Each output row also has the source file and row index, boat, speed, and total and empty field counts.
    """
    time_columns = ["time", "timestamp"]
    passthrough_columns = _header_columns_except(time_columns)
    in_range = _with_file_row_index(logs.data_lines()).filter(
        (col("row_index") >= rows.start) & (col("row_index") < rows.stop)
    )
    lines_with_header = logs.with_header(
        in_range,
        file_boat().alias("file_boat"),
        concat(passthrough_columns["name"], lit(time_columns)).alias("members"),
        passthrough_columns["place"].alias("places"),
        column_index("boat").alias("boat"),
        column_index(SPEED).alias("speed"),
    )
    values = concat(
        transform("places", lambda index: get("cells", index)),
        array_repeat("stamp", len(time_columns)),
    )
    return (
        lines_with_header.withColumns(
            {
                "cells": split_csv_line("line_text"),
                "stamp": stamps.at(col("row_index") - rows.start),
            }
        )
        .withColumn("values", values)
        .select(
            "file_path",
            "row_index",
            "file_boat",
            get("cells", "boat").alias("boat"),
            get("cells", "speed").alias("speed"),
            "stamp",
            size("members").cast("bigint").alias("members"),
            (size("values") - size(array_remove("values", "")))
            .cast("bigint")
            .alias("empty_members"),
            to_json(map_from_arrays("members", "values")).alias("payload"),
        )
    )


def publish_fleet(
    logs: BoatLogs,
    sink: Topic,
    reports: Reports,
    rows: range = ALL_ROWS,
    stamps: Stamps | None = None,
) -> DataFrame:
    """Publish all boats' rows, or a row range of each file, to one topic and return the messages.

    The ``sent`` report counts messages per file, and ``left_out`` counts the rows outside the range.
    """
    messages = build_fleet_messages(logs, stamps or Stamps.now(), rows)
    _publish_messages(messages, sink, order="row_index")
    sent_count = greatest(
        least("total_rows", lit(rows.stop)) - max(rows.start, 0), lit(0)
    )
    reports.write_all(
        sent=logs.files.select("file_path", sent_count.alias("messages")),
        left_out=logs.files.select(
            "file_path", (col("total_rows") - sent_count).alias("rows")
        ).filter(col("rows") > 0),
    )
    return messages


def build_match_messages(logs: BoatLogs, match: Match, stamps: Stamps) -> DataFrame:
    """Build JSON payloads with typed numbers and nulls for both boats in a match, overwriting ``time``.

    Rows are attributed to a boat by file name. Each output row also has the source file, line number and main fields.
    """
    columns_by_alias = {
        "boat": "boat",
        "opponent": "opponent",
        "leg": "leg",
        "speed": SPEED,
        "recorded": "timestamp",
    }
    passthrough_columns = _header_columns_except(["time"])
    numeric_names = [field.wire_name for field in FIELDS if field.kind == NUMERIC]
    rows = logs.rows(
        file_boat().alias("file_boat"),
        transform(
            passthrough_columns,
            lambda column: column.withField(
                "numeric", column["name"].isin(numeric_names)
            ),
        ).alias("copied"),
        column_index("race_number").alias("race"),
        *(column_index(name).alias(alias) for alias, name in columns_by_alias.items()),
    )
    source_boat = col("file_boat")
    expected_opponent = when(source_boat == match.boat, match.opponent).when(
        source_boat == match.opponent, match.boat
    )

    def to_variant(column: Column) -> Column:
        cell = cell_at(column["place"])
        return when(column["numeric"], parse_number(cell).cast("variant")).otherwise(
            cell.cast("variant")
        )

    names = array_append("copied.name", "time")
    values = concat(
        transform("copied", to_variant), array(col("stamp").cast("variant"))
    )
    match_rows = rows.filter(
        (cell_at("opponent") == expected_opponent) & (cell_at("race") == match.race)
    )
    if stamps.step_millis:
        match_rows = _with_file_row_index(match_rows)
    return match_rows.withColumn("stamp", stamps.at(col("row_index"))).select(
        "file_path",
        "line_no",
        "file_boat",
        *(cell_at(name).alias(name) for name in ("boat", "opponent", "leg")),
        parse_number(cell_at("speed")).alias("speed"),
        "stamp",
        cell_at("recorded").alias("recorded"),
        to_json(map_from_arrays(names, values)).alias("payload"),
    )


def publish_match(
    logs: BoatLogs,
    match: Match,
    sink: Topic,
    reports: Reports,
    stamps: Stamps | None = None,
) -> DataFrame:
    """Publish one match to a topic and return the messages.

    Missing log files and files lacking the match columns are reported under ``problems`` and do
    not fail the job. The ``sent`` report has the message count per boat and the total.
    """
    boats = [match.boat, match.opponent]
    logs = logs.of_boats(*boats)
    messages = build_match_messages(logs, match, stamps or Stamps.now())
    _publish_messages(messages, sink, order="line_no")

    boats_with_logs = [when(count_if(file_boat() == boat) > 0, boat) for boat in boats]
    missing_boats = logs.files.agg(
        array_except(lit(boats), array(*boats_with_logs)).alias("boats")
    )
    problems = _find_files_missing_match_columns(logs).unionByName(
        missing_boats.select(
            explode("boats").alias("file_boat"), lit("no log file").alias("problem")
        ),
        allowMissingColumns=True,
    )

    count_exprs = [
        struct(
            lit(boat).alias("file_boat"),
            count_if(col("file_boat") == boat).alias("messages"),
        )
        for boat in boats
    ]
    sent_counts = messages.agg(
        array(*count_exprs).alias("counts"), count("*").alias("total")
    )
    reports.write_all(
        problems=problems, sent=sent_counts.select(inline("counts"), "total")
    )
    return messages


def export_matches(logs: BoatLogs, output_dir: str, reports: Reports) -> DataFrame:
    """Write every match as typed JSON events, partitioned by race, and return the manifest.

    A rerun overwrites only the partitions it writes. The manifest has one row per boat and match,
    including the opponent's row count to reveal matches where one boat's data is missing.
    """
    in_match = all_not_null("race_number") & (col("opponent") != col("file_boat"))
    event = to_json_message(
        col(field.column).alias(field.wire_name) for field in FIELDS
    )
    events = (
        logs.typed()
        .filter(in_match)
        .select(
            safe_folder_name(col("race_number")).alias("race"), event.alias("event")
        )
    )
    # Rebalance so that a small race is written as one file and a large one is split across tasks.
    writer = events.hint("rebalance", "race").write.partitionBy("race")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(
        output_dir
    )

    group_keys = ["race_number", "file_boat", "opponent"]
    boat_stats = (
        logs.typed([*MATCH_COLUMNS, "event_time"])
        .filter(in_match)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_path").alias("file_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    boat_pair = least("file_boat", "opponent"), greatest("file_boat", "opponent")
    match_window = Window.partitionBy("race_number", *boat_pair)
    opponent_row_count = F.sum("row_count").over(match_window) - col("row_count")
    manifest = boat_stats.withColumn("other_side_rows", opponent_row_count)
    return reports.write_all(
        manifest=manifest, problems=_find_files_missing_match_columns(logs)
    )["manifest"]


def _header_columns_except(excluded: list[str]) -> Column:
    return F.filter(header_columns(), lambda column: ~column["name"].isin(excluded))


def _with_file_row_index(lines: DataFrame) -> DataFrame:
    blocks = lines.withColumn(BLOCK_COLUMN, floor(col("line_no") / _LINES_PER_BLOCK))
    return with_row_index(blocks, ["file_path"], "line_no", "row_index")


def _publish_messages(messages: DataFrame, sink: Topic, order: str) -> None:
    ingest_time = col("stamp").cast("timestamp")
    sink.publish(
        messages.withColumns(
            {
                "key": col("file_boat"),
                "message_id": col(order),
                "ingest_time": ingest_time,
            }
        )
    )


def _find_files_missing_match_columns(logs: BoatLogs) -> DataFrame:
    problem = concat(lit("no column "), array_join("missing", ", "))
    return logs.lacking(*MATCH_COLUMNS).select(
        file_boat().alias("file_boat"), "file_path", problem.alias("problem")
    )
