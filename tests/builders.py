"""Helpers for building small test tables and topics from dictionaries. Missing columns default to null."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from foilwake import schema
from foilwake.sources.topics import RecordFolder

SCHEMAS = {
    "boat_telemetry": schema.TELEMETRY_SCHEMA,
    "boat_messages": "message_id bigint, ingest_time timestamp, payload string",
    "boat_log_lines": schema.LOG_LINE_SCHEMA,
    "result_messages": schema.MESSAGE_SCHEMA,
    "series_points": schema.POINT_WRITE_SCHEMA,
    "metric_samples": schema.METRIC_SCHEMA,
}
NOON = datetime(2026, 5, 16, 12, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float, origin: datetime = NOON) -> datetime:
    return origin + timedelta(seconds=seconds)


def format_iso_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat().replace("+00:00", "Z")


def make_arrow_table(schema_ddl: str, rows: Iterable[Mapping]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema_ddl.split(","))
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema_ddl, rows))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def write_capture(folder: Path, **tables: Iterable[Mapping]) -> str:
    for name, schema_ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema_ddl, tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_log_folder(capture_dir: str, folder: Path) -> str:
    """Write a capture's log lines back into CSV files."""
    lines = (
        pq.read_table(f"{capture_dir}/boat_log_lines.parquet")
        .sort_by("line_no")
        .to_pylist()
    )
    for path in {line["file_path"] for line in lines}:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        text = "".join(
            f"{line['line_text']}\n" for line in lines if line["file_path"] == path
        )
        (folder / path).write_bytes(text.encode())
    return str(folder)


def make_event(seconds: float, **payload_fields) -> dict:
    """Build a message whose ingest time and both payload timestamps are ``seconds`` after noon."""
    timestamp = format_iso_timestamp(at(seconds))
    return {
        "ingest_time": at(seconds),
        "payload": json.dumps(
            {"boat": "AUK", "time": timestamp, "timestamp": timestamp, **payload_fields}
        ),
    }


class FileStreamFeed:
    """A file stream source directory that tests append to between streaming runs."""

    def __init__(self, folder: Path, schema_ddl: str = schema.MESSAGE_SCHEMA) -> None:
        folder.mkdir(parents=True)
        self.topic = RecordFolder(str(folder))
        self._folder = folder
        self._columns = schema_ddl
        self._sent = 0

    def send(self, *rows: Mapping) -> None:
        rows_with_ids = [
            {"message_id": self._sent + index, **row} for index, row in enumerate(rows)
        ]
        # File sources ignore names with a leading underscore, so a running query never reads a partial file.
        temp_path = self._folder / "_unfinished"
        pq.write_table(make_arrow_table(self._columns, rows_with_ids), temp_path)
        temp_path.rename(self._folder / f"{self._sent:08}.parquet")
        self._sent += len(rows)


def evaluate_expression(
    spark: SparkSession,
    expression: Column,
    values: Iterable,
    name: str = "text",
    kind: str = "string",
) -> list:
    """Evaluate the expression over a single column of values and return the results."""
    df = make_df(spark, f"{name} {kind}", ({name: value} for value in values))
    return [
        row["result"] for row in collect_dicts(df.select(expression.alias("result")))
    ]


def telemetry(spark: SparkSession, samples: Iterable[Mapping]) -> DataFrame:
    """Build a telemetry DataFrame. Samples default to sequential IDs and the same boat and race."""
    defaults = {"boat": "AUK", "race_number": "R1", "ingest_time": NOON}
    rows = (
        {"sample_id": index, **defaults, **sample}
        for index, sample in enumerate(samples)
    )
    return make_df(spark, schema.TELEMETRY_SCHEMA, rows)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [
        tuple(row.values()) for row in collect_dicts(df.select(*columns or df.columns))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
