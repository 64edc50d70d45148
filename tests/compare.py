"""Helpers for comparing Spark and DuckDB results row by row."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from foilwake.definitions import get_sql_definition

TABLES = (
    "boat_telemetry",
    "boat_messages",
    "boat_log_lines",
    "result_messages",
    "series_points",
    "metric_samples",
)


def run_sql(capture_dir: str, sql: str) -> pa.Table:
    """Run a query against the tables in a capture directory using in-process DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(capture_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def normalize_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return rows in a canonical order, with timestamps as epoch microseconds."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_key_indices = sorted(
        range(len(columns)), key=lambda index: pa.types.is_floating(columns[index].type)
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_key_indices
        ],
    )


def same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    actual_rows = normalize_rows(actual)
    expected_rows = normalize_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(same_value, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_definition(actual: DataFrame, name: str, capture_dir: str) -> None:
    expected = run_sql(capture_dir, get_sql_definition(name))
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    output = io.StringIO()
    with redirect_stdout(output):
        df.explain()
    return output.getvalue()
