"""Load recorded logs directly into tables, bypassing the message broker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from foilwake.functions.sailing import is_valid_for_duel
from foilwake.plans.windows import DUEL_INPUTS, DUEL_SCHEMA, duels
from foilwake.schema import COLUMNS, DUEL_TAGS
from foilwake.sources.logs import BoatLogs
from foilwake.sources.reports import Reports
from foilwake.sources.tables import Table, partition_by_day


def load_typed_logs(logs: BoatLogs, path: str, reports: Reports) -> DataFrame:
    """Write all rows to a new table with the declared schema, report header mismatches and return the table."""
    typed_rows = logs.typed().select(
        "file_path", "line_no", "file_boat", *COLUMNS, "bad_cells"
    )
    typed_rows.write.parquet(path)
    reports.write("header_differences", logs.header_differences())
    return typed_rows.sparkSession.read.schema(typed_rows.schema).parquet(path)


def backfill_duels(logs: BoatLogs, path: str) -> DataFrame:
    """Backfill the per-second duel table by log event time, overwriting the affected day partitions, and return it."""
    valid_rows = logs.typed(DUEL_INPUTS).filter(is_valid_for_duel())
    table = Table(
        valid_rows.sparkSession,
        path,
        DUEL_SCHEMA,
        ("window_start", *DUEL_TAGS),
        partition_by_day("window_start"),
    )
    table.replace_partitions(
        duels(struct("event_time", "file_path", "line_no")).windows(
            valid_rows, "event_time"
        )
    )
    return table.read()
