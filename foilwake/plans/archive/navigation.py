"""The persisted per-second navigation table, with recomputation for late-arriving data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    isnull,
    least,
    lit,
    when,
)

from foilwake.functions.columns import finite_or_null, all_not_null
from foilwake.functions.times import timestamp_literal, add_seconds, utc_day, window_end
from foilwake.plans.windows import (
    NAVIGATION_INPUTS,
    NAVIGATION_NUMBERS,
    NAVIGATION_SCHEMA,
    navigation,
)
from foilwake.sources.archive import samples
from foilwake.sources.changes import INSERTED, KEPT, ChangeTable, HistoryConfig
from foilwake.sources.tables import partition_by_day

REVISED = "revised"

# The archive is append-only, so an unchanged sample count means the window has not changed.
_SAMPLE_COUNT_REVISION_POLICY = HistoryConfig(shown=("samples",), progress=("samples",))


def arrived_in_time(loaded_at: datetime, grace_seconds: float = 1) -> Column:
    """Return true for samples ingested before both ``loaded_at`` and their window end plus the grace period."""
    deadline = least(
        timestamp_literal(loaded_at),
        add_seconds(window_end("event_time"), grace_seconds),
    )
    return col("ingest_time") < deadline


class NavigationTable:
    """Event-time navigation windows, partitioned by day.

    ``samples`` is the window's sample count. ``action`` is ``kept`` if the window is unchanged since the
    initial load, ``inserted`` if a repair added it and ``revised`` if a repair updated it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{NAVIGATION_SCHEMA}, samples bigint, action string"
        keys = ("window_start", "boat")
        self.table = ChangeTable(
            spark,
            path,
            schema,
            keys,
            partition_by_day("window_start"),
            history=_SAMPLE_COUNT_REVISION_POLICY,
        )

    def load(self, telemetry: DataFrame) -> None:
        """Aggregate the telemetry into windows and upsert them."""
        self.table.upsert(
            _aggregate_windows(telemetry, late=lit(False)).withColumn(
                "action", lit(KEPT)
            )
        )

    def repair(self, telemetry: DataFrame, late: Column) -> None:
        """Recompute and upsert only the windows containing a ``late`` sample, using all of their samples."""
        event_day = utc_day("event_time")
        # Safe to broadcast: there is at most one row per day, regardless of how many samples are late.
        late_days = broadcast(
            telemetry.filter(late).select(event_day.alias("late_day")).distinct()
        )
        affected_windows = _aggregate_windows(
            telemetry.join(late_days, event_day == col("late_day"), "semi"), late
        ).filter("late")
        self.table.upsert(affected_windows.withColumn("action", lit(INSERTED)))

    def read(self) -> DataFrame:
        """Return all stored windows."""
        action = when(isnull("previous"), col("action")).otherwise(REVISED)
        return self.table.read().withColumn("action", action).drop("previous")


def _aggregate_windows(telemetry: DataFrame, late: Column) -> DataFrame:
    cleaned = telemetry.filter(all_not_null("event_time")).withColumns(
        {name: finite_or_null(name) for name in NAVIGATION_NUMBERS}
    )
    deduplicated = samples(
        cleaned, "event_time", *NAVIGATION_INPUTS, late.alias("late")
    )
    extra_aggs = count("*").alias("samples"), bool_or("late").alias("late")
    return navigation("event_time").windows(deduplicated, "event_time", *extra_aggs)
