"""Maintain the time-series store and build its derived tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from foilwake.functions.columns import is_finite
from foilwake.functions.times import (
    timestamp_literal,
    add_seconds,
    utc_day,
    utc_hour,
    window_end,
)
from foilwake.plans.dashboards.points import (
    DUEL,
    DUEL_FIELDS,
    POINT_KEY,
    get_latest_points,
    point_writes,
)
from foilwake.schema import DUEL_TAGS, POINT_WRITE_SCHEMA
from foilwake.sources.changes import (
    INSERTED,
    KEPT,
    REPLACED,
    ChangeTable,
    HistoryConfig,
)
from foilwake.sources.tables import Table, partition_by_hour, safe_folder_name
from foilwake.sources.topics import ARRIVAL_ORDER_TYPE, with_arrival_order

# Panels query one or two fields across all boats, so sort by field first within each partition.
_STORE_KEY = ("field", "point_time", *DUEL_TAGS, "measurement")
# This sort order keeps a message's points adjacent, so their shared values compress well in shuffles.
_KEY_BY_MESSAGE = ("point_time", *DUEL_TAGS, "measurement", "field")
_DOWNSAMPLED_KEY = ("field", "window_end", *DUEL_TAGS, "measurement")
_DOWNSAMPLED_SCHEMA = (
    "measurement string, boat string, race_number string, opponent string, field string, "
    "window_end timestamp, last_value double, min_value double, max_value double, points bigint"
)
_ORIGIN_SCHEMA = f"from_message boolean, stream string, arrival_order {ARRIVAL_ORDER_TYPE}, ingest_time timestamp"


class SeriesStore:
    """The current value of each point, partitioned by measurement, day and hour.

    Messages take precedence over imported points, and later loads over earlier ones. Loading a message is
    idempotent. Each point records its lineage: ``action`` is ``kept`` if it was imported, otherwise ``inserted`` or
    ``replaced``, and ``old_value`` is the value stored before the point's latest message.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        # Outside a stream, a write is a duplicate only if its ID, ingest time and value all match.
        write_identity = when(
            isnull("stream"), struct("write_id", "ingest_time", "value")
        )
        self.table = ChangeTable(
            spark,
            path,
            f"{POINT_WRITE_SCHEMA}, {_ORIGIN_SCHEMA}",
            _STORE_KEY,
            _partition_by_measurement() | partition_by_hour("point_time"),
            precedence=("from_message",),
            history=HistoryConfig(
                ("value",),
                lineage=("stream", write_identity),
                progress=("arrival_order", "ingest_time"),
            ),
        )

    def import_writes(self, writes: DataFrame) -> None:
        """Import the latest value of each point from another store's writes."""
        origin_struct = expr(
            f"CAST(struct(false, NULL, NULL, NULL) AS struct<{_ORIGIN_SCHEMA}>)"
        )
        self.table.upsert(
            get_latest_points(writes).select("*", inline(array(origin_struct)))
        )

    def load(self, messages: DataFrame, stream: str | None = None) -> None:
        """Upsert points from a batch of result messages, keeping the last arrival for each point.

        Batches with the same ``stream`` name count as one load: a message that precedes a stored one from that
        stream in both arrival order and ingest time does not overwrite it, even if it is read later.
        """
        writes = point_writes(
            with_arrival_order(messages),
            "arrival_order",
            "ingest_time",
            last_by="arrival_order",
        )
        points = self.table.arrange(writes, _KEY_BY_MESSAGE, "arrival_order")
        origin_cols = {"from_message": lit(True), "stream": lit(stream).cast("string")}
        self.table.upsert(points.withColumns(origin_cols), arranged=True)

    def points(
        self, measurement: str | None = None, since: datetime | None = None
    ) -> DataFrame:
        """Return the stored points, which can be passed to any panel as ``writes``.

        ``measurement`` and ``since`` prune partitions; ``since`` is rounded down to the hour.
        """
        partition_filter = lit(True)
        if measurement is not None:
            partition_filter &= col("measurement_folder") == safe_folder_name(
                lit(measurement)
            )
        if since is not None:
            day = utc_day(timestamp_literal(since))
            hour = utc_hour(timestamp_literal(since))
            partition_filter &= (col("day") > day) | (
                (col("day") == day) & (col("hour") >= hour)
            )
        is_imported = ~col("from_message")
        action = (
            when(is_imported, KEPT)
            .when(isnull("previous"), INSERTED)
            .otherwise(REPLACED)
        )
        old_value = when(is_imported, col("value")).otherwise(col("previous.value"))
        return self.table.read(partition_filter).select(
            "write_id",
            *POINT_KEY,
            "value",
            old_value.alias("old_value"),
            action.alias("action"),
        )


def _partition_by_measurement() -> dict[str, Column]:
    return {"measurement_folder": safe_folder_name(col("measurement"))}


def downsample(writes: DataFrame, window_seconds: int = 10) -> DataFrame:
    """Return the last, minimum and maximum value and the point count per series and window."""
    return (
        get_latest_points(writes)
        .withColumn("window_end", window_end("point_time", window_seconds))
        .groupBy(*_DOWNSAMPLED_KEY)
        .agg(
            max_by("value", "point_time").alias("last_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            count("*").alias("points"),
        )
    )


def write_downsampled(
    writes: DataFrame, path: str, window_seconds: int = 10
) -> DataFrame:
    """Write the downsampled series, overwriting the affected measurement/day partitions, and return the table."""
    # Partition by window start so that a window ending at midnight falls on the same day as its points.
    partitions = _partition_by_measurement() | {
        "day": utc_day(add_seconds("window_end", -window_seconds))
    }
    table = Table(
        writes.sparkSession, path, _DOWNSAMPLED_SCHEMA, _DOWNSAMPLED_KEY, partitions
    )
    table.replace_partitions(downsample(writes, window_seconds))
    return table.read()


def pivot_duel_fields(writes: DataFrame) -> DataFrame:
    """Pivot duel fields to columns, with one row per boat, duel and timestamp, using each field's latest write."""
    field = col("field")
    return (
        writes.filter(
            (col("measurement") == DUEL) & field.isin(*DUEL_FIELDS) & is_finite("value")
        )
        .groupBy(*DUEL_TAGS, "point_time")
        .agg(
            *(
                max_by("value", when(field == name, col("write_id"))).alias(name)
                for name in DUEL_FIELDS
            )
        )
    )
