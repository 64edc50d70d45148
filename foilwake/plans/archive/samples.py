"""The persisted track point archive, with upserts from exported logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from foilwake.functions.columns import finite_or_null, mean, all_non_empty, all_not_null
from foilwake.functions.geo import signed_angle
from foilwake.functions.sailing import ANGLE_COLUMNS, SENSOR_LIMITS
from foilwake.schema import NUMERIC_COLUMNS, SAMPLE_SCHEMA
from foilwake.session import write_out
from foilwake.sources.archive import (
    TRACK_POINT_KEY,
    TRACK_POINT_KEY_BY_TIME,
    TRACK_KEY,
    track_points,
)
from foilwake.sources.changes import (
    INSERTED,
    KEPT,
    REPLACED,
    ChangeTable,
    HistoryConfig,
)
from foilwake.sources.logs import BoatLogs
from foilwake.sources.reports import Reports
from foilwake.sources.tables import partition_by_day, last_per_key, deduplicate_hot_keys

_LINE_KEY = ("file_path", "line_no")


class SampleArchive:
    """One sample per boat, race and event time, with all declared fields, partitioned by day.

    ``action`` is ``kept`` for a sample loaded from telemetry. If a log row ``inserted`` or ``replaced`` it,
    ``file_path`` and ``line_no`` identify the source line.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ChangeTable(
            spark,
            path,
            f"{SAMPLE_SCHEMA}, file_path string, line_no bigint, line_hash bigint",
            TRACK_POINT_KEY_BY_TIME,
            partition_by_day("event_time"),
            precedence=(isnotnull("file_path"),),
            # Keep merges idempotent: re-merging an unchanged line does not alter the point's history.
            history=HistoryConfig(
                shown=("line_no",), lineage=(*_LINE_KEY, "line_hash")
            ),
        )

    def load(self, telemetry: DataFrame) -> None:
        """Upsert the last-sent sample for each track point, without overwriting rows merged from logs."""
        points = self._last_per_point(
            telemetry.filter(all_non_empty(*TRACK_KEY) & all_not_null("event_time")),
            "sample_id",
        )
        null_lineage_exprs = (
            "string(NULL) AS file_path",
            "bigint(NULL) AS line_no",
            "bigint(NULL) AS line_hash",
        )
        cleaned = points.withColumns(
            {name: finite_or_null(name) for name in NUMERIC_COLUMNS}
        )
        self.table.upsert(cleaned.selectExpr("*", *null_lineage_exprs), arranged=True)

    def merge_logs(self, logs: BoatLogs, reports: Reports) -> None:
        """Upsert log rows as whole samples, keeping the last row per track point by file path and line number.

        Rows missing a boat, race or event time are written verbatim to the ``quarantine`` report.
        """
        has_key = all_not_null(*TRACK_POINT_KEY)
        line_text = col("line_text")
        line_cols = {
            "line_hash": xxhash64(line_text),
            "line_text": when(~has_key, line_text),
        }
        parsed = write_out(
            logs.typed().withColumns(line_cols).select(*self.table.columns, "line_text")
        )
        self.table.upsert(
            self._last_per_point(parsed.filter(has_key), *_LINE_KEY), arranged=True
        )
        reports.write(
            "quarantine",
            parsed.filter(all_not_null(line_text)).select(*_LINE_KEY, "line_text"),
        )

    def read(self) -> DataFrame:
        """Return all stored samples."""
        action = (
            when(isnull("file_path"), KEPT)
            .when(isnull("previous"), INSERTED)
            .otherwise(REPLACED)
        )
        return (
            self.table.read().withColumn("action", action).drop("line_hash", "previous")
        )

    def _last_per_point(self, df: DataFrame, *order_cols: str) -> DataFrame:
        return self.table.arrange(
            deduplicate_hot_keys(df, TRACK_POINT_KEY_BY_TIME, *order_cols),
            TRACK_POINT_KEY_BY_TIME,
            *order_cols,
        )


def recalibration_report(
    telemetry: DataFrame,
    logs: BoatLogs,
    sensor_cols: Sequence[str] = tuple(SENSOR_LIMITS),
) -> DataFrame:
    """Summarise how merging the logs would change the archived readings, per boat and sensor.

    ``points`` counts track points in both sources; ``changed``, ``filled`` and ``erased`` count readings that would be
    updated, populated or set to null. A shift is the log value minus the archived value (shortest signed arc for angles).
    """
    archived = track_points(
        telemetry, **{f"old_{name}": finite_or_null(name) for name in sensor_cols}
    )
    exported = last_per_key(
        logs.typed([*TRACK_POINT_KEY, *sensor_cols]).filter(
            all_not_null(*TRACK_POINT_KEY)
        ),
        TRACK_POINT_KEY_BY_TIME,
        *_LINE_KEY,
    )

    def build_diff_stats(name: str) -> Column:
        old, new = col(f"old_{name}"), col(name)
        shift = signed_angle(new - old) if name in ANGLE_COLUMNS else new - old
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("points"),
            count_if(new != old).alias("changed"),
            count_if(old.isNull() & new.isNotNull()).alias("filled"),
            count_if(old.isNotNull() & new.isNull()).alias("erased"),
            mean(shift).alias("mean_shift"),
            finite_or_null(F.max(F.abs(shift))).alias("largest_shift"),
        )

    grouped_by_boat = archived.join(exported, list(TRACK_POINT_KEY_BY_TIME)).groupBy(
        "boat"
    )
    return grouped_by_boat.agg(
        array(*map(build_diff_stats, sensor_cols)).alias("all")
    ).select("boat", inline("all"))
