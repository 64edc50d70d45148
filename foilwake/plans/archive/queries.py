"""Entry points for running the archive repair jobs on a capture directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foilwake.plans.archive.navigation import NavigationTable, arrived_in_time
from foilwake.plans.archive.samples import SampleArchive, recalibration_report
from foilwake.schema import SPEED, WIND_SPEED
from foilwake.session import new_scratch_path
from foilwake.sources.archive import TRACK_POINT_KEY
from foilwake.sources.captures import Capture
from foilwake.sources.reports import Reports

FIRST_LOAD = datetime(2026, 5, 10, tzinfo=timezone.utc)


def navigation_late_repair(
    spark: SparkSession, data_dir: str, loaded_at: datetime = FIRST_LOAD
) -> DataFrame:
    """Load the navigation table from on-time samples, repair it with late arrivals and return it."""
    telemetry = Capture(spark, data_dir).telemetry()
    is_on_time = arrived_in_time(loaded_at)
    table = NavigationTable(spark, new_scratch_path(spark, "navigation"))
    table.load(telemetry.filter(is_on_time))
    table.repair(telemetry, late=~is_on_time)
    return table.read()


def log_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge exported logs into the archive and return each track point with its merge action."""
    capture = Capture(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "archive")
    archive = SampleArchive(spark, f"{scratch_dir}/samples")
    archive.load(capture.telemetry())
    archive.merge_logs(capture.logs(), Reports(f"{scratch_dir}/reports"))
    reading_cols = [col(SPEED).alias("speed"), col(WIND_SPEED).alias("wind_speed")]
    return archive.read().select(
        *TRACK_POINT_KEY, "opponent", "leg", *reading_cols, "file_path", "action"
    )


def log_recalibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the differences between exported log readings and archived readings, for review before a merge."""
    capture = Capture(spark, data_dir)
    return recalibration_report(capture.telemetry(), capture.logs())
