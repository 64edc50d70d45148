"""Entry points for running the dashboard panel queries and store jobs on a capture directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from foilwake.plans.dashboards import panels, store
from foilwake.plans.dashboards.points import POINT_KEY
from foilwake.session import new_scratch_path
from foilwake.sources.captures import CAPTURE_END, Capture


def fleet_gauges(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURE_END
) -> DataFrame:
    """Return each boat's latest speed, VMG, heading, wind, leg and foiling state, with colour bands and labels."""
    return panels.fleet_gauges(Capture(spark, data_dir).point_writes(), as_of)


def boat_speed_history(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURE_END
) -> DataFrame:
    """Return each boat's speed time series for the last hour."""
    return panels.boat_speed_history(Capture(spark, data_dir).point_writes(), as_of)


def boat_picklist(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURE_END
) -> DataFrame:
    """Return the boats selectable in the dashboards, numbered in name order and flagged if recently active."""
    return panels.boat_picklist(Capture(spark, data_dir).point_writes(), as_of)


def duel_track(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURE_END
) -> DataFrame:
    """Return each duelling boat's map track, with one position per second for the last three minutes."""
    return panels.duel_track(Capture(spark, data_dir).point_writes(), as_of)


def duel_speed_history(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURE_END
) -> DataFrame:
    """Return the last hour's speed time series for both boats in each duel."""
    return panels.duel_speed_history(Capture(spark, data_dir).point_writes(), as_of)


def duel_gauges(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURE_END
) -> DataFrame:
    """Return each duelling boat's latest wind, speed, VMG and foiling state."""
    return panels.duel_gauges(Capture(spark, data_dir).point_writes(), as_of)


def duel_race_status(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURE_END
) -> DataFrame:
    """Return each boat's latest reported leg for each of its races in the last hour."""
    return panels.duel_race_status(Capture(spark, data_dir).point_writes(), as_of)


def series_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to ten-second windows and persist it to speed up long-range dashboard queries."""
    return store.write_downsampled(
        Capture(spark, data_dir).point_writes(),
        new_scratch_path(spark, "thinned-series"),
    )


def series_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the duel series to one row per boat, duel and timestamp, for analysis outside the dashboards."""
    return store.pivot_duel_fields(Capture(spark, data_dir).point_writes())


def series_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a backlog of result messages into the store and return each point with its merge action."""
    capture = Capture(spark, data_dir)
    series_store = store.SeriesStore(spark, new_scratch_path(spark, "series"))
    series_store.import_writes(capture.point_writes())
    series_store.load(capture.result_messages())
    return series_store.points().select(*POINT_KEY, "value", "old_value", "action")
