"""Entry points that train and apply the models on a capture directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from foilwake.plans.models import faults, ratings, sailing
from foilwake.session import new_scratch_path
from foilwake.sources.captures import Capture
from foilwake.sources.reports import Reports

TRAINING_CUTOFF = datetime(2026, 5, 12, tzinfo=timezone.utc)


def boat_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all boats from their duel results, adjusting for opponent strength."""
    return ratings.compute_strength_ratings(Capture(spark, data_dir).telemetry())


def foiling_classifier(
    spark: SparkSession,
    data_dir: str,
    learn_until: datetime = TRAINING_CUTOFF,
    reports: Reports | None = None,
) -> DataFrame:
    """Predict from speed and wind whether a boat is foiling, to validate or impute its foiling flag."""
    predictions = sailing.classify_foiling(
        Capture(spark, data_dir).telemetry(), learn_until
    )
    _resolve_reports(spark, reports).write(
        "foiling_error", sailing.foiling_error(predictions)
    )
    return predictions


def target_speed_model(
    spark: SparkSession,
    data_dir: str,
    learn_until: datetime = TRAINING_CUTOFF,
    reports: Reports | None = None,
) -> DataFrame:
    """Compare each holdout sample's speed with the speed predicted for its wind speed and angle."""
    predictions = sailing.expected_speeds(
        Capture(spark, data_dir).telemetry(), learn_until
    )
    _resolve_reports(spark, reports).write(
        "speed_error", sailing.speed_error(predictions)
    )
    return predictions


def sailing_mode_clusters(
    spark: SparkSession, data_dir: str, reports: Reports | None = None
) -> DataFrame:
    """Cluster the racing samples into six sailing modes by speed, wind speed and wind angle."""
    clustered_points = sailing.cluster_sailing_modes(
        Capture(spark, data_dir).telemetry()
    )
    _resolve_reports(spark, reports).write(
        "modes", sailing.summarize_modes(clustered_points)
    )
    return clustered_points


def sensor_fault_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a sensor was stuck, drifting or jumping while passing the range checks."""
    return faults.detect_sensor_faults(Capture(spark, data_dir).telemetry())


def _resolve_reports(spark: SparkSession, reports: Reports | None) -> Reports:
    return reports or Reports(new_scratch_path(spark, "model"))
