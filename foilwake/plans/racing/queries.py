"""Race analysis queries that run against a capture directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foilwake.plans.racing import performance, races, tracks, wind
from foilwake.sources.captures import Capture


def leg_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize time, speed, VMG, distance and foiling share per boat and leg."""
    return races.summarize_legs(Capture(spark, data_dir).telemetry())


def race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each boat's finish time, place and gap to the winner for every race."""
    return races.compute_race_results(Capture(spark, data_dir).telemetry())


def leg_lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leader and margin at each mark and at the finish, flagging lead changes."""
    return races.detect_lead_changes(Capture(spark, data_dir).telemetry())


def duel_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crossing between duelling boats, with the boat ahead and its margin."""
    return races.detect_crossings(Capture(spark, data_dir).telemetry())


def start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each boat's speed, distance to the start and foiling state just before the race start."""
    return races.start_report(Capture(spark, data_dir).telemetry())


def maneuver_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed before, during and after each tack and gybe."""
    return performance.compute_maneuver_losses(Capture(spark, data_dir).telemetry())


def foiling_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous foiling run with its duration, distance, top speed and end reason."""
    return performance.detect_foiling_runs(Capture(spark, data_dir).telemetry())


def speed_polar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each boat's typical and target speed by wind speed and wind angle."""
    return performance.speed_polar(Capture(spark, data_dir).telemetry())


def best_sustained_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best ten-second mean speed and the peak reading per boat and race."""
    return performance.compute_best_sustained_speed(
        Capture(spark, data_dir).telemetry()
    )


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each second in which two boats were within 50 metres of each other."""
    return tracks.detect_close_encounters(Capture(spark, data_dir).telemetry())


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in each boat's race telemetry that can leave one-second windows empty."""
    return tracks.telemetry_gaps(Capture(spark, data_dir).telemetry())


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return position fixes that pass coordinate validation but imply a speed above 60 knots."""
    return tracks.detect_position_jumps(Capture(spark, data_dir).telemetry())


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample tracks to a one-second grid so boats with different logging rates can be compared."""
    return tracks.resample(Capture(spark, data_dir).telemetry())


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track for plotting, with a five-metre tolerance."""
    return tracks.simplify(Capture(spark, data_dir).telemetry())


def sensor_damping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth speed and wind speed along each track to match the damping of on-board displays."""
    return tracks.smooth_sensors(Capture(spark, data_dir).telemetry())


def circular_direction_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-second circular means of heading and wind direction, handling wraparound at north."""
    return wind.compute_direction_means(Capture(spark, data_dir).telemetry())


def wind_field_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind speed readings from all boats by grid cell and five-minute window."""
    return wind.compute_wind_field(Capture(spark, data_dir).telemetry())
