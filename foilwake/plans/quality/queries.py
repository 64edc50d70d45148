"""Entry points for running data quality reports on a capture directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foilwake.plans.quality import audits, distributions, lateness, results
from foilwake.sources.captures import Capture


def message_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, empty, unparseable and quoted values for each schema field on the boat topic."""
    return audits.audit_fields(Capture(spark, data_dir).boat_messages())


def timestamp_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each sample's three timestamps to UTC and a single wire format."""
    return audits.normalize_timestamps(Capture(spark, data_dir).telemetry())


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per boat, the samples that fail each of the jobs' validation rules and those that pass."""
    return audits.build_validation_report(Capture(spark, data_dir).telemetry())


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events each event-time job would drop if its watermark advanced after every message."""
    return lateness.late_message_audit(Capture(spark, data_dir).boat_messages())


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of late events for each candidate delay, for watermark tuning."""
    return lateness.sweep_watermark_delays(Capture(spark, data_dir).boat_messages())


def navigation_on_time_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event-time navigation output as a live consumer would have seen it, excluding late events."""
    return lateness.aggregate_on_time_navigation(
        Capture(spark, data_dir).boat_messages()
    )


def store_refusal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count result messages rejected by the time-series store, by reason, topic and five-minute window."""
    return results.build_rejection_report(Capture(spark, data_dir).result_messages())


def result_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute result delivery lag from window end to broker ingestion, per topic and minute."""
    return results.compute_delivery_lag(Capture(spark, data_dir).result_messages())


def telemetry_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for each numeric field over all racing samples."""
    return distributions.describe_racing(Capture(spark, data_dir).telemetry())


def sensor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each numeric field per boat."""
    return distributions.estimate_sensor_quantiles(Capture(spark, data_dir).telemetry())


def distinct_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each text field, per ingest day and overall."""
    return distributions.distinct_values(Capture(spark, data_dir).telemetry())


def frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent values of each text field without counting every distinct value."""
    return distributions.estimate_frequent_values(Capture(spark, data_dir).telemetry())


def ingest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingest delay quantiles per source and day, for watermark tuning."""
    return distributions.estimate_ingest_delays(Capture(spark, data_dir).telemetry())
