"""Helpers for filtering metric samples and deduplicating them into readings.

A *series* is a metric with one combination of labels. Exports overlap and scrapes can fail, so a
*reading* is defined as the maximum finite sample value for a given series and timestamp.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from foilwake.functions.columns import all_of, is_finite
from foilwake.functions.times import timestamp_literal
from foilwake.operators.timeline import Timeline
from foilwake.schema import METRIC_LABELS

# Metric names as the exporters publish them.
MESSAGES_IN = "kafka_messages_in_per_sec"
QUEUE_TIME = "kafka_request_queue_time_ms"
PRODUCE_LATENCY = "kafka_produce_request_latency_ms"
BROKER_IDLE = "kafka_network_processor_avg_idle_percent"
WORKER_LOAD = "flink_taskmanager_Status_JVM_CPU_Load"
RECORDS_IN = "flink_taskmanager_job_task_operator_numRecordsIn"
CPU_IDLE = "cpu_usage_idle"
CPU_SYSTEM = "cpu_usage_system"
POINTS_WRITTEN = "internal_write_metrics_written"
WRITE_NANOS = "internal_write_write_time_ns"
STORED_SERIES = "prometheus_tsdb_head_series"

SERIES_KEY = ("metric", *METRIC_LABELS)
SERIES_TIMELINE = Timeline(SERIES_KEY, "ts", block_seconds=900)

# A series with no readings within this period is stale and excluded from the gauges.
STALE_AFTER = timedelta(minutes=5)


def select(samples: DataFrame, *metrics: str, **labels: str) -> DataFrame:
    """Filter to finite samples matching the given metric names and label values."""
    label_filters = [col(label) == value for label, value in labels.items()]
    return samples.filter(
        all_of([col("metric").isin(*metrics), is_finite("value"), *label_filters])
    )


def get_readings(samples: DataFrame, *metrics: str, **labels: str) -> DataFrame:
    """Deduplicate matching samples by series and timestamp, keeping the maximum finite value."""
    return (
        select(samples, *metrics, **labels)
        .groupBy(*SERIES_KEY, "ts")
        .agg(F.max("value").alias("value"))
    )


def latest_value() -> Column:
    """Return an aggregate expression for the latest reading's value. Expects finite samples."""
    return F.max(struct("ts", "value"))["value"]


def get_latest_readings(
    samples: DataFrame, as_of: datetime, *metrics: str
) -> DataFrame:
    """Return the latest reading at or before ``as_of`` for each matching series, excluding stale series."""
    is_fresh = (col("ts") > timestamp_literal(as_of - STALE_AFTER)) & (
        col("ts") <= timestamp_literal(as_of)
    )
    return (
        select(samples, *metrics)
        .filter(is_fresh)
        .groupBy(*SERIES_KEY)
        .agg(F.max("ts").alias("ts"), latest_value().alias("value"))
    )


def counter_increase(previous: Column, current: Column) -> Column:
    """Return the increase between two counter readings, treating a decrease as a reset to zero."""
    return when(current < previous, current).otherwise(current - previous)
