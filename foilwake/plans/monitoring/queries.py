"""Entry points for running monitoring panels and analyses on a capture directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from foilwake.plans.monitoring import capacity, incidents, panels
from foilwake.sources.captures import CAPTURE_END, Capture


def bottleneck_gauges(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURE_END
) -> DataFrame:
    """Return the latest broker idle percentage, worker load and store CPU usage per target, with colour bands."""
    return panels.bottleneck_gauges(Capture(spark, data_dir).metric_samples(), as_of)


def host_cpu_gauges(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURE_END
) -> DataFrame:
    """Return the latest worker load and system CPU usage per host, as a percentage of full scale."""
    return panels.host_cpu_gauges(Capture(spark, data_dir).metric_samples(), as_of)


def metric_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time series of messages per topic, records per operator and stored series count, with legends."""
    return panels.label_history(Capture(spark, data_dir).metric_samples())


def store_write_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute rates of points written to the store and time spent writing."""
    return panels.store_write_rates(Capture(spark, data_dir).metric_samples())


def broker_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total incoming message rate, queue time by job and mean produce latency per 30-second window."""
    return panels.broker_overview(Capture(spark, data_dir).metric_samples())


def operator_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum input records per stream operator and five-minute window, handling counter resets."""
    return capacity.compute_operator_throughput(
        Capture(spark, data_dir).metric_samples()
    )


def overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods during which each broker, worker or store host was overloaded."""
    return incidents.detect_overload_episodes(Capture(spark, data_dir).metric_samples())


def scrape_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURE_END
) -> DataFrame:
    """Find scrape gaps for each monitored target, including ongoing gaps."""
    return incidents.detect_scrape_gaps(
        Capture(spark, data_dir).metric_samples(), as_of
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message count, bytes and peak messages per second by topic and minute, for broker sizing."""
    capture = Capture(spark, data_dir)
    return capacity.topic_throughput(
        capture.boat_topic()
        .read(spark)
        .unionByName(capture.result_topics().read(spark))
    )


def broker_capacity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each broker's produce latency on its message rate, for capacity planning."""
    return capacity.fit_broker_capacity(Capture(spark, data_dir).metric_samples())
