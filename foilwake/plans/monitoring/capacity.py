"""Pipeline throughput metrics and broker capacity modelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
    regr_r2,
    regr_slope,
    when,
)

from foilwake.functions.columns import finite_or_null, all_not_null
from foilwake.functions.times import window_start
from foilwake.plans.monitoring import metrics

# Well above the relative floating-point error from summing the same readings in a different order.
_RELATIVE_TOLERANCE = 1e-13


def compute_operator_throughput(
    samples: DataFrame, window_seconds: int = 300
) -> DataFrame:
    """Sum input records per stream operator and window across all workers, handling counter resets."""
    value = col("value")
    previous_value = col("previous.value")
    return (
        metrics.SERIES_TIMELINE.with_previous(
            metrics.get_readings(samples, metrics.RECORDS_IN),
            ["value"],
            all_not_null("previous"),
        )
        .groupBy(
            "operator_name", window_start("ts", window_seconds).alias("window_start")
        )
        .agg(
            finite_or_null(
                F.sum(metrics.counter_increase(previous_value, value))
            ).alias("records"),
            count_if(value < previous_value).alias("restarts"),
            count_distinct("instance").alias("workers"),
        )
        .withColumn("per_second", col("records") / window_seconds)
    )


def topic_throughput(messages: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Compute message count, payload bytes and peak messages per second by topic and ingest-time window."""
    payload_size = coalesce(octet_length("payload"), lit(0)).cast("bigint")
    return (
        messages.groupBy("topic", window_start("ingest_time").alias("second"))
        .agg(
            count("*").alias("messages"),
            F.sum(payload_size).alias("bytes"),
            F.max(payload_size).alias("largest"),
        )
        .groupBy("topic", window_start("second", window_seconds).alias("window_start"))
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("bytes").alias("payload_bytes"),
            F.max("largest").alias("largest_bytes"),
            (F.sum("messages") / window_seconds).alias("per_second"),
            F.max("messages").alias("peak_per_second"),
        )
    )


def fit_broker_capacity(samples: DataFrame) -> DataFrame:
    """Fit a least-squares linear regression of produce latency on total message rate for each broker.

    The coefficients are null if fewer than three scrapes have both metrics, or if the rate is constant.
    """
    metric, value = col("metric"), col("value")
    observations = (
        metrics.get_readings(samples, metrics.MESSAGES_IN, metrics.PRODUCE_LATENCY)
        .groupBy("job", "instance", "ts")
        .agg(
            F.sum(when(metric == metrics.MESSAGES_IN, value)).alias("rate"),
            avg(when(metric == metrics.PRODUCE_LATENCY, value)).alias("latency"),
        )
        .filter(all_not_null("rate", "latency"))
    )
    can_fit = (count("*") >= 3) & _has_variation("rate")
    slope = when(
        can_fit,
        when(_has_variation("latency"), regr_slope("latency", "rate")).otherwise(0.0),
    )
    return observations.groupBy("job", "instance").agg(
        count("*").alias("observations"),
        finite_or_null(F.max("rate")).alias("max_rate"),
        finite_or_null(slope).alias("slope"),
        finite_or_null(avg("latency") - slope * avg("rate")).alias("intercept"),
        finite_or_null(
            when(can_fit & _has_variation("latency"), regr_r2("latency", "rate"))
        ).alias("r_squared"),
    )


def _has_variation(column: str) -> Column:
    return F.max(column) - F.min(column) > _RELATIVE_TOLERANCE * F.abs(F.max(column))
