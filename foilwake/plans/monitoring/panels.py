"""Bottleneck and broker dashboard panels, computed from metric samples."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from foilwake.functions.columns import finite_or_null
from foilwake.functions.display import ColourThresholds, map_lookup
from foilwake.functions.times import (
    MICROS_PER_SECOND,
    seconds_between,
    window_index,
    window_start,
)
from foilwake.operators.blocks import BLOCK_COLUMN
from foilwake.operators.timeline import first_since, sum_between
from foilwake.plans.monitoring import metrics
from foilwake.plans.monitoring.metrics import SERIES_TIMELINE, SERIES_KEY
from foilwake.schema import METRIC_LABELS

STORE_OUTPUT = "influxdb_v2"

# Panel name and colour thresholds for each bottleneck metric.
BOTTLENECK_PANELS = {
    metrics.BROKER_IDLE: (
        "broker_idle",
        ColourThresholds("red", {10: "yellow", 20: "green"}),
    ),
    metrics.WORKER_LOAD: (
        "worker_load",
        ColourThresholds("green", {0.7: "yellow", 0.9: "red"}),
    ),
    metrics.CPU_IDLE: (
        "store_cpu",
        ColourThresholds("green", {80: "yellow", 90: "red"}),
    ),
}

# Full-scale value for each CPU gauge, and the red threshold as a percentage of full scale.
CPU_FULL_SCALE = {metrics.WORKER_LOAD: 1.0, metrics.CPU_SYSTEM: 100.0}
CPU_RED_PERCENT = 80

BROKER_PANELS = {
    metrics.MESSAGES_IN: "messages_in",
    metrics.QUEUE_TIME: "queue_time",
    metrics.PRODUCE_LATENCY: "produce_latency",
}


def bottleneck_gauges(samples: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest broker idle percentage, worker load and store CPU usage per series, with colour bands."""
    metric, value = col("metric"), col("value")
    panel = map_lookup(
        metric, {name: title for name, (title, _) in BOTTLENECK_PANELS.items()}
    )
    band = _band_by_metric(
        {name: thresholds for name, (_, thresholds) in BOTTLENECK_PANELS.items()}
    )
    return (
        metrics.get_latest_readings(samples, as_of, *BOTTLENECK_PANELS)
        .withColumn(
            "value", when(metric == metrics.CPU_IDLE, 100 - value).otherwise(value)
        )
        .select(panel.alias("panel"), *METRIC_LABELS, "ts", "value", band.alias("band"))
    )


def host_cpu_gauges(samples: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest worker load and total system CPU usage per host, as a percentage of full scale."""
    host_samples = samples.filter(
        (col("metric") != metrics.CPU_SYSTEM) | (col("cpu") == "cpu-total")
    )
    thresholds = {
        name: ColourThresholds.in_percent("green", {CPU_RED_PERCENT: "red"}, scale)
        for name, scale in CPU_FULL_SCALE.items()
    }
    percent = col("value") * (100 / map_lookup("metric", CPU_FULL_SCALE))
    latest_readings = metrics.get_latest_readings(host_samples, as_of, *CPU_FULL_SCALE)
    return latest_readings.withColumns(
        {"percent": finite_or_null(percent), "band": _band_by_metric(thresholds)}
    )


def label_history(samples: DataFrame) -> DataFrame:
    """Return time series of messages per topic, records per operator and stored series count, with legends."""
    legends = {
        metrics.MESSAGES_IN: col("topic"),
        metrics.RECORDS_IN: col("operator_name"),
        metrics.STORED_SERIES: lit("Time Series Count"),
    }
    return metrics.get_readings(samples, *legends).select(
        *SERIES_KEY, _by_metric(legends).alias("legend"), "ts", "value"
    )


def compute_counter_rates(readings: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Compute per-second counter rates over a trailing window at each reading, handling counter resets.

    The rate is measured between the window's first and last readings and is not extrapolated to its
    boundaries, so windows with a single reading are omitted.

    Each window combines the tail of one fixed bucket of ``window_seconds`` with the head of the next.
    Running sums of both take constant time per reading and lose no precision to outliers outside the window.
    """
    start_offset = 1 - window_seconds * MICROS_PER_SECOND
    bucket = window_index("ts", window_seconds)
    bucket_window = Window.partitionBy(bucket, BLOCK_COLUMN, *SERIES_KEY)

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        increase_to_next = metrics.counter_increase(
            col("value"), lead("value").over(window)
        )
        suffix_sum = F.sum(increase_to_next).over(bucket_window.orderBy(desc("ts")))
        return {
            "readings": sum_between(lit(1), window, start_offset, 0),
            "head": F.sum(increase_to_next).over(
                bucket_window.orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
            ),
            "first": first_since(
                struct("ts", suffix_sum.alias("tail")), window, start_offset
            ),
        }

    previous_bucket_increase = when(
        window_index("first.ts", window_seconds) < bucket, col("first.tail")
    )
    rate = finite_or_null(
        (zeroifnull(previous_bucket_increase) + zeroifnull("head"))
        / seconds_between("first.ts", "ts")
    )
    windowed_readings = SERIES_TIMELINE.with_surroundings(
        readings, build_window_columns, seconds_before=window_seconds
    )
    return windowed_readings.filter(col("readings") > 1).select(
        *SERIES_KEY, "ts", "readings", rate.alias("rate")
    )


def store_write_rates(samples: DataFrame, output: str = STORE_OUTPUT) -> DataFrame:
    """Compute per-second rates of points written and seconds spent writing, over a trailing minute."""
    rates = compute_counter_rates(
        metrics.get_readings(
            samples, metrics.POINTS_WRITTEN, metrics.WRITE_NANOS, output=output
        )
    )
    unit_divisor = when(col("metric") == metrics.WRITE_NANOS, 1e9).otherwise(1.0)
    return rates.withColumn("rate", col("rate") / unit_divisor)


def broker_overview(samples: DataFrame, step_seconds: int = 30) -> DataFrame:
    """Compute total incoming message rate, total queue time by job and mean produce latency per step.

    Each series contributes only its latest reading within a step.
    """
    metric = col("metric")
    value = when(metric == metrics.PRODUCE_LATENCY, avg("value")).otherwise(
        F.sum("value")
    )
    return (
        metrics.select(samples, *BROKER_PANELS)
        .groupBy(*SERIES_KEY, window_start("ts", step_seconds).alias("window_start"))
        .agg(metrics.latest_value().alias("value"))
        .withColumn("job", when(metric == metrics.QUEUE_TIME, col("job")))
        .groupBy("metric", "job", "window_start")
        .agg(finite_or_null(value).alias("value"), count("*").alias("series_count"))
        .select(
            map_lookup(metric, BROKER_PANELS).alias("panel"),
            "job",
            "window_start",
            "value",
            "series_count",
        )
    )


def _by_metric(exprs_by_metric: dict[str, Column]) -> Column:
    return coalesce(
        *(when(col("metric") == name, expr) for name, expr in exprs_by_metric.items())
    )


def _band_by_metric(thresholds_by_metric: dict[str, ColourThresholds]) -> Column:
    return _by_metric(
        {
            name: thresholds.of("value")
            for name, thresholds in thresholds_by_metric.items()
        }
    )
