"""Detection of overload episodes and scrape gaps in pipeline metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, lit, when

from foilwake.functions.display import map_lookup
from foilwake.functions.times import timestamp_literal, seconds_between, window_start
from foilwake.operators.timeline import Timeline
from foilwake.plans.monitoring import metrics
from foilwake.plans.monitoring.metrics import SERIES_TIMELINE, SERIES_KEY

LOAD_METRICS = (metrics.BROKER_IDLE, metrics.WORKER_LOAD, metrics.CPU_IDLE)
ALERT_SECONDS = 120

# Default scrape interval in seconds, and per-job overrides.
SCRAPE_SECONDS = 30
SCRAPE_SECONDS_BY_JOB = {"prometheus": 15}

_TARGET_KEY = ("job", "instance")
_TARGET_TIMELINE = Timeline(_TARGET_KEY, "ts", SERIES_TIMELINE.block_seconds)


def is_overloaded() -> Column:
    """Check whether a load metric reading is in its gauge's red band."""
    metric, value = col("metric"), col("value")
    return (
        when(metric == metrics.BROKER_IDLE, value < 10)
        .when(metric == metrics.WORKER_LOAD, value >= 0.9)
        .when(metric == metrics.CPU_IDLE, value <= 10)
    )


def _worst_value(min_value: Column, max_value: Column) -> Column:
    return (
        when(col("metric") == metrics.WORKER_LOAD, max_value)
        .otherwise(min_value)
        .alias("worst")
    )


def detect_overload_episodes(
    samples: DataFrame, max_gap_seconds: int = 300
) -> DataFrame:
    """Return each run of consecutive overloaded readings per series, with its length and worst value."""
    episodes = SERIES_TIMELINE.runs(
        metrics.get_readings(samples, *LOAD_METRICS),
        state=when(is_overloaded(), True),
        max_gap_seconds=max_gap_seconds,
        least=(F.min, "value"),
        greatest=(F.max, "value"),
    )
    return episodes.select(
        *SERIES_KEY,
        col("start_time").alias("start_ts"),
        col("end_time").alias("end_ts"),
        col("points").alias("readings"),
        _worst_value(col("least"), col("greatest")),
    )


def evaluate_overload_windows(
    readings: DataFrame, window_seconds: int = ALERT_SECONDS
) -> DataFrame:
    """Aggregate load readings per series and window; ``firing`` requires at least two readings, all overloaded."""
    return readings.groupBy(
        *SERIES_KEY, window_start("ts", window_seconds).alias("window_start")
    ).agg(
        count("*").alias("readings"),
        _worst_value(F.min("value"), F.max("value")),
        ((count("*") > 1) & bool_and(is_overloaded())).alias("firing"),
    )


def detect_scrape_gaps(
    samples: DataFrame, as_of: datetime, tolerance: float = 1.5
) -> DataFrame:
    """Find gaps longer than ``tolerance`` times each target's scrape interval.

    A gap is ``ongoing`` if scraping has not resumed by ``as_of``.
    """
    max_gap_seconds = tolerance * coalesce(
        map_lookup("job", SCRAPE_SECONDS_BY_JOB), lit(SCRAPE_SECONDS)
    )
    scrapes = samples.filter(col("ts") <= timestamp_literal(as_of)).select(
        *_TARGET_KEY, "ts"
    )

    def build_gap_columns(start: Column, end: Column, ongoing: bool) -> list[Column]:
        duration = seconds_between(start, end).alias("seconds")
        return [
            start.alias("gap_start"),
            end.alias("gap_end"),
            duration,
            lit(ongoing).alias("ongoing"),
        ]

    closed_gaps = _TARGET_TIMELINE.with_previous(
        scrapes.distinct(),
        [],
        where=seconds_between("previous.ts", "ts") > max_gap_seconds,
    )
    trailing_gaps = scrapes.groupBy(*_TARGET_KEY).agg(
        *build_gap_columns(F.max("ts"), timestamp_literal(as_of), ongoing=True)
    )
    return closed_gaps.select(
        *_TARGET_KEY, *build_gap_columns(col("previous.ts"), col("ts"), ongoing=False)
    ).unionByName(trailing_gaps.filter(col("seconds") > max_gap_seconds))
