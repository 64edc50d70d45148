"""Archive profiling with exact statistics, or single-pass sketches where exact results are too expensive.

Sketches are built for all columns of the wide rows before unpivoting to one row per column, so the
shuffle carries only kilobytes per task and group. They are merged in two stages to limit fan-in,
so no single task has to merge a sketch from every upstream task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from foilwake.functions.columns import (
    string_array_literal,
    finite_or_null,
    all_not_null,
)
from foilwake.functions.sailing import is_racing
from foilwake.functions.times import seconds_between, utc_day
from foilwake.operators.statistics import describe
from foilwake.schema import NUMERIC_COLUMNS, TEXT_COLUMNS
from foilwake.sources.archive import samples

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_DISTINCT_PRECISION = 14

_TASKS_PER_MERGE = 1_000


def describe_racing(telemetry: DataFrame) -> DataFrame:
    """Compute counts, mean, stddev, min, max and exact nearest-rank quartiles per numeric field while racing."""
    racing_samples = samples(telemetry.filter(is_racing()), *NUMERIC_COLUMNS)
    unpivoted = racing_samples.select(
        posexplode(array(*NUMERIC_COLUMNS)).alias("place", "value")
    )
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    field_stats = describe(
        unpivoted, ["place"], finite_or_null("value"), quartiles, interpolate=False
    )
    all_fields = telemetry.sparkSession.range(
        len(NUMERIC_COLUMNS), numPartitions=1
    ).selectExpr("int(id) AS place")
    return all_fields.join(field_stats, "place", "left").select(
        get(string_array_literal(NUMERIC_COLUMNS), "place").alias("column_name"),
        *(coalesce(name, lit(0)).alias(name) for name in ("value_count", "null_count")),
        *("mean_value", "std_value", "min_value", *quartiles, "max_value"),
    )


def estimate_sensor_quantiles(
    telemetry: DataFrame, sketch_size: int = 800
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each numeric field per boat, over racing rows.

    Uses KLL sketches (Karnin, Lang and Liberty, 2016). Each estimate is an observed value, and its
    normalized rank error is below 3 / ``sketch_size`` with 99% confidence.
    """

    def build_sketch_aggs(column: str) -> dict[str, Column]:
        value = finite_or_null(column)
        return {
            "value_count": count(value),
            "sketch": kll_sketch_agg_double(value, sketch_size),
        }

    return (
        _build_partial_sketches(
            telemetry.filter(is_racing()), ["boat"], NUMERIC_COLUMNS, build_sketch_aggs
        )
        .filter(col("value_count") > 0)
        .groupBy("boat", "column_name")
        .agg(
            *_sum_aggs("value_count"),
            *_quantile_aggs({"p05": 0.05, "p50": 0.5, "p95": 0.95}),
        )
    )


def distinct_values(telemetry: DataFrame) -> DataFrame:
    """Estimate the distinct count of each text field, per ingest day and overall (period ``all``).

    The overall counts are computed by merging the daily sketches.
    """

    def build_sketch_aggs(column: str) -> dict[str, Column]:
        # Hash the values first because the HLL sketch ignores empty strings.
        hll_sketch = hll_sketch_agg(
            when(all_not_null(column), xxhash64(column)), _DISTINCT_PRECISION
        )
        return {
            "row_count": count("*"),
            "null_count": count("*") - count(column),
            "sketch": hll_sketch,
        }

    return (
        _build_partial_sketches(
            telemetry.withColumn("day", utc_day("ingest_time")),
            ["day"],
            TEXT_COLUMNS,
            build_sketch_aggs,
        )
        .withColumn("period", explode(array(col("day").cast("string"), lit("all"))))
        .groupBy("period", "column_name")
        .agg(
            *_sum_aggs("row_count", "null_count"),
            hll_union_agg("sketch").alias("distinct_values"),
        )
        .withColumn("distinct_values", hll_sketch_estimate("distinct_values"))
    )


def estimate_frequent_values(
    telemetry: DataFrame, min_fraction: float = 0.015, num_counters: int = 2_000
) -> DataFrame:
    """Find values estimated to make up at least ``min_fraction`` of each text field's non-null values.

    Uses a frequent-items sketch with a fixed number of counters per field. The error of each estimate
    is at most 3.5 / ``num_counters`` times the field's ``total``.
    """
    # Upper bound on the number of values that can reach min_fraction, plus one slot for null.
    max_candidates = int(1 / min_fraction) + 2
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_candidates})"
    )

    def build_sketch_aggs(column: str) -> dict[str, Column]:
        return {
            "total": count(column),
            "sketch": F.expr(f"approx_top_k_accumulate(`{column}`, {num_counters})"),
        }

    return (
        _build_partial_sketches(telemetry, [], TEXT_COLUMNS, build_sketch_aggs)
        .groupBy("column_name")
        .agg(*_sum_aggs("total"), top_k.alias("commonest"))
        .select("column_name", inline("commonest").alias("value", "estimate"), "total")
        .filter(
            all_not_null("value") & (col("estimate") >= min_fraction * col("total"))
        )
    )


def estimate_ingest_delays(telemetry: DataFrame, sketch_size: int = 5_000) -> DataFrame:
    """Estimate ingest delay quantiles in seconds, per source and ingest day.

    The counts and maximum are exact. See :func:`estimate_sensor_quantiles` for the quantile error bound.
    """

    def build_sketch_aggs(column: str) -> dict[str, Column]:
        return {
            "row_count": count("*"),
            "over_one_second": count_if(col(column) > 1),
            "max_delay": F.max(column),
            "sketch": kll_sketch_agg_double(column, sketch_size),
        }

    delays = telemetry.filter(all_not_null("event_time")).select(
        "source",
        utc_day("ingest_time").alias("day"),
        seconds_between("event_time", "ingest_time").alias("delay"),
    )
    quantiles = _quantile_aggs({"p50": 0.5, "p95": 0.95, "p99": 0.99})
    return (
        _build_partial_sketches(delays, ["source", "day"], ["delay"], build_sketch_aggs)
        .groupBy("source", "day")
        .agg(
            *_sum_aggs("row_count", "over_one_second"),
            F.max("max_delay").alias("max_delay"),
            *quantiles,
        )
    )


def _build_partial_sketches(
    df: DataFrame,
    keys: Sequence[str],
    columns: Iterable[str],
    build_aggs: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Build partial aggregates per group and ``column_name``, each covering a bounded number of input partitions."""

    def build_agg_struct(column: str) -> Column:
        aliased_aggs = (expr.alias(name) for name, expr in build_aggs(column).items())
        return struct(lit(column).alias("column_name"), *aliased_aggs)

    return (
        df.groupBy(*keys, floor(spark_partition_id() / _TASKS_PER_MERGE))
        .agg(array(*map(build_agg_struct, columns)).alias("entries"))
        .select(*keys, inline("entries"))
    )


def _sum_aggs(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _quantile_aggs(probabilities: Mapping[str, float]) -> list[Column]:
    """Return aggregate expressions that extract all quantiles from a single merged KLL sketch per group."""
    quantiles = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch"), lit(list(probabilities.values()))
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
