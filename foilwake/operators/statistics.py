"""Exact summary statistics, including quantiles, for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, sqrt, try_divide, when

from foilwake.functions.columns import finite_or_null
from foilwake.operators.blocks import BLOCK_COLUMN, ROWS_PER_BLOCK, assign_range_blocks


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: Column,
    quantiles: Mapping[str, float],
    interpolate: bool = True,
    block_size: int = ROWS_PER_BLOCK,
    times: str | None = None,
) -> DataFrame:
    """Return the counts, moments and exact quantiles of ``value_expr``, with one row per group of non-null keys.

    The columns are ``value_count``, ``null_count``, ``min_value``, ``max_value``, ``mean_value``,
    ``std_value`` (sample standard deviation) and one per quantile. Quantile q has zero-based rank
    q * (n - 1); it is interpolated linearly or, if ``interpolate`` is false, the rank is rounded half up.
    ``times`` optionally names a column of frequency weights.

    Spark's ``percentile`` holds a whole group in the memory of one task. This function instead builds a
    histogram of distinct values, sorts it across the cluster and splits it into blocks, then derives
    each value's ranks using the cumulative counts of the preceding blocks.
    """
    counts_df = df.groupBy(*keys, value_expr.alias("_value")).agg(
        (F.sum(times) if times else F.count("*")).alias("_rows")
    )
    histogram_df = assign_range_blocks(counts_df, *keys, "_value", size=block_size)
    value = col("_value")
    weight = when(value.isNotNull(), col("_rows")).otherwise(0)

    cumulative_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_totals_df = (
        histogram_df.groupBy(*keys, BLOCK_COLUMN)
        .agg(F.sum(weight).alias("_weight"), F.sum(weight * value).alias("_sum"))
        .select(
            *keys,
            BLOCK_COLUMN,
            (F.sum("_weight").over(cumulative_window) - col("_weight")).alias(
                "_before"
            ),
            F.sum("_weight").over(group_window).alias("_count"),
            try_divide(
                F.sum("_sum").over(group_window), F.sum("_weight").over(group_window)
            ).alias("_mean"),
        )
    )
    # Use a shuffle hash join: the window needs the same shuffle, and the build side has only one row per group and block.
    ranked_df = histogram_df.join(
        block_totals_df.hint("shuffle_hash"), [*keys, BLOCK_COLUMN]
    ).withColumn(
        "_up_to",
        col("_before")
        + F.sum(weight).over(Window.partitionBy(*keys, BLOCK_COLUMN).orderBy("_value")),
    )

    count = F.max("_count")
    min_value = F.min(value)
    max_value = F.max(value)
    sum_squared_deviations = when(min_value == max_value, 0.0).otherwise(
        F.sum(weight * (value - col("_mean")) ** 2)
    )
    return ranked_df.groupBy(*keys).agg(
        count.alias("value_count"),
        (F.sum("_rows") - count).alias("null_count"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        when(min_value == max_value, min_value)
        .otherwise(finite_or_null(F.max("_mean")))
        .alias("mean_value"),
        when(
            count > 1, finite_or_null(sqrt(sum_squared_deviations / (count - 1)))
        ).alias("std_value"),
        *(
            _quantile(probability, interpolate).alias(name)
            for name, probability in quantiles.items()
        ),
    )


def _quantile(probability: float, interpolate: bool) -> Column:
    rank = (col("_count") - 1) * probability
    if not interpolate:
        return _value_at_rank(floor(rank + 0.5))
    lower = _value_at_rank(floor(rank))
    upper = _value_at_rank(ceil(rank))
    fraction = F.max(rank - floor(rank))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def _value_at_rank(rank: Column) -> Column:
    return F.min(when(col("_up_to") > rank, col("_value")))
