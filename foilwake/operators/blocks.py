"""Running aggregates over groups of any size.

A window function sends a whole group to one task. To avoid that, each group is split into *blocks*:
contiguous ranges of its sort order, identified by ``BLOCK_COLUMN``. Blocks are processed in
parallel, and only one summary row per block goes through the per-group window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    desc,
    isnull,
    lit,
    monotonically_increasing_id,
)

from foilwake.session import materialize

BLOCK_COLUMN = "_block"
ROWS_PER_BLOCK = 32_768


def assign_range_blocks(
    rows: DataFrame, *order: str, size: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Range-partition and sort rows by ``order``, then assign them to blocks of at most ``size`` rows.

    Range boundaries depend on sampling, so the result is materialized to give all consumers the same blocks.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumn(
            BLOCK_COLUMN, call_function("div", monotonically_increasing_id(), lit(size))
        )
    )


def with_prefix_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    agg_func: Callable[[str], Column],
    **values: Column,
) -> DataFrame:
    """Add one column per named value, aggregating it over all preceding rows in the group.

    ``rows`` must have a ``BLOCK_COLUMN`` that is non-decreasing in ``order``. ``agg_func`` must be
    able to merge its own partial results, like ``sum`` or ``max``. The first row of a group gets
    null. Each block is seeded with a temporary row holding the aggregate of all preceding blocks.
    """
    rows = rows.withColumns(values)
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        rows.groupBy(*keys, BLOCK_COLUMN)
        .agg(*(agg_func(name).alias(name) for name in values))
        .withColumns(
            {
                "_head": lit(True),
                **{name: agg_func(name).over(preceding_blocks) for name in values},
            }
        )
    )
    preceding_rows = (
        Window.partitionBy(*keys, BLOCK_COLUMN)
        .orderBy(desc("_head"), order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.unionByName(seed_df, allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(preceding_rows) for name in values})
        .filter(isnull("_head"))
        .drop("_head")
    )


def with_row_index(
    rows: DataFrame, keys: Sequence[str], order: str, index_col: str
) -> DataFrame:
    """Add a zero-based row index per group, sorted by ``order``. ``rows`` must have a ``BLOCK_COLUMN``."""
    indexed_df = with_prefix_aggregates(
        rows, keys, order, F.sum, **{index_col: lit(1).cast("bigint")}
    )
    return indexed_df.withColumn(index_col, coalesce(index_col, lit(0)))
