"""Aggregates over one-second windows, computed in a single pass or by merging partial aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    window,
)

from foilwake.functions.columns import ColumnOrName, as_column, finite_or_null

ONE_SECOND = "1 second"


class MergeableAggregate(NamedTuple):
    """An aggregate in three steps: ``part`` computes a partial result, ``merge`` combines partials and ``value`` finalises one."""

    part: Column
    merge: Callable[[Column], Column]
    value: Callable[[Column], Column]


def max_aggregate(column: ColumnOrName) -> MergeableAggregate:
    """Build an aggregate for the maximum value."""
    return MergeableAggregate(F.max(column), F.max, lambda partial: partial)


def total(column: ColumnOrName) -> MergeableAggregate:
    """Build an aggregate for the sum, which is 0 if there are no non-null values."""
    return MergeableAggregate(
        F.sum(column),
        F.sum,
        lambda partial: finite_or_null(coalesce(partial, lit(0.0))),
    )


def mean(column: ColumnOrName) -> MergeableAggregate:
    """Build an aggregate for the arithmetic mean, which is null if there are no values or the sum overflows."""
    return MergeableAggregate(
        array(F.sum(column), count(column)),
        lambda partial: array(F.sum(partial[0]), F.sum(partial[1])),
        lambda partial: finite_or_null(try_divide(partial[0], partial[1])),
    )


def latest(column: ColumnOrName, order_by: ColumnOrName) -> MergeableAggregate:
    """Build an aggregate for the last non-null value when sorted by ``order_by``."""
    sortable_value = struct(
        as_column(order_by).alias("place"), as_column(column).alias("value")
    )
    return MergeableAggregate(
        F.max(when(isnotnull(column), sortable_value)),
        F.max,
        lambda partial: partial.value,
    )


def window_bounds() -> list[Column]:
    """Return the start and end columns of the ``window`` that rows were grouped by."""
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


class WindowedAggregation:
    """Named aggregates per key and window. Column order is keys, any ``timestamp``, window bounds, then other aggregates."""

    def __init__(self, keys: Sequence[str], **aggregates: MergeableAggregate) -> None:
        self.keys = tuple(keys)
        self.window_keys = ("window_start", "window_end", *keys)
        self._figures = aggregates
        leading_columns = [name for name in aggregates if name == "timestamp"]
        self.columns = list(
            dict.fromkeys(
                [*keys, *leading_columns, "window_start", "window_end", *aggregates]
            )
        )

    def windows(
        self,
        events_df: DataFrame,
        time_col: str,
        *extra_aggs: Column,
        duration: str = ONE_SECOND,
    ) -> DataFrame:
        """Aggregate batch or streaming events over tumbling windows of ``time_col``, including any ``extra_aggs``."""
        final_exprs = (
            agg.value(agg.part).alias(name) for name, agg in self._figures.items()
        )
        aggregated_df = events_df.groupBy(*self.keys, window(time_col, duration)).agg(
            *final_exprs, *extra_aggs
        )
        return self._in_order(
            aggregated_df.select("*", *window_bounds()).drop("window")
        )

    def parts(self, events_df: DataFrame, time_col: str) -> DataFrame:
        """Compute partial aggregates for each one-second window of ``time_col``."""
        partial_exprs = (agg.part.alias(name) for name, agg in self._figures.items())
        aggregated_df = events_df.groupBy(*self.keys, window(time_col, ONE_SECOND)).agg(
            *partial_exprs
        )
        return aggregated_df.select("*", *window_bounds()).drop("window")

    def merged(self, partials_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Merge partial aggregates into the final values for each window."""
        merge_exprs = (
            agg.merge(col(name)).alias(name) for name, agg in self._figures.items()
        )
        merged_df = partials_df.groupBy(*self.window_keys).agg(
            *merge_exprs, *extra_aggs
        )
        final_exprs = {
            name: agg.value(col(name)) for name, agg in self._figures.items()
        }
        return self._in_order(merged_df.withColumns(final_exprs))

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df.select(
            *self.columns, *(name for name in df.columns if name not in self.columns)
        )
