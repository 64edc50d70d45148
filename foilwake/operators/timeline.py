"""Order-dependent operations on many time series at once, without requiring a series to fit in one task.

Each series is split into fixed-duration blocks that are processed independently. Only the boundary
rows, at most two per block, are then combined per series, so the results are exact regardless of
the length of a series or its gaps.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    first,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    unix_micros,
    when,
)

from foilwake.functions.columns import ColumnOrName
from foilwake.functions.times import (
    MICROS_PER_SECOND,
    add_seconds,
    seconds_between,
    window_index,
)
from foilwake.operators.blocks import BLOCK_COLUMN, with_prefix_aggregates

Measure = tuple[Callable[[ColumnOrName], Column], ColumnOrName]

_SUBPARTITION_COLUMN = "_lane"

# After this many time constants a reading's weight, 4e-18, is below the precision of a double.
_LOOKBACK_TIME_CONSTANTS = 40


@dataclass(frozen=True)
class Timeline:
    """Block-partitioned operations on time series with one row per ``keys`` and non-null ``time``."""

    keys: tuple[str, ...]
    time: str
    block_seconds: int

    def with_previous(
        self, df: DataFrame, columns: Sequence[str], where: Column
    ) -> DataFrame:
        """Add a ``previous`` struct with the preceding row's time and ``columns``, or null for a series' first row.

        Only rows matching ``where``, which may reference the struct, are returned. Most other rows
        are filtered out before the second shuffle.
        """
        current_row = struct(self.time, *columns)
        lagged_df = self._blocked(df).withColumns(
            {
                "previous": lag(current_row).over(self._in(BLOCK_COLUMN)),
                "_next": lead(self.time).over(self._in(BLOCK_COLUMN)),
            }
        )
        return (
            _assign_subpartitions(
                lagged_df, at_edge=isnull("previous") | isnull("_next"), wanted=where
            )
            .withColumn(
                "previous",
                coalesce(
                    "previous", lag(current_row).over(self._in(_SUBPARTITION_COLUMN))
                ),
            )
            .filter(where)
            .drop(BLOCK_COLUMN, _SUBPARTITION_COLUMN, "_next")
        )

    def runs(
        self, df: DataFrame, state: Column, max_gap_seconds: float, **measures: Measure
    ) -> DataFrame:
        """Return one row per maximal run of consecutive rows with the same non-null state and no gap over ``max_gap_seconds``.

        Each run has the keys, ``state``, ``start_time``, ``end_time``, ``points`` and ``next_time``
        (the time of the series' first row after the run). Each measure pairs an aggregate function that can
        merge its own partial results (``sum``, ``min``, ``max``, ``bool_and``) with the column to aggregate.
        """
        partial_runs_df = self._pieces(
            df.withColumn("state", state), max_gap_seconds, measures
        )
        subpartition_window = Window.partitionBy(
            *self.keys, _SUBPARTITION_COLUMN
        ).orderBy("start_time")
        continues_run = (
            col("_opens_block")
            & (col("state") == lag("state").over(subpartition_window))
            & (
                seconds_between(lag("end_time").over(subpartition_window), "start_time")
                <= max_gap_seconds
            )
        )
        return (
            _assign_subpartitions(
                partial_runs_df,
                at_edge=col("_opens_block") | isnull("next_time"),
                wanted=isnotnull("state"),
            )
            .withColumns(
                {
                    "_starts": ~continues_run.eqNullSafe(True),
                    "next_time": coalesce(
                        "next_time", lead("start_time").over(subpartition_window)
                    ),
                }
            )
            .withColumn("_run", count_if("_starts").over(subpartition_window))
            .filter(isnotnull("state"))
            .groupBy(*self.keys, _SUBPARTITION_COLUMN, "_run", "state")
            .agg(
                F.min("start_time").alias("start_time"),
                F.max("end_time").alias("end_time"),
                F.sum("points").alias("points"),
                max_by("next_time", "end_time").alias("next_time"),
                *(
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in measures.items()
                ),
            )
            .drop(_SUBPARTITION_COLUMN, "_run")
        )

    def with_surroundings(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        seconds_before: float,
        seconds_after: float = 0,
    ) -> DataFrame:
        """Add window function columns that look back at most ``seconds_before`` and ahead at most ``seconds_after``.

        ``build_columns`` receives a window ordered by epoch microseconds. Rows near a block boundary are
        replicated into the neighbouring block, so a single shuffle is enough.
        """
        target_blocks = sequence(
            self._block_of(add_seconds(self.time, -seconds_after)),
            self._block_of(add_seconds(self.time, seconds_before)),
        )
        return (
            df.drop(BLOCK_COLUMN)
            .select(
                "*",
                explode(target_blocks).alias(BLOCK_COLUMN),
                unix_micros(self.time).alias("_micros"),
            )
            .withColumns(
                dict(
                    build_columns(
                        Window.partitionBy(BLOCK_COLUMN, *self.keys).orderBy("_micros")
                    )
                )
            )
            .filter(col(BLOCK_COLUMN) == self._block_of(self.time))
            .drop("_micros")
        )

    def fill_forward(self, df: DataFrame, column: str) -> DataFrame:
        """Forward-fill nulls in ``column`` with the series' last non-null value, regardless of its age."""
        observation = when(isnotnull(column), struct(self.time, column))
        filled_df = with_prefix_aggregates(
            self._blocked(df), self.keys, self.time, F.max, _known=observation
        )
        return filled_df.withColumn(
            column, coalesce(column, col("_known")[column])
        ).drop("_known")

    def damp(
        self, df: DataFrame, columns: Sequence[str], time_constant: float
    ) -> DataFrame:
        """Replace non-null readings with their exponential moving average (EMA), allowing for irregular sampling.

        The EMA equals the reading minus the sum of all changes so far, each decayed by its age.
        That is a cumulative sum, so no recursion is needed and a constant series stays exactly constant.
        """
        lookback_seconds = _LOOKBACK_TIME_CONSTANTS * time_constant
        # Limit blocks to a few lookback periods so the exponentials do not overflow a double.
        timeline = Timeline(
            self.keys,
            self.time,
            min(self.block_seconds, max(1, int(5 * lookback_seconds))),
        )

        def build_ema_columns(window: WindowSpec) -> dict[str, Column]:
            offset_micros = unix_micros(self.time) - col(BLOCK_COLUMN) * (
                timeline.block_seconds * MICROS_PER_SECOND
            )
            weight = exp(offset_micros / (time_constant * MICROS_PER_SECOND))
            cumulative_window = window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )

            def compute_ema(reading: Column) -> Column:
                weighted_delta = (reading - lag(reading).over(window)) * lag(
                    weight
                ).over(window)
                return (
                    reading
                    - coalesce(F.sum(weighted_delta).over(cumulative_window), lit(0.0))
                    / weight
                )

            return {name: compute_ema(col(name)) for name in columns}

        return timeline.with_surroundings(
            df, build_ema_columns, seconds_before=lookback_seconds
        ).drop(BLOCK_COLUMN)

    def _pieces(
        self, df: DataFrame, max_gap_seconds: float, measures: Mapping[str, Measure]
    ) -> DataFrame:
        """Compute the partial runs within each block, including runs with a null state."""
        block_window = self._in(BLOCK_COLUMN)
        previous_time = lag(self.time).over(block_window)
        continues_run = col("state").eqNullSafe(lag("state").over(block_window)) & (
            seconds_between(previous_time, self.time) <= max_gap_seconds
        )
        boundary_columns = {
            "_starts": ~continues_run.eqNullSafe(True),
            "_opens_block": previous_time.isNull(),
            "next_time": lead(self.time).over(block_window),
        }
        return (
            self._blocked(df)
            .withColumns(boundary_columns)
            .withColumn("_piece", count_if("_starts").over(block_window))
            .groupBy(BLOCK_COLUMN, *self.keys, "_piece", "state")
            .agg(
                F.min(self.time).alias("start_time"),
                F.max(self.time).alias("end_time"),
                count("*").alias("points"),
                bool_or("_opens_block").alias("_opens_block"),
                max_by("next_time", self.time).alias("next_time"),
                *(
                    agg_func(value).alias(name)
                    for name, (agg_func, value) in measures.items()
                ),
            )
        )

    def _block_of(self, time_col: ColumnOrName) -> Column:
        return window_index(time_col, self.block_seconds)

    def _blocked(self, df: DataFrame) -> DataFrame:
        """Add ``BLOCK_COLUMN`` unless it already exists, so chained operations reuse the same shuffle."""
        return (
            df
            if BLOCK_COLUMN in df.columns
            else df.withColumn(BLOCK_COLUMN, self._block_of(self.time))
        )

    def _in(self, partition_col: str) -> WindowSpec:
        return Window.partitionBy(partition_col, *self.keys).orderBy(self.time)


def _assign_subpartitions(df: DataFrame, at_edge: Column, wanted: Column) -> DataFrame:
    """Put a series' block boundary rows in one shared subpartition, and interior rows matching ``wanted`` in one per block."""
    return df.filter(at_edge | wanted).withColumn(
        _SUBPARTITION_COLUMN, when(~at_edge, col(BLOCK_COLUMN))
    )


def sum_between(
    value: Column, window: WindowSpec, start_micros: int, end_micros: int
) -> Column:
    """Return the rolling sum of a bounded value over an inclusive range of time offsets from each row.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums takes
    constant time per row, regardless of the sampling rate.
    """
    sum_before_start, sum_through_end = (
        F.sum(value).over(_cumulative_frame(window, micros))
        for micros in (start_micros - 1, end_micros)
    )
    return coalesce(sum_through_end, lit(0)) - coalesce(sum_before_start, lit(0))


def first_since(value: Column, window: WindowSpec, start_micros: int) -> Column:
    """Return the first ``value`` at or after a past time offset, in constant time per row. ``value`` must be non-null."""
    first_in_range = last(lead(value).over(window)).over(
        _cumulative_frame(window, start_micros - 1)
    )
    return coalesce(first_in_range, first(value).over(_cumulative_frame(window, 0)))


def _cumulative_frame(window: WindowSpec, end_micros: int) -> WindowSpec:
    return window.rangeBetween(Window.unboundedPreceding, end_micros)
