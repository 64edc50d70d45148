"""Deterministic shuffling into evenly sized shards, using only built-in Spark functions.

Rows are numbered in a stable sort order, and a keyed Feistel permutation maps each row number to a position in the
shuffled corpus. Positions are assigned to shards round-robin. No sort on a random key is needed, and the mapping
between row numbers and positions can be computed in either direction from the seed and the row count alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from foilwake.functions.columns import ColumnOrName, as_column
from foilwake.session import write_out

FEISTEL_ROUNDS = 8

# monotonically_increasing_id stores the row offset within a partition in its lower 33 bits.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed bijection on ``0 .. size - 1`` (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).

    The Feistel network permutes the smallest near-square grid that covers the domain. An out-of-range result is
    re-encrypted until it is in range (cycle walking). A walk never visits an out-of-range cell twice, so the
    number of such cells bounds the number of steps.
    """

    size: int
    seed: int = 0

    def apply(self, index: Column) -> Column:
        """Map an index to its permuted position."""
        return self._walk(
            index,
            lambda value: aggregate(_counting(1, FEISTEL_ROUNDS), value, self._round),
        )

    def invert(self, position: Column) -> Column:
        """Map a permuted position back to its original index."""
        return self._walk(
            position,
            lambda value: aggregate(
                _counting(FEISTEL_ROUNDS, 1), value, self._undo_round
            ),
        )

    @property
    def _grid(self) -> tuple[int, int]:
        height = math.isqrt(max(self.size - 1, 0)) + 1
        return height, max(-(-self.size // height), 1)

    def _round(self, value: Column, round_no: Column) -> Column:
        height, width = self._grid
        left = _integer_divide(value, width)
        right = value % width
        return right * height + (left + self._noise(right, round_no)) % height

    def _undo_round(self, value: Column, round_no: Column) -> Column:
        height, width = self._grid
        right = _integer_divide(value, height)
        mixed = value % height
        return pmod(mixed - self._noise(right, round_no), lit(height)) * width + right

    def _noise(self, half: Column, round_no: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed).cast("bigint"), round_no, half), lit(self._grid[0])
        )

    def _walk(self, start: Column, cipher: Callable[[Column], Column]) -> Column:
        def step(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(cipher(value))

        num_out_of_range = math.prod(self._grid) - self.size
        initial = cipher(start.cast("bigint"))
        return when(initial < self.size, initial).otherwise(
            aggregate(_counting(0, num_out_of_range), initial, step)
        )


def assign_shards(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_shards: int, seed: int = 0
) -> DataFrame:
    """Add each row's ``row_number`` in ``order_by`` order, and its shuffled ``shard`` and ``slot``.

    Shard sizes differ by at most one row, and slots are consecutive from 0. The result depends on the data, the
    sort order and the seed, not on partitioning. Nulls sort first. Rows with equal sort keys, including duplicates,
    get distinct positions in an unspecified order. Existing columns with the three output names are overwritten,
    and empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    numbered_df, row_count = _add_row_numbers(df, order_by)
    position = FeistelPermutation(row_count, seed).apply(col("number"))
    output_row = (
        col("row")
        .withField("row_number", col("number"))
        .withField("shard", (col("position") % num_shards).cast("int"))
        .withField("slot", _integer_divide(col("position"), num_shards))
    )
    return (
        numbered_df.withColumn("position", position)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by shard.

    Each file holds a sorted, contiguous range of slots, so a large shard is written by many tasks in parallel.
    """
    repartitioned_df = sharded_df.repartition(
        "shard", _integer_divide(col("slot"), rows_per_file)
    )
    writer = repartitioned_df.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(path)


def _add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``row`` structs with their zero-based ``number``, and the total row count."""
    keys = [as_column(key).alias(f"key_{i}") for i, key in enumerate(order_by)]
    # The tiebreaker lets the range partitioner split a skewed key across partitions.
    keyed_df = df.select(
        *keys, spark_partition_id().alias("tie_break"), struct("*").alias("row")
    )
    sort_cols = keyed_df.columns[:-1]
    sorted_df = keyed_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    row_offset = monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
    # Range boundaries are sampled, so materialize the partitions before counting their rows.
    materialized_df = write_out(
        sorted_df.select(
            "row", spark_partition_id().alias("part"), row_offset.alias("place")
        )
    )

    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    rows_before = coalesce(F.sum("count").over(preceding_window), lit(0))
    partition_offsets_df = (
        materialized_df.groupBy("part")
        .count()
        .select("part", rows_before.alias("rows_before"))
    )
    joined_df = materialized_df.join(broadcast(partition_offsets_df), "part")
    return (
        joined_df.select("row", (col("rows_before") + col("place")).alias("number")),
        materialized_df.count(),
    )


def _counting(first: int, last: int) -> Column:
    return sequence(lit(first), lit(last))


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
