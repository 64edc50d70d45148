"""Plain Parquet tables, partitioned so that reads and writes touch only the partitions they need."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    floor,
    left,
    lit,
    log2,
    pmod,
    regexp_replace,
    sha2,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from foilwake.functions.columns import ColumnOrName, any_of
from foilwake.functions.times import SECONDS_PER_HOUR, utc_day, utc_hour
from foilwake.session import materialize
from foilwake.sources import files

# Skew detection hashes keys into a fixed number of buckets, regardless of data size.
# A bucket with at most _HOT_KEY_MIN_ROWS rows is never considered hot.
_KEY_BUCKETS = 10_000
_HOT_KEY_MIN_ROWS = 1_000


def partition_by_day(time_col: str) -> dict[str, Column]:
    """Return the partition expression for the UTC day of a timestamp column."""
    return {"day": utc_day(time_col)}


def partition_by_hour(time_col: str) -> dict[str, Column]:
    """Return the partition expressions for the UTC day and hour of a timestamp column."""
    return {"day": utc_day(time_col), "hour": utc_hour(time_col)}


def safe_folder_name(text: Column) -> Column:
    """Return the text unchanged if it is a portable folder name, otherwise a sanitized prefix plus a hash."""
    prefix = regexp_replace(left(text, lit(40)), r"[^\w.-]", "_")
    return when(text.rlike(r"^[A-Za-z0-9][\w.-]{0,99}+\z"), text).otherwise(
        concat_ws("~", prefix, sha2(text, 256))
    )


def time_range_predicate(time_col: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a filter for inclusive epoch-second ranges on a table that uses :func:`partition_by_hour`."""
    epoch_hour = unix_date("day") * 24 + col("hour")
    partition_filters = (
        epoch_hour.between(start // SECONDS_PER_HOUR, end // SECONDS_PER_HOUR)
        for start, end in ranges
    )
    time_filters = (
        (col(time_col) >= timestamp_seconds(lit(start)))
        & (col(time_col) < timestamp_seconds(lit(end + 1)))
        for start, end in ranges
    )
    return any_of(partition_filters) & any_of(time_filters)


def compute_time_ranges(df: DataFrame, time_col: str) -> list[tuple[int, int]]:
    """Return fewer than 64 epoch-second ranges that cover the timestamps, bucketed by log2 of their age.

    An outlier caused by a clock reset therefore gets its own range instead of widening the main one.
    """
    epoch_second = unix_seconds(time_col)
    [latest] = df.agg(F.max(epoch_second)).first()
    ranges = df.groupBy(floor(log2(lit(latest) - epoch_second + 1))).agg(
        F.min(epoch_second), F.max(epoch_second)
    )
    return [(start, end) for _, start, end in ranges.dropna().collect()]


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the first row per key by ``order_by``. Spark deduplicates map-side first, which limits the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the last row per key by ``order_by``."""
    return first_per_key(df, keys, *map(desc, order_by))


def deduplicate_hot_keys(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Keep only the last row by ``order_by`` for each hot key, so that skew cannot overload a task.

    A scan of the keys finds hash buckets with over twice the average row count. Only rows in those buckets are
    shuffled and deduplicated; the rest pass through unchanged.
    """
    bucket = pmod(xxhash64(*keys), _KEY_BUCKETS)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(2 * sum(bucket_sizes.values()) / _KEY_BUCKETS, _HOT_KEY_MIN_ROWS)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    if not hot_buckets:
        return df
    is_hot = bucket.isin(hot_buckets)
    return df.filter(~is_hot).union(last_per_key(df.filter(is_hot), keys, *order_by))


@dataclass(frozen=True)
class TableLayout:
    """Location and layout of a table that is unique on ``keys``. Its ``partitions`` must be derived from the keys.

    Files are sorted by key, so filters on the first key skip most row groups. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: tuple[str, ...]
    partitions: Mapping[str, Column]

    @property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return self._no_rows.columns

    def arrange(
        self, df: DataFrame, range_keys: Sequence[str], *order_by: ColumnOrName
    ) -> DataFrame:
        """Return the last row per key by ``order_by``, with partition columns, repartitioned and sorted for writing.

        ``range_keys`` are the key columns with the timestamp first. Each range holds all rows of its keys and spans
        few table partitions, so deduplication and the write share one shuffle and one sort. Range partitioning scans
        the input twice and shuffles every row, so it should be cheap to read and already have been passed through
        :func:`deduplicate_hot_keys`.
        """
        partitioned_df = self._balanced(df, ranges_of=range_keys).withColumns(
            dict(self.partitions)
        )
        return last_per_key(partitioned_df, (*self.partitions, *self.keys), *order_by)

    @cached_property
    def _no_rows(self) -> DataFrame:
        row_type = (
            f"struct<{self.schema}>"
            if isinstance(self.schema, str)
            else self.schema.simpleString()
        )
        return self.spark.sql(
            f"SELECT inline(CAST(array() AS array<{row_type}>))"
        ).limit(0)

    def _placed(self, df: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
        return df.select(*self.columns, *extra_cols).withColumns(dict(self.partitions))

    def _balanced(self, df: DataFrame, ranges_of: Sequence[str] = ()) -> DataFrame:
        """Rebalance so a small partition gets one task, and so one file, while a skewed one is split across many."""
        if ranges_of:
            return df.repartitionByRange(*ranges_of)
        return df.hint("rebalance", *self.partitions) if self.partitions else df

    def _write(
        self, partitioned_df: DataFrame, path: str, mode: str, **options: str
    ) -> None:
        writer = partitioned_df.sortWithinPartitions(
            *self.partitions, *self.keys
        ).write.partitionBy(*self.partitions)
        writer.mode(mode).options(**options).parquet(path)


class Table(TableLayout):
    """A table for recomputed or immutable rows that any Parquet reader can read directly."""

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the table with an optional filter, which may reference the partition columns."""
        df = self._placed(self._no_rows)
        if files.is_folder(self.spark, self.path):
            df = self.spark.read.schema(df.schema).parquet(self.path)
        return (df if where is None else df.filter(where)).select(*self.columns)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, committing once all tasks have succeeded."""
        self._write(
            self._balanced(self._placed(df)),
            self.path,
            "overwrite",
            partitionOverwriteMode="dynamic",
        )

    def insert_new(self, df: DataFrame, order_by: str) -> None:
        """Append the first row by ``order_by`` for each key that is not already in the table.

        Keys must not be null, and the table must use :func:`partition_by_hour` on the first key. Existing keys are
        read only for the input's time ranges, and deduplication and the anti join share one shuffle.
        """
        existing_df = self._no_rows
        if files.is_folder(self.spark, self.path):
            df = materialize(df)
            existing_df = self.read(
                time_range_predicate(
                    self.keys[0], compute_time_ranges(df, self.keys[0])
                )
            )
        new_df = first_per_key(df, self.keys, order_by).join(
            existing_df, list(self.keys), "anti"
        )
        self._write(self._placed(new_df), self.path, "append")
