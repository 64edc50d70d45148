"""Merge-on-read tables: change batches are appended, and readers resolve the current version of each key.

Each batch is a regular Spark write to a new directory, committed once its ``_SUCCESS`` marker exists. Files are
never modified or deleted, so write cost depends only on batch size, failed writes are invisible, and readers
get snapshot isolation. Older batches are compacted into new directories as they accumulate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lead, lit, struct

from foilwake.functions.columns import ColumnOrName, all_of, any_of
from foilwake.sources import files
from foilwake.sources.tables import (
    TableLayout,
    last_per_key,
    compute_time_ranges,
    time_range_predicate,
)

KEPT = "kept"
INSERTED = "inserted"
REPLACED = "replaced"

# Directories of similar age merged per compaction. A row is rewritten each time the batch count grows by this factor.
_FOLDERS_PER_COMPACTION = 8

_BATCH_COLUMN = "_batch"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class HistoryConfig:
    """Settings for tables that expose each row's previous version and must distinguish updates from replays.

    Versions of a key with equal ``lineage`` values share a source. A later version from that source is ignored
    unless it exceeds all earlier ones in at least one ``progress`` column. Reads include a ``previous`` struct
    with the ``shown`` columns of the replaced version, or null if there is none.
    """

    shown: tuple[str, ...]
    lineage: tuple[ColumnOrName, ...] = ()
    progress: tuple[str, ...] = ()


class _BatchRange(NamedTuple):
    """The inclusive range of batch numbers stored in a directory."""

    first: int
    last: int

    @property
    def generation(self) -> int:
        """The compaction level, derived from the number of batches in the range."""
        return next(
            level
            for level in range(64)
            if _FOLDERS_PER_COMPACTION ** (level + 1) > self.last - self.first + 1
        )


@dataclass(frozen=True)
class ChangeTable(TableLayout):
    """A merge-on-read table that resolves each key by highest ``precedence``, then latest batch. Keys are null-safe."""

    precedence: tuple[ColumnOrName, ...] = ()
    history: HistoryConfig | None = None

    def upsert(self, changes: DataFrame, arranged: bool = False) -> None:
        """Append a batch with at most one row per key. Replaying the batch is idempotent.

        Set ``arranged`` if the rows come from :meth:`arrange`, to write them without another shuffle.
        """
        batch_ranges = self._folders()
        batch_number = _next_batch_number(batch_ranges)
        active = [*self._live(batch_ranges), _BatchRange(batch_number, batch_number)]
        batch_column = lit(batch_number).cast("bigint").alias(_BATCH_COLUMN)
        if arranged:
            self._store(
                changes.select(*self.columns, batch_column, *self.partitions),
                active[-1],
            )
        else:
            self._store(self._balanced(self._placed(changes, batch_column)), active[-1])

        # The first directory is usually a bulk load, so only compact() rewrites it.
        while (
            len(active) > _FOLDERS_PER_COMPACTION
            and active[-_FOLDERS_PER_COMPACTION].generation <= active[-1].generation
        ):
            active[-_FOLDERS_PER_COMPACTION:] = [
                self._merge(active[-_FOLDERS_PER_COMPACTION:], last=batch_number)
            ]

    def compact(self) -> None:
        """Compact all batches into one new directory."""
        batch_ranges = self._folders()
        if len(active := self._live(batch_ranges)) > 1:
            # Use a new batch number so a retry does not collide with a failed attempt's directory.
            self._merge(active, last=_next_batch_number(batch_ranges))

    def superseded(self) -> list[str]:
        """Return the directories superseded by compaction, which can be deleted once their readers finish."""
        batch_ranges = self._folders()
        return [
            self._path_of(batch_range)
            for merged in self._live(batch_ranges)
            for batch_range in batch_ranges
            if batch_range != merged
            and merged.first <= batch_range.first
            and batch_range.last <= merged.last
        ]

    def read(
        self, predicate: Column | None = None, together: Sequence[str] = ()
    ) -> DataFrame:
        """Read the current rows, optionally filtered by a predicate on key and partition columns.

        To group by a subset of the keys downstream, pass it as ``together``, provided the groups are small.
        For tables without history, version resolution and that grouping then share a single shuffle.
        """
        all_versions = self.versions(predicate)
        versions = self._counting(
            all_versions.repartition(*together) if together else all_versions
        )
        if self.history is None:
            return versions.select(*self.columns)
        order_columns = (*self.precedence, _BATCH_COLUMN)
        newest_first = Window.partitionBy(*self.keys).orderBy(*map(desc, order_columns))
        with_previous = versions.withColumn(
            "previous", lead(struct(*self.history.shown)).over(newest_first)
        )
        return last_per_key(with_previous, self.keys, *order_columns).select(
            *self.columns, "previous"
        )

    def matching(self, df: DataFrame, time_column: str, *keys: str) -> DataFrame:
        """Semi-join current rows to ``df`` on ``keys`` and ``time_column``, by whose hour the table is partitioned."""
        lookup_keys = df.select(
            *(col(key).alias(f"_wanted_{key}") for key in (time_column, *keys))
        ).distinct()
        condition = all_of(
            col(key).eqNullSafe(col(f"_wanted_{key}")) for key in (time_column, *keys)
        )
        return self.read(
            time_range_predicate(time_column, compute_time_ranges(df, time_column))
        ).join(lookup_keys, condition, "semi")

    def versions(self, predicate: Column | None = None) -> DataFrame:
        """Scan all stored versions, including superseded and duplicate ones, without a shuffle."""
        all_versions = self._scan(self._live(self._folders()))
        return all_versions if predicate is None else all_versions.filter(predicate)

    def _counting(self, versions: DataFrame) -> DataFrame:
        """Keep only the versions that can still affect read results."""
        if self.history is None:
            return last_per_key(versions, self.keys, *self.precedence, _BATCH_COLUMN)
        lineage_window = Window.partitionBy(*self.keys, *self.history.lineage).orderBy(
            _BATCH_COLUMN
        )
        preceding_window = lineage_window.rowsBetween(Window.unboundedPreceding, -1)
        progress_checks = (
            col(name) > F.max(name).over(preceding_window)
            for name in self.history.progress
        )
        is_new_version = (count("*").over(preceding_window) == 0) | any_of(
            progress_checks
        )
        return (
            versions.repartition(*self.keys)
            .withColumn("_is_news", is_new_version)
            .filter("_is_news")
            .drop("_is_news")
        )

    def _merge(self, batch_ranges: Sequence[_BatchRange], last: int) -> _BatchRange:
        merged = _BatchRange(batch_ranges[0].first, last)
        self._store(self._balanced(self._counting(self._scan(batch_ranges))), merged)
        return merged

    def _store(self, df: DataFrame, batch_range: _BatchRange) -> None:
        self._write(df, self._path_of(batch_range), "error", **_SUCCESS_MARKER_OPTIONS)

    def _scan(self, batch_ranges: Sequence[_BatchRange]) -> DataFrame:
        empty_df = self._placed(
            self._no_rows, lit(0).cast("bigint").alias(_BATCH_COLUMN)
        )
        if not batch_ranges:
            return empty_df
        reader = self.spark.read.schema(empty_df.schema).option("basePath", self.path)
        return reader.parquet(*map(self._path_of, batch_ranges)).select(
            *empty_df.columns
        )

    def _folders(self) -> list[_BatchRange]:
        matches = files.list_matching_names(
            self.spark, self.path, r"batches=(\d+)-(\d+)"
        )
        return sorted(_BatchRange(int(first), int(last)) for first, last in matches)

    def _live(self, batch_ranges: Sequence[_BatchRange]) -> list[_BatchRange]:
        """Return the committed batch ranges not covered by a committed compaction, oldest first."""
        active: list[_BatchRange] = []
        for batch_range in sorted(
            batch_ranges, key=lambda batch_range: (-batch_range.last, batch_range.first)
        ):
            is_uncovered = not active or batch_range.last < active[-1].first
            if is_uncovered and files.exists(
                self.spark, f"{self._path_of(batch_range)}/_SUCCESS"
            ):
                active.append(batch_range)
        return active[::-1]

    def _path_of(self, batch_range: _BatchRange) -> str:
        return f"{self.path}/batches={batch_range.first:010}-{batch_range.last:010}"


def _next_batch_number(batch_ranges: Sequence[_BatchRange]) -> int:
    return max((batch_range.last for batch_range in batch_ranges), default=-1) + 1
