"""Arrival-time window aggregation that never drops late events.

A watermark would drop out-of-order data, such as files that overlap in time, a lagging partition or a second
replay. Instead, each micro-batch stores partial aggregates per window, which are merged when publishing.
A backlog run publishes after reading all input, so its result does not depend on batch boundaries.
A continuous run publishes after each batch. A late event for an already published window produces an updated
message for the whole window, which overwrites the earlier one in the time-series store.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_micros, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from foilwake.operators.reduction import WindowedAggregation
from foilwake.sources import files
from foilwake.sources.changes import ChangeTable
from foilwake.sources.tables import partition_by_hour, time_range_predicate
from foilwake.sources.topics import Topic, to_messages
from foilwake.streaming.runner import Pace, QueryWithFinalizer, start

# Grace period for which a window stays open after later messages arrive, so that updates are rare.
ARRIVAL_DELAY_SECONDS = 2


class _PublishStep(NamedTuple):
    """A step that publishes the windows before epoch second ``until``, as of micro-batch ``batch``."""

    batch: int
    until: int
    token: str

    def left_out(self) -> Column:
        """Return a filter for partial aggregates or windows that are newer than this step or were still open."""
        return (col("batch") > self.batch) | (
            col("window_start") >= timestamp_seconds(lit(self.until))
        )


_INITIAL_STEP = _PublishStep(batch=-1, until=-(2**40), token="")


def publish_by_arrival(
    events: DataFrame,
    aggregation: WindowedAggregation,
    sink: Topic,
    progress: str,
    run_mode: Pace,
) -> StreamingQuery:
    """Start a query that aggregates events into one message per grouping key and second of ``ingest_time``."""
    windows = _ArrivalWindows(events, aggregation, sink, progress)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows.add(batch_df, batch_id)
        if run_mode.every:
            windows.publish(flush=False)

    query = start(
        events.sparkSession,
        events.writeStream.foreachBatch(process_batch),
        progress,
        run_mode,
    )
    return (
        query
        if run_mode.every
        else QueryWithFinalizer(query, lambda: windows.publish(run_mode.flush))
    )


class _ArrivalWindows:
    """Stores a job's partial window aggregates and a write-ahead log of its publish steps.

    Each step is logged before it runs and marked as committed afterwards, so a restarted job replays exactly the
    interrupted step, and the sink can detect the retry.
    """

    def __init__(
        self,
        events: DataFrame,
        aggregation: WindowedAggregation,
        sink: Topic,
        progress: str,
    ) -> None:
        self._spark = events.sparkSession
        self._reduction = aggregation
        self._sink = sink
        self._progress = progress
        schema = self._parts_of(events, 0).schema
        keys = (*aggregation.window_keys, "batch")
        self._parts = ChangeTable(
            self._spark,
            f"{progress}/parts",
            schema,
            keys,
            partition_by_hour("window_start"),
        )
        sink.create(self._spark)

        log_entries = files.list_matching_names(
            self._spark, f"{progress}/steps", r"(\d+)_(-?\d+)_(\w+)"
        )
        steps = sorted(
            _PublishStep(int(batch_id), int(until), token)
            for batch_id, until, token in log_entries
        )
        *_, previous_step, self._last = _INITIAL_STEP, _INITIAL_STEP, *steps
        if steps and not files.exists(
            self._spark, f"{self._path_of(self._last)}/taken"
        ):
            self._take(
                self._last,
                previous_step,
                since=self._unpublished(previous_step).earliest,
            )

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's partial aggregates; a retried batch overwrites its earlier results."""
        self._parts.upsert(self._parts_of(events, batch_id))

    def publish(self, flush: bool) -> None:
        """Publish the windows that have closed or changed since the last step."""
        pending = self._unpublished(self._last)
        if pending.earliest is None:
            return
        until = pending.latest + 1 if flush else pending.latest - ARRIVAL_DELAY_SECONDS
        step = _PublishStep(
            max(pending.batch, self._last.batch),
            max(until, self._last.until),
            uuid.uuid4().hex,
        )
        if pending.earliest < step.until:
            files.make_folder(self._spark, self._path_of(step))
            self._take(step, self._last, since=pending.earliest)
            self._last = step

    def _parts_of(self, events: DataFrame, batch_id: int) -> DataFrame:
        return self._reduction.parts(events, "ingest_time").withColumn(
            "batch", lit(batch_id).cast("bigint")
        )

    def _unpublished(self, last_step: _PublishStep) -> Row:
        epoch_second = unix_seconds("window_start")
        bounds = (
            F.min(epoch_second).alias("earliest"),
            F.max(epoch_second).alias("latest"),
            F.max("batch").alias("batch"),
        )
        return self._parts.versions(last_step.left_out()).agg(*bounds).first()

    def _take(
        self, step: _PublishStep, previous_step: _PublishStep, since: int
    ) -> None:
        step_filter = time_range_predicate(
            "window_start", [(since, step.until - 1)]
        ) & (col("batch") <= step.batch)
        # A window has one partial aggregate per batch, regardless of its event count.
        partials = self._parts.read(step_filter, together=self._reduction.window_keys)
        windows = self._reduction.merged(partials, F.max("batch").alias("batch"))
        ready_windows = windows.filter(previous_step.left_out())
        messages = to_messages(
            ready_windows,
            self._reduction.columns,
            key="boat",
            order=unix_micros("window_start"),
        )
        self._sink.publish_once(messages, step.token)
        files.make_folder(self._spark, f"{self._path_of(step)}/taken")

    def _path_of(self, step: _PublishStep) -> str:
        return f"{self._progress}/steps/{step.batch}_{step.until}_{step.token}"
