"""Starting and awaiting streaming queries."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foilwake.session import is_local_session
from foilwake.sources import files

log = logging.getLogger(__name__)

# Session windows are keyed by boat alone; merging them per partition before the shuffle limits skew from busy boats.
_DEFAULT_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

# Use RocksDB on a cluster, where the state for a backlog's open windows may not fit in the heap.
CLUSTER_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local filesystem, the default checkpoint file manager spawns several processes for every file it renames.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Spark retains progress for a query's last 100 batches, so polling at this interval misses none.
_POLL_SECONDS = 10

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger settings: run indefinitely at the interval ``every`` or, if unset, until the backlog is processed.

    ``flush`` declares that no more data will arrive for the backlog's last second, so arrival-time
    jobs also emit its windows rather than keeping them open for the next run.
    """

    every: str | None = None
    flush: bool = False

    def __post_init__(self) -> None:
        if self.every and self.flush:
            raise ValueError("Only a run that ends can flush its last windows")


BACKLOG = Pace()
FLUSH = Pace(flush=True)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    progress: str,
    pace: Pace,
    extra_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints its offsets and state under ``progress``."""
    defaults = {
        **_DEFAULT_CONF,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    if not is_local_session(spark):
        defaults = {**_DEFAULT_CONF, **CLUSTER_CONF}
    if files.get_scheme(spark, progress) == "file":
        defaults |= _LOCAL_CHECKPOINT_CONF
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    with _temporary_conf_defaults(spark, defaults | dict(extra_conf or {})):
        return (
            writer.option("checkpointLocation", f"{progress}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def start_merge_query(
    changes: DataFrame, merge_fn: Callable[[DataFrame], None], progress: str, pace: Pace
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``merge_fn``.

    A batch is replayed after a failure, so ``merge_fn`` must be idempotent.
    """
    writer = changes.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: merge_fn(batch_df)
    )
    # No-data micro-batches update no rows here; expired state is evicted by the next batch with data.
    extra_conf = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    return start(changes.sparkSession, writer, progress, pace, extra_conf)


class QueryWithFinalizer(StreamingQuery):
    """A backlog query whose ``awaitTermination`` runs a finalizer once all input has been processed."""

    def __init__(self, query: StreamingQuery, finalizer: Callable[[], None]) -> None:
        vars(self).update(vars(query))
        self._ending: Callable[[], None] | None = finalizer

    def awaitTermination(self, timeout: float | None = None) -> bool | None:
        terminated = super().awaitTermination(timeout)
        if terminated is not False and self._ending:
            self._ending()
            self._ending = None
        return terminated

    def stop(self) -> None:
        self._ending = None
        super().stop()


def await_queries(*queries: StreamingQuery, stop_when_idle: bool = False) -> None:
    """Wait for all queries to terminate, then raise the first failure, if any.

    Counts of dropped late rows are logged while waiting. With ``stop_when_idle``, a long-running query is stopped
    as soon as a batch reads no new messages and leaves no windows open.
    """
    failures, running = [], dict.fromkeys(queries, -1)
    while running:
        for query, last_logged_batch_id in list(running.items()):
            try:
                terminated = query.awaitTermination(
                    1 if stop_when_idle else _POLL_SECONDS
                )
            except StreamingQueryException as exc:
                terminated = True
                failures.append(exc)
            for batch_id, dropped_count in get_late_row_counts(query).items():
                if batch_id > last_logged_batch_id:
                    log.warning(
                        "Query %s dropped %d late rows or partial windows",
                        query.id,
                        dropped_count,
                    )
                    running[query] = batch_id
            if terminated:
                del running[query]
            elif stop_when_idle and _is_idle(query):
                query.stop()
    if failures:
        raise failures[0]


def _is_idle(query: StreamingQuery) -> bool:
    if not (batch_progress := query.lastProgress):
        return False
    source_progress = batch_progress.sources[0]
    return source_progress.startOffset == source_progress.endOffset and not any(
        state.numRowsTotal for state in batch_progress.stateOperators
    )


def get_late_row_counts(query: StreamingQuery) -> dict[int, int]:
    """Map the id of each recent batch that dropped late rows to the number dropped, counted after pre-aggregation."""
    return {
        batch_progress.batchId: dropped_count
        for batch_progress in query.recentProgress
        if (
            dropped_count := sum(
                state.numRowsDroppedByWatermark
                for state in batch_progress.stateOperators
            )
        )
    }


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys, so that a starting query copies them."""
    with _settings_lock:
        missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in missing_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
