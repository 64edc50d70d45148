"""Streaming jobs that forward, decode or deduplicate individual events from the raw boat topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, when
from pyspark.sql.streaming import StreamingQuery

from foilwake.functions.columns import all_not_null
from foilwake.functions.times import utc_day
from foilwake.schema import COLUMNS, SAMPLE_SCHEMA
from foilwake.sources.events import decode_events, decode_messages
from foilwake.sources.tables import Table, partition_by_hour
from foilwake.sources.topics import Topic, to_messages
from foilwake.streaming.runner import BACKLOG, Pace, start, start_merge_query

ASSET_SCHEMA = "asset_id string, timestamp string"

_EVENTS, _QUARANTINE = "events", "quarantine"


def forward_assets(
    spark: SparkSession, source: Topic, sink: Topic, progress: str, pace: Pace = BACKLOG
) -> StreamingQuery:
    """Forward each event's tracker id and raw timestamp string to a second topic."""
    events = decode_events(source.stream(spark), ["asset_id", "timestamp_text"])
    fields = ["asset_id", col("timestamp_text").alias("timestamp")]
    messages = to_messages(events, fields, key="asset_id", order=col("message_id"))
    return start(spark, sink.stream_writer(messages), progress, pace)


def archive_events(
    spark: SparkSession, source: Topic, path: str, progress: str, pace: Pace = BACKLOG
) -> StreamingQuery:
    """Archive fully typed events and quarantine undecodable raw messages, partitioned by ingest date.

    Both outputs are partitions of one table, so each payload is parsed once and both are committed together.
    """
    is_decoded = col("decoded")
    archive_df = decode_messages(source.stream(spark)).select(
        "message_id",
        "ingest_time",
        *COLUMNS,
        when(~is_decoded, col("payload")).alias("payload"),
        when(is_decoded, _EVENTS).otherwise(_QUARANTINE).alias("part"),
        utc_day("ingest_time").alias("day"),
    )
    writer = (
        archive_df.writeStream.format("parquet")
        .partitionBy("part", "day")
        .option("path", path)
    )
    return start(spark, writer, progress, pace)


def read_archived_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed events written by :func:`archive_events`."""
    return _read_archive_partition(spark, path, _EVENTS).select(
        "message_id", "ingest_time", *COLUMNS
    )


def read_quarantined_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages that :func:`archive_events` could not decode."""
    return _read_archive_partition(spark, path, _QUARANTINE).select(
        "message_id", "ingest_time", "payload"
    )


def _read_archive_partition(
    spark: SparkSession, path: str, partition: str
) -> DataFrame:
    schema = f"message_id bigint, ingest_time timestamp, {SAMPLE_SCHEMA}, payload string, part string, day date"
    return spark.read.schema(schema).parquet(path).filter(col("part") == partition)


def deduplicated_messages_table(spark: SparkSession, path: str) -> Table:
    """Return the table of distinct payloads. It includes the topic columns, so other jobs can use it as a source."""
    schema = (
        "payload_sha256 string, boat string, event_time timestamp, "
        "message_id bigint, ingest_time timestamp, payload string"
    )
    return Table(
        spark,
        path,
        schema,
        ("event_time", "payload_sha256"),
        partition_by_hour("event_time"),
    )


def drop_retries(
    spark: SparkSession, source: Topic, path: str, progress: str, pace: Pace = BACKLOG
) -> StreamingQuery:
    """Deduplicate events by payload, keeping the first copy unchanged and dropping those with no event time.

    A retry has the same event time as its original, so only the hashes stored for that time need to be
    checked. Unlike watermark-based deduplication, this detects retries of any age and never drops a late original.
    """

    def insert_new_events(batch_df: DataFrame) -> None:
        deduplicated_messages_table(batch_df.sparkSession, path).insert_new(
            batch_df, "arrival_order"
        )

    events = decode_events(source.stream(spark), ["boat", "event_time"]).filter(
        all_not_null("event_time")
    )
    return start_merge_query(
        events.withColumn("payload_sha256", sha2("payload", 256)),
        insert_new_events,
        progress,
        pace,
    )
