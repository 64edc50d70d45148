"""Message topics backed by Kafka or by folders that emulate it.

Every topic is read as ``message_id``, ``topic``, ``ingest_time``, ``payload`` and ``arrival_order``, a struct that
sorts messages by arrival. Outgoing messages have a ``key``, a ``message_id`` and a ``payload``. Jobs therefore
run unchanged on any backend and can be chained.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import parse_qsl, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    current_timestamp,
    from_json,
    inline,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from foilwake.functions.columns import ColumnOrName
from foilwake.functions.wire import to_json_message
from foilwake.schema import MESSAGE_SCHEMA
from foilwake.sources import files

ARRIVAL_ORDER_TYPE = "struct<major: bigint, name: string, part: bigint, place: bigint>"

_MAX_KAFKA_PARTITIONS = 1 << 16

# Messages are keyed by boat, so a high-volume boat's partition must be split across several tasks.
_KAFKA_RECORDS_PER_TASK = 100_000


@dataclass(frozen=True, kw_only=True)
class Topic(ABC):
    """A message log. ``batch_limit`` caps the size of a micro-batch, in files or Kafka records."""

    name: str | None = None
    batch_limit: int | None = None

    @property
    @abstractmethod
    def location(self) -> str:
        """The path or URL that uniquely identifies the topic."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch."""

    @abstractmethod
    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages."""

    @abstractmethod
    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that appends a stream of messages."""

    def unordered_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream that may be repartitioned, for jobs that do not depend on row order."""
        return self.stream(spark)

    def create(self, spark: SparkSession) -> None:
        """Ensure that the topic can be read before anything is published to it."""

    def publish_once(self, messages: DataFrame, token: str) -> None:
        """Append a batch of messages, using ``token`` as an idempotency key if the backend supports it."""
        self.publish(messages)


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by the files in a folder and its subfolders. Streaming writes are exactly-once."""

    path: str

    @property
    def location(self) -> str:
        return self.path

    def create(self, spark: SparkSession) -> None:
        files.make_folder(spark, self.path)

    def publish_once(self, messages: DataFrame, token: str) -> None:
        """Write the batch to a staging folder that readers ignore, then commit it with a single rename."""
        spark = messages.sparkSession
        final_path = f"{self.path}/{token}"
        if not files.exists(spark, final_path):
            staging_path = f"{self.path}/_{uuid.uuid4().hex}"
            replace(self, path=staging_path).publish(messages)
            files.rename(spark, staging_path, final_path)

    @property
    def _read_options(self) -> dict[str, str]:
        return {
            "recursiveFileLookup": "true",
            **_limit_option("maxFilesPerTrigger", self.batch_limit),
        }


class RecordFolder(FolderTopic):
    """Full message records in Parquet, as in a topic dump. Message IDs define the arrival order.

    Extra columns of published messages are also stored, like record headers. If the messages have
    no ``ingest_time`` column, it defaults to the write time.
    """

    def read(self, spark: SparkSession) -> DataFrame:
        return self._messages(
            spark.read.schema(MESSAGE_SCHEMA)
            .options(**self._read_options)
            .parquet(self.path)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**self._read_options)
        return self._messages(reader.parquet(files.to_stream_path(spark, self.path)))

    def unordered_stream(self, spark: SparkSession) -> DataFrame:
        """Repartition size-limited batches to decode in parallel, since a single row group is read by one task."""
        messages = self.stream(spark)
        return (
            messages.repartition("message_id", "payload")
            if self.batch_limit
            else messages
        )

    def publish(self, messages: DataFrame) -> None:
        self._records(messages).write.mode("append").parquet(self.path)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self._records(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def _messages(self, records: DataFrame) -> DataFrame:
        return with_arrival_order(
            records.withColumn("topic", lit(self.name)) if self.name else records
        )

    def _records(self, messages: DataFrame) -> DataFrame:
        records = messages.withColumn("topic", lit(self.name).cast("string"))
        return (
            records
            if "ingest_time" in records.columns
            else records.withColumn("ingest_time", current_timestamp())
        )


class JsonLines(FolderTopic):
    """Raw payloads, one per line of text.

    The arrival time is the file's modification time. Ties are broken by file path, then by line order.
    """

    def read(self, spark: SparkSession) -> DataFrame:
        return self._messages(spark.read.options(**self._read_options).text(self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._messages(
            spark.readStream.options(**self._read_options).text(
                files.to_stream_path(spark, self.path)
            )
        )

    def publish(self, messages: DataFrame) -> None:
        messages.select("payload").write.mode("append").text(self.path)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            messages.select("payload")
            .writeStream.format("text")
            .option("path", self.path)
        )

    def _messages(self, lines: DataFrame) -> DataFrame:
        arrival_time = col("_metadata.file_modification_time")
        split_start = col("_metadata.file_block_start")
        return lines.select(
            unix_micros(arrival_time).alias("message_id"),
            lit(self.name).cast("string").alias("topic"),
            arrival_time.alias("ingest_time"),
            col("value").alias("payload"),
            _build_arrival_order(
                unix_micros(arrival_time),
                "_metadata.file_path",
                split_start,
                _task_row_id(split_start),
            ),
        )


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic, or a comma-separated list of topics. Streaming writes are at-least-once.

    Requires Spark's Kafka connector on the classpath; ``options`` are passed through to the connector.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def location(self) -> str:
        return f"kafka://{self.servers}/{self.name}"

    @property
    def read_options(self) -> dict[str, str]:
        """The Kafka source options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(_KAFKA_RECORDS_PER_TASK),
            **_limit_option("maxOffsetsPerTrigger", self.batch_limit),
            **self.options,
        }

    @property
    def write_options(self) -> dict[str, str]:
        """The Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return self.from_records(
            spark.read.format("kafka").options(**self.read_options).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.from_records(
            spark.readStream.format("kafka").options(**self.read_options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        self.to_records(messages).write.format("kafka").options(
            **self.write_options
        ).mode("append").save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self.to_records(messages)
            .writeStream.format("kafka")
            .options(**self.write_options)
        )

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages. Offsets are per partition, so arrival order sorts by timestamp first."""
        return records.select(
            (col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")).alias(
                "message_id"
            ),
            "topic",
            col("timestamp").alias("ingest_time"),
            col("value").cast("string").alias("payload"),
            _build_arrival_order(
                unix_micros("timestamp"), "topic", "partition", "offset"
            ),
        )

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert outgoing messages to Kafka records."""
        return messages.select("key", col("payload").alias("value"))


def with_arrival_order(messages: DataFrame) -> DataFrame:
    """Add ``arrival_order`` if it is missing, ordering by ``message_id`` and then ``ingest_time``."""
    if "arrival_order" in messages.columns:
        return messages
    return messages.select(
        "*",
        _build_arrival_order("message_id", lit(""), unix_micros("ingest_time"), lit(0)),
    )


def _build_arrival_order(*sort_keys: ColumnOrName) -> Column:
    return struct(*sort_keys).cast(ARRIVAL_ORDER_TYPE).alias("arrival_order")


def _task_row_id(any_column: Column) -> Column:
    """Return a sequential row ID within each task.

    Spark's text reader provides no line numbers, and streaming queries do not support
    ``monotonically_increasing_id``. Only one narrow column is serialized to Python.
    """

    def generate_row_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offset = 0
        for batch in batches:
            yield pa.array(np.arange(offset, offset + len(batch)))
            offset += len(batch)

    return arrow_udf(generate_row_ids, "bigint").asNondeterministic()(any_column)


def _limit_option(option: str, limit: int | None) -> dict[str, str]:
    return {option: str(limit)} if limit else {}


def resolve_topic(
    location: str, name: str | None = None, batch_limit: int | None = None
) -> Topic:
    """The topic at ``kafka://servers/topic?option=value``, at ``jsonl:path`` or in a record folder.

    ``name`` is the topic that a folder stands in for.
    """
    if location.startswith("kafka://"):
        url = urlsplit(location)
        if not url.netloc or not url.path.strip("/"):
            raise ValueError("A Kafka location has the form kafka://servers/topic")
        return KafkaTopic(
            url.netloc,
            dict(parse_qsl(url.query)),
            name=url.path.strip("/"),
            batch_limit=batch_limit,
        )
    if location.startswith("jsonl:"):
        return JsonLines(
            location.removeprefix("jsonl:"), name=name, batch_limit=batch_limit
        )
    return RecordFolder(location, name=name, batch_limit=batch_limit)


def to_messages(
    df: DataFrame, payload_cols: Iterable[ColumnOrName], key: str, order: Column
) -> DataFrame:
    """Convert each row to an outgoing message, serializing ``payload_cols`` as a JSON object."""
    return df.select(
        col(key).alias("key"),
        order.alias("message_id"),
        to_json_message(payload_cols).alias("payload"),
    )


def read_results(spark: SparkSession, topic: Topic, schema: str) -> DataFrame:
    """Read a job's JSON output messages from a topic and parse them into typed rows."""
    return topic.read(spark).select(inline(array(from_json("payload", schema))))
