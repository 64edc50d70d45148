"""Read and write pages as dictionary-compressed WARC archives.

Each task packs its own pages into size-bounded archives. Spark itself writes and commits the files, so any
storage backend it supports can be used, and task retries do not produce duplicate output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from foilwake.llm import warc_format
from foilwake.llm.batches import SLICE_SIZE, map_slices
from foilwake.operators.lookup import Lookup
from foilwake.session import write_out
from foilwake.sources import files

FILE_EXTENSION = ".warc.zst"

_SAMPLE_BYTES = 1 << 13
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Archive size, compression and deduplication settings.

    An archive rolls over once it reaches ``archive_bytes``; writers and readers hold one at a time in memory. The
    dictionary is capped at ``dictionary_bytes`` and trained on prefixes of up to ``sample_records`` records,
    which affects only the compression ratio. Payloads smaller than ``min_revisit_bytes`` are never deduplicated.
    """

    archive_bytes: int = 32 << 20
    dictionary_bytes: int = 110 << 10
    sample_records: int = 2000
    level: int = 3
    min_revisit_bytes: int = 100


def write_warc(
    df: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    packing: ArchiveConfig = ArchiveConfig(),
) -> None:
    """Write one WARC record per row to archives in a new directory, dated ``captured_at`` (default: now).

    The payload is ``html`` encoded as UTF-8, or empty if null. Among rows with identical payloads, those with the
    smallest ``page_id`` become response records and the rest become revisit records; if all their ids are null, all
    are responses. A null or empty URL is written as ``about:blank``, and duplicate rows produce duplicate records.
    The dictionary frame is omitted if there are too few rows to train on.
    """
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages_df = df.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
    )
    pages_df = pages_df.withColumn("digest", sha2("payload", 256))
    payload_size = octet_length("payload")
    metadata_df = write_out(
        pages_df.select("page_id", "url", "digest", payload_size.alias("size"))
    )

    originals_lookup = Lookup(
        _find_duplicate_payloads(metadata_df, packing), ["digest"], uses="copies"
    )
    is_revisit = isnotnull("first_id") & ~col("page_id").eqNullSafe(col("first_id"))
    records_df = originals_lookup.attach(
        pages_df.withColumn("part", spark_partition_id()), spread_by="part", how="left"
    )
    records_df = records_df.withColumns(
        {"size": payload_size, "payload": when(~is_revisit, col("payload"))}
    )

    pack_batches = partial(
        _pack_archives,
        _build_dictionary(pages_df, metadata_df.count(), date, packing),
        date,
        packing,
    )
    archives_df = map_slices(records_df, "payload", pack_batches, "archive binary")
    # Spark's text writer passes bytes through unchanged but always appends a line separator, so use an empty skippable frame.
    line_sep = warc_format.build_skippable_frame(warc_format.EXTENSION_MAGIC).decode(
        "ascii"
    )
    archives_df.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(path, "none", line_sep)
    files.change_extensions(df.sparkSession, path, ".txt", FILE_EXTENSION)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all archives in a directory, returning the ``warc_format.Record`` fields and each record's location.

    Frame checksums, lengths and payload digests are verified, and a corrupt archive fails the job.
    """
    archives_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_slices(
        archives_df, "content", _unpack_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def restore_pages(records_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for every record, resolving revisits to their response payloads."""
    responses_df = records_df.where(col("record_type") == "response")
    revisits_df = write_out(
        records_df.where(col("record_type") == "revisit").drop("payload")
    )
    digest_lookup = Lookup(
        revisits_df.select("payload_digest").distinct(), ["payload_digest"]
    )
    payloads_df = (
        digest_lookup.attach(responses_df, spread_by="offset")
        .select("payload_digest", "payload")
        .distinct()
    )
    resolved_df = Lookup(payloads_df, ["payload_digest"]).attach(
        revisits_df, spread_by="offset", how="left"
    )
    return responses_df.unionByName(resolved_df).select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def _find_duplicate_payloads(
    metadata_df: DataFrame, packing: ArchiveConfig
) -> DataFrame:
    """Return each duplicated digest with the original page that its revisit records refer to, if any."""
    is_eligible = isnotnull("page_id") & (col("size") >= packing.min_revisit_bytes)
    original = F.min(when(is_eligible, struct("page_id", "url")))
    return (
        metadata_df.groupBy("digest")
        .agg(
            original.page_id.alias("first_id"),
            original.url.alias("first_url"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )


def _build_dictionary(
    pages_df: DataFrame, row_count: int, date: str, packing: ArchiveConfig
) -> bytes:
    hash_bucket = pmod(
        xxhash64("page_id", "url", "payload"), lit(max(row_count, 1))
    ).alias("lot")
    bucketed_df = pages_df.select(
        hash_bucket,
        "page_id",
        "url",
        substring("payload", 1, _SAMPLE_BYTES).alias("payload"),
    )
    sample = bucketed_df.where(col("lot") < packing.sample_records).distinct()
    sample = (
        sample.orderBy(*sample.columns)
        .limit(packing.sample_records)
        .toArrow()
        .to_pylist()
    )
    records = [
        warc_format.build_response_record(
            row["page_id"], row["url"], row["payload"], date
        )
        for row in sample
    ]
    return warc_format.train_dictionary(records, packing.dictionary_bytes)


def _pack_archives(
    dictionary: bytes,
    date: str,
    packing: ArchiveConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        level=packing.level, dict_data=zstd_dict, write_checksum=True
    )
    dictionary_frame = (
        warc_format.build_skippable_frame(warc_format.DICTIONARY_MAGIC, dictionary)
        if dictionary
        else b""
    )
    frames = bytearray()
    for row in (row for batch in batches for row in batch.to_pylist()):
        frames += compressor.compress(_serialize_row(row, date))
        if len(frames) >= packing.archive_bytes:
            yield pa.record_batch({"archive": [dictionary_frame + frames]})
            frames.clear()
    if frames:
        yield pa.record_batch({"archive": [dictionary_frame + frames]})


def _serialize_row(row: dict, date: str) -> bytes:
    if row["payload"] is not None:
        return warc_format.build_response_record(
            row["page_id"], row["url"], row["payload"], date
        )
    return warc_format.build_revisit_record(
        row["page_id"],
        row["url"],
        row["size"],
        row["digest"],
        row["first_id"],
        row["first_url"],
        date,
    )


def _unpack_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_RECORD_SCHEMA
        )

    rows, buffered_bytes = [], 0
    for path, content in (
        archive
        for batch in batches
        for archive in zip(batch["path"].to_pylist(), batch["content"])
    ):
        for offset, length, data in warc_format.read_frames(content.as_buffer()):
            rows.append((*warc_format.parse_record(data), path, offset, length))
            buffered_bytes += len(data)
            if buffered_bytes >= SLICE_SIZE:
                yield to_record_batch(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield to_record_batch(rows)
