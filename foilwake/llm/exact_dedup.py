"""Exact deduplication against a historical corpus, using a minimal perfect hash index of its digests.

Texts are duplicates if they are identical after lower-casing A-Z. The history's distinct SHA-256 digests are
hash-partitioned into small buckets, each with its own perfect hash. A slot stores the full digest and the locator
(the id) of the canonical document. Digest matches are only candidates: a row is dropped only after a byte-for-byte
comparison, so neither a hash collision nor a stale index can cause data loss.

Duplicates are pre-aggregated before every shuffle, and texts with a unique digest are never compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from foilwake.llm.batches import configure_workers
from foilwake.llm.documents import (
    ascii_lower,
    doc_id,
    doc_key,
    apply_keep_flags,
    text_or_empty,
)
from foilwake.llm.perfect_hash import PerfectHash
from foilwake.operators.lookup import Lookup
from foilwake.session import new_scratch_path, write_out

DIGESTS_PER_BUCKET = 1024

_INDEX_SCHEMA = "bucket bigint, level_sizes array<bigint>, bits binary, digests binary, locators array<bigint>"
_DIGEST_STATS_SCHEMA = "digest binary, last_id bigint, text_hash bigint, copies bigint"

DigestFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text as 32 bytes."""
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class DigestIndex:
    """Persisted index of a historical corpus: one row per bucket, with its perfect hash function and slots."""

    table: DataFrame
    buckets: int

    @classmethod
    def build(
        cls, history: DataFrame, path: str, digest_fn: DigestFunction = sha256
    ) -> DigestIndex:
        """Index the documents in a new folder. Of equal ones the greatest id wins; null ids locate nothing."""
        return cls._store(write_out(_aggregate_by_digest(history, digest_fn)), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load a previously built index."""
        index_df = spark.read.schema(f"{_INDEX_SCHEMA}, buckets bigint").parquet(path)
        first_row = index_df.select("buckets").first()
        return cls(index_df.drop("buckets"), first_row.buckets if first_row else 1)

    def extended(self, dedup_results: DataFrame, path: str) -> DigestIndex:
        """Build a new index by upserting a batch's kept rows into the existing entries, without rereading any text."""
        slots = self.table.select(
            "digests", posexplode("locators").alias("slot", "old_id")
        )
        existing = slots.select(
            substring("digests", 32 * col("slot") + 1, 32).alias("digest"), "old_id"
        )
        updates = dedup_results.filter("kept").select("digest", "doc_id")
        merged = existing.unionByName(updates, allowMissingColumns=True).groupBy(
            "digest"
        )
        return self._store(
            write_out(
                merged.agg(coalesce(F.max("doc_id"), F.max("old_id")).alias("last_id"))
            ),
            path,
        )

    @classmethod
    def _store(cls, digest_stats: DataFrame, path: str) -> DigestIndex:
        configure_workers(digest_stats.sparkSession)
        canonical = digest_stats.filter(isnotnull("last_id"))
        num_buckets = _shares(canonical.count(), DIGESTS_PER_BUCKET)
        index_df = (
            canonical.withColumn("bucket", _bucket_id(num_buckets))
            .groupBy("bucket")
            .applyInArrow(_build_bucket, _INDEX_SCHEMA)
        )
        index_df.withColumn("buckets", lit(num_buckets).cast("bigint")).write.parquet(
            path
        )
        return cls.load(digest_stats.sparkSession, path)

    def _look_up(self, digest_stats: DataFrame) -> DataFrame:
        """Add each digest's ``locator`` from the index, or null if the digest is not indexed."""
        configure_workers(digest_stats.sparkSession)
        # Salt the batch and replicate a small index to avoid skew when a large batch maps to only a few buckets.
        num_salts = _shares(digest_stats.count(), 4 * DIGESTS_PER_BUCKET * self.buckets)
        salted = digest_stats.withColumns(
            {
                "bucket": _bucket_id(self.buckets),
                "share": pmod(F.hash("digest"), lit(num_salts)),
            }
        )
        replicated_index = self.table.withColumn(
            "share", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        cogrouped = salted.groupBy("bucket", "share").cogroup(
            replicated_index.groupBy("bucket", "share")
        )
        return cogrouped.applyInArrow(
            _probe_bucket, f"{_DIGEST_STATS_SCHEMA}, locator bigint"
        )


def find_duplicates(
    documents: DataFrame, digest_fn: DigestFunction = sha256
) -> DataFrame:
    """Group a corpus that has no index yet; of equal texts the row with the greatest id stays.

    The upper half of the id range holds the winner of every text that occurs in it, so it serves as the history
    against which all rows are looked up. The result is that of :func:`find_copies_in_history`.
    """
    digest_stats = write_out(_aggregate_by_digest(documents, digest_fn))
    min_id, max_id = digest_stats.agg(F.min("last_id"), F.max("last_id")).first()
    upper_half = digest_stats.filter(
        col("last_id") >= ((min_id or 0) + (max_id or 0)) // 2
    )
    index = DigestIndex._store(
        upper_half, new_scratch_path(documents.sparkSession, "digest-index")
    )
    return _resolve_duplicates(documents, index._look_up(digest_stats), digest_fn)


def find_duplicates_in_history(
    documents: DataFrame,
    history: DataFrame,
    index: DigestIndex,
    digest_fn: DigestFunction = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, ``in_history`` and ``doc_key`` per input row.

    ``index`` must have been built from ``history`` with the same 32-byte ``digest_fn``. A text found in the history
    gets the canonical historical id as its ``keep_id``. Other texts form their own groups, which keep the highest
    id, or a null id only if there is no other. ``group_size`` counts the rows of ``documents`` with the same text.

    Null and empty texts are equal. Only one of several identical rows is kept. A row with the id and text of a
    canonical historical document is treated as that document and kept, so rerunning a batch after adding it to
    the history is idempotent.
    """
    return _resolve_duplicates(
        documents,
        index._look_up(write_out(_aggregate_by_digest(documents, digest_fn))),
        digest_fn,
        history,
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents that :func:`find_duplicates` keeps, with all their columns."""
    return apply_keep_flags(documents, find_duplicates(documents))


def _aggregate_by_digest(documents: DataFrame, digest_fn: DigestFunction) -> DataFrame:
    """Aggregate to one row per digest. A digest that occurs once needs no join back to its source row."""
    return documents.groupBy(
        digest_fn(ascii_lower(text_or_empty())).alias("digest")
    ).agg(
        F.max(doc_id()).alias("last_id"),
        F.max(doc_key().text_hash).alias("text_hash"),
        count("*").alias("copies"),
    )


def _resolve_duplicates(
    documents: DataFrame,
    lookup_df: DataFrame,
    digest_fn: DigestFunction,
    history: DataFrame | None = None,
) -> DataFrame:
    """Resolve digest lookups into per-row results. Without a history, canonical rows come from ``documents``."""
    lookup_df = write_out(lookup_df)
    is_unique = (col("copies") == 1) & coalesce("locator", "last_id").eqNullSafe(
        col("last_id")
    )
    unique_rows = lookup_df.filter(is_unique).select(
        col("last_id").alias("doc_id"),
        col("last_id").alias("keep_id"),
        col("copies").alias("group_size"),
        lit(True).alias("kept"),
        "digest",
        isnotnull("locator").alias("in_history"),
        struct(col("last_id").alias("doc_id"), "text_hash").alias("doc_key"),
    )

    texts = documents.select(
        doc_key(),
        ascii_lower(text_or_empty()).alias("text"),
        spark_partition_id().alias("part"),
    )
    duplicate_digests = Lookup(
        lookup_df.filter(~is_unique).select("digest", "locator", "copies"),
        ["digest"],
        uses="copies",
    )
    candidates = duplicate_digests.attach(
        texts.withColumn("digest", digest_fn(col("text"))), spread_by="part"
    )
    candidates = write_out(
        candidates.withColumn("row_no", monotonically_increasing_id())
    )
    verified_rows = _join_groups(
        candidates,
        _group_by_exact_text(candidates, _fetch_canonical_texts(candidates, history)),
    ).select(
        "doc_key.doc_id",
        "keep_id",
        "group_size",
        (
            col("doc_key.doc_id").eqNullSafe(col("keep_id"))
            & (col("row_no") == col("best_row"))
        ).alias("kept"),
        "digest",
        "in_history",
        "doc_key",
    )
    return unique_rows.unionByName(verified_rows)


def _fetch_canonical_texts(
    candidates: DataFrame, history: DataFrame | None
) -> DataFrame:
    """Return the canonical ``text`` for each ``locator`` in the candidates."""
    if history is None:
        return candidates.filter(col("doc_key.doc_id") == col("locator")).select(
            "locator", "text"
        )
    locators = Lookup(candidates.select("locator").dropna().distinct(), ["locator"])
    history_texts = history.select(
        doc_id().alias("locator"), text_or_empty(), spark_partition_id().alias("part")
    )
    return locators.attach(history_texts, spread_by="part").select(
        "locator", ascii_lower("text").alias("text")
    )


def _group_by_exact_text(candidates: DataFrame, winners: DataFrame) -> DataFrame:
    """Aggregate to one row per distinct text. ``in_history`` is true only if it equals its slot's canonical text."""
    sort_key = when(isnotnull("row_no"), struct("doc_key", "row_no"))
    last_row = F.max(sort_key)
    indexed_row = F.max(when(col("doc_key.doc_id") == col("locator"), sort_key))
    in_history = bool_or(isnull("row_no"))
    return (
        candidates.unionByName(winners, allowMissingColumns=True)
        .groupBy("text", "locator")
        .agg(
            F.max("digest").alias("digest"),
            count("row_no").alias("group_size"),
            in_history.alias("in_history"),
            when(in_history, col("locator"))
            .otherwise(last_row.doc_key.doc_id)
            .alias("keep_id"),
            coalesce(when(in_history, indexed_row.row_no), last_row.row_no).alias(
                "best_row"
            ),
        )
        .filter(col("group_size") > 0)
        .drop("locator")
    )


def _join_groups(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each row to its group on digest, adding the text to the join key only where digests collide."""
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    groups = write_out(groups.withColumn("text", when(has_collision, col("text"))))
    by_digest = Lookup(
        groups.filter(isnull("text")).drop("text"), ["digest"], uses="group_size"
    )
    by_text = Lookup(
        groups.filter(isnotnull("text")), ["digest", "text"], uses="group_size"
    )
    digest_matches = by_digest.attach(candidates.drop("text"), spread_by="row_no")
    return digest_matches.unionByName(
        by_text.attach(candidates, spread_by="row_no").drop("text")
    )


def _build_bucket(winners: pa.Table) -> pa.Table:
    """Build one index bucket: its perfect hash function, and the digests and locators in slot order."""
    keys = _digests_to_keys(b"".join(winners["digest"].to_pylist()))
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    return pa.table(
        {
            "bucket": winners["bucket"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "digests": [keys[slot_order].tobytes()],
            "locators": [winners["last_id"].to_numpy()[slot_order]],
        }
    )


def _probe_bucket(asked: pa.Table, offered: pa.Table) -> pa.Table:
    """Look up the digests in ``asked`` in the bucket ``offered``, which is empty if no historical digest maps to it."""
    locators = pa.nulls(len(asked), pa.int64())
    for bucket in offered.to_pylist():
        keys = _digests_to_keys(b"".join(asked["digest"].to_pylist()))
        slots = PerfectHash(bucket["level_sizes"], bucket["bits"]).slots(keys)
        is_indexed = (slots >= 0) & (
            _digests_to_keys(bucket["digests"])[slots] == keys
        ).all(axis=1)
        locators = pa.array(
            np.array(bucket["locators"], np.int64)[slots], mask=~is_indexed
        )
    return asked.drop_columns(["bucket", "share"]).append_column("locator", locators)


def _digests_to_keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, 4)


def _bucket_id(num_buckets: int) -> Column:
    return pmod(xxhash64("digest"), lit(num_buckets))


def _shares(row_count: int, rows_per_group: int) -> int:
    return max(math.ceil(row_count / rows_per_group), 1)
