"""Shared document column expressions and helpers for filtering documents by operator results."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    lower,
    octet_length,
    spark_partition_id,
    struct,
    translate,
    when,
    xxhash64,
)

from foilwake.functions.columns import ColumnOrName
from foilwake.operators.lookup import Lookup

DOC_KEY_SCHEMA = "doc_key struct<doc_id: bigint, text_hash: bigint>"


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_key() -> Column:
    """Build a non-null join key from the id and text hash, distinguishing different texts that share an id."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc_key"
    )


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def drop_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_key`` is in ``excluded_df``, preserving all columns."""
    excluded_keys = Lookup(excluded_df.select("doc_key").distinct(), ["doc_key"])
    return excluded_keys.attach(
        _pack_rows(documents), spread_by="part", how="left_anti"
    ).select("row.*")


def apply_keep_flags(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter documents using one keep flag (``doc_key``, ``kept``) per input row.

    Rows that share a key but have conflicting flags are deduplicated to a single row.
    """
    key_counts = keep_flags.groupBy("doc_key").agg(
        count("*").alias("rows"), count_if("kept").alias("kept")
    )
    keys_with_drops = Lookup(
        key_counts.filter(col("kept") < col("rows")), ["doc_key"], uses="rows"
    )
    conflicting_keys = Lookup(
        keys_with_drops.table.filter(col("kept") > 0), ["doc_key"], uses="rows"
    )
    packed_df = _pack_rows(documents)
    unaffected_df = keys_with_drops.attach(packed_df, spread_by="part", how="left_anti")
    deduplicated_df = conflicting_keys.attach(
        packed_df, spread_by="part", how="left_semi"
    ).dropDuplicates(["doc_key"])
    return unaffected_df.unionByName(deduplicated_df).select("row.*")


def sample_ids(labelled_df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct non-null ids by hash, independently of row order and partitioning."""
    ids = labelled_df.select(doc_id()).dropna().distinct()
    return ids.orderBy(xxhash64("doc_id"), "doc_id").limit(size)


def _pack_rows(documents: DataFrame) -> DataFrame:
    """Pack each row into a struct to avoid name collisions with temporary columns."""
    return documents.select(
        doc_key(), struct("*").alias("row"), spark_partition_id().alias("part")
    )
