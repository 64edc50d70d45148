"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, some segment differs by at
most one bit. Each distinct segment value has one variant per bit, with that bit as a wildcard. Matching variants
identify values one bit apart, and fingerprints with equal or neighbouring values are verified as candidate pairs.

Exact duplicates already share a fingerprint. When a large cluster of near duplicates makes a segment value a hot key,
a meet-in-the-middle join replaces pairwise comparison. It is also exact, and linear in the number of fingerprints.

Only lookups measured at a few megabytes are broadcast; all other joins use a sort-merge hint. Spark estimates an exploded
table as if it still had one row per fingerprint, and would otherwise collect dozens of rows for each in one process.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
)

from foilwake.functions.columns import ColumnOrName
from foilwake.llm.batches import map_texts, short_scan_batches
from foilwake.llm.components import connected_components
from foilwake.llm.documents import doc_key, drop_documents, text_or_empty
from foilwake.operators.lookup import Lookup
from foilwake.session import write_out

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_HAMMING_DISTANCE = 4
HOT_KEY_THRESHOLD = 32

# Small enough that the per-bit counts of one chunk fit in uint16.
_CHUNK_BYTES = 100_000
_WHITE_SPACE = re.compile(rb"\s")
# Values in a bucket differ in at most this many bits, which caps bucket size at 65,536 for any corpus.
_BLOCK_BITS = 16


def simhash_fingerprint(text: ColumnOrName, shingle_size: int = 3) -> Column:
    """Compute the SimHash of the text as a signed 64-bit integer.

    A-Z is lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 of more than
    half of the shingles, counting duplicates. Text with fewer than ``shingle_size`` words forms a single shingle;
    text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            [_simhash(doc.encode().lower(), shingle_size) for doc in texts], pa.int64()
        )

    return map_texts(text, fingerprint_batch, "bigint")


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = 2,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return edges (``left``, ``right``) between distinct ``fingerprint`` values at most ``max_distance`` bits apart.

    Every such pair is connected directly or through a third fingerprint. ``hot_key_threshold`` is the maximum number
    of fingerprints per segment value that are compared pairwise; it does not affect connectivity.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"The distance must be between 0 and {MAX_HAMMING_DISTANCE} bits."
        )
    num_segments = max_distance // 2 + 1
    segments = [
        range(*bounds)
        for bounds in pairwise(
            FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
        )
    ]

    segment_values = array(
        *(col("fingerprint").bitwiseAND(_bit_mask(bits)) for bits in segments)
    )
    segments_df = fingerprints_df.select(
        "fingerprint", posexplode(segment_values).alias("segment", "value")
    )
    pairs_df = write_out(
        _find_close_segment_pairs(
            segments_df.groupBy("segment", "value").count(), segments, hot_key_threshold
        )
    )

    candidates_df = pairs_df.filter(~col("crowded"))
    for side in ("left", "right"):
        side_df = segments_df.withColumnsRenamed(
            {"value": f"{side}_value", "fingerprint": side}
        )
        candidates_df = candidates_df.join(
            side_df.hint("merge"), ["segment", f"{side}_value"]
        )
    distance = bit_count(col("left").bitwiseXOR(col("right")))
    verified_df = candidates_df.filter(distance.between(1, max_distance)).select(
        "left", "right"
    )

    hot_keys_df = pairs_df.filter("crowded").select(
        "segment", explode(array("left_value", "right_value")).alias("value")
    )
    hot_key_lookup = Lookup(
        hot_keys_df.distinct(), ["segment", "value"], light_rows=True
    )
    hot_fingerprints_df = (
        hot_key_lookup.attach(segments_df, spread_by="fingerprint")
        .select("fingerprint")
        .distinct()
    )
    return verified_df.unionByName(
        _link_via_midpoints(hot_fingerprints_df, max_distance)
    )


def find_near_duplicates(
    docs_df: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``doc_key`` for each input row.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
    That document is kept as the representative. Null, empty and blank texts have fingerprint 0 and are matched
    like any other. Ties on the smallest id are broken by the smallest text hash; identical rows count as one
    document and get the same ``kept`` value.
    """
    with short_scan_batches(docs_df.sparkSession):
        hashed_df = write_out(
            docs_df.select(
                doc_key(),
                simhash_fingerprint(text_or_empty(), shingle_size).alias("fingerprint"),
            )
        )
    sort_key = struct(isnull("doc_key.doc_id").alias("nameless"), "doc_key")
    distinct_df = write_out(
        hashed_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("copies")
        )
    )

    representative = coalesce("leader", "doc_key")
    salted_df = hashed_df.withColumn("part", spark_partition_id())
    return (
        Lookup(
            _find_group_representatives(distinct_df, max_distance),
            ["fingerprint"],
            uses="copies",
            light_rows=True,
        )
        .attach(salted_df, spread_by="part", how="left")
        .select(
            "doc_key.doc_id",
            "fingerprint",
            representative.doc_id.alias("component_id"),
            (representative == col("doc_key")).alias("kept"),
            "doc_key",
        )
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the documents that :func:`find_near_duplicates` marks as kept, preserving all columns."""
    return drop_documents(
        docs_df,
        find_near_duplicates(docs_df, shingle_size, max_distance).filter(~col("kept")),
    )


def _find_group_representatives(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each ``fingerprint`` in a multi-row group, with its ``copies`` and the group representative (``leader``)."""
    roots_df = connected_components(
        link_fingerprints(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    joined_df = distinct_df.join(roots_df.hint("merge"), "fingerprint", "left")
    members_df = joined_df.withColumn("root", coalesce("root", "fingerprint"))
    groups_df = members_df.groupBy("root").agg(
        F.min("first").doc_key.alias("leader"),
        count("*").alias("fingerprints"),
        F.sum("copies").alias("size"),
    )
    group_lookup = Lookup(
        groups_df.filter(col("size") > 1).drop("size"),
        ["root"],
        uses="fingerprints",
        light_rows=True,
    )
    return group_lookup.attach(members_df, spread_by="fingerprint").select(
        "fingerprint", "copies", "leader"
    )


def _simhash(text: bytes, shingle_size: int) -> int:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_size):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
            ">u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _iter_shingles(
    text: bytes, shingle_size: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield shingles one chunk at a time to avoid holding every token of a long document in memory."""
    words, start, num_words = [], 0, 0
    while start < len(text):
        boundary = _WHITE_SPACE.search(text, start + _CHUNK_BYTES)
        end = boundary.end() if boundary else len(text)
        new_words = text[start:end].split()
        words, start, num_words = (
            words[max(len(words) - shingle_size + 1, 0) :] + new_words,
            end,
            num_words + len(new_words),
        )
        yield zip(*(words[offset:] for offset in range(shingle_size)))
    if 0 < num_words < shingle_size:
        yield [words]


def _find_close_segment_pairs(
    values_df: DataFrame, segments: list[range], hot_key_threshold: int
) -> DataFrame:
    """Find pairs of segment values that are equal or one bit apart, flagging those that involve a hot key.

    Only two values can share a variant: one with the wildcard bit clear (equal to the variant) and one with it set.
    """
    values_df = values_df.withColumn("crowded", col("count") > hot_key_threshold)
    wildcard_mask = call_function("shiftleft", lit(1).cast("bigint"), col("wildcard"))
    buckets_df = _build_buckets(values_df, segments).withColumn(
        "wildcard", explode(sequence("first_bit", "last_bit"))
    )
    values_with_bit_set = F.filter(
        "values", lambda value: value.bitwiseAND(wildcard_mask) != 0
    )
    variants = transform(
        values_with_bit_set, lambda value: value.bitwiseXOR(wildcard_mask)
    )
    matches_df = buckets_df.withColumn(
        "variant", explode(array_intersect("values", variants))
    )

    left = col("variant")
    right = col("variant").bitwiseOR(wildcard_mask)
    neighbours_df = matches_df.select(
        "segment",
        left.alias("left_value"),
        right.alias("right_value"),
        (array_contains("crowds", left) | array_contains("crowds", right)).alias(
            "crowded"
        ),
    )
    return neighbours_df.union(
        values_df.filter(col("count") > 1).select(
            "segment", "value", "value", "crowded"
        )
    )


def _build_buckets(values_df: DataFrame, segments: list[range]) -> DataFrame:
    """Bucket ``values`` that differ only from ``first_bit`` to ``last_bit``, listing the hot keys in ``crowds``.

    Single-value buckets are dropped. Values that share a variant fall into the bucket covering its wildcard bit,
    so the variants themselves are never shuffled.
    """
    blocks = [
        [
            bits[start : start + _BLOCK_BITS]
            for start in range(0, len(bits), _BLOCK_BITS)
        ]
        for bits in segments
    ]

    def build_bucket_key(block: range) -> Column:
        other_bits = col("value").bitwiseAND(~_bit_mask(block))
        return struct(
            lit(block[0]).alias("first_bit"),
            lit(block[-1]).alias("last_bit"),
            other_bits.alias("rest"),
        )

    bucket_keys = array(
        *(array(*map(build_bucket_key, segment_blocks)) for segment_blocks in blocks)
    )[col("segment")]
    return (
        values_df.select("segment", "value", "crowded", inline(bucket_keys))
        .groupBy("segment", "first_bit", "last_bit", "rest")
        .agg(
            collect_list("value").alias("values"),
            collect_list(when(col("crowded"), col("value"))).alias("crowds"),
        )
        .filter(size("values") > 1)
    )


def _link_via_midpoints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Join fingerprints on midpoints in Hamming space, linking each to the smallest fingerprint near each midpoint."""

    def expand_hamming_ball(radius: int) -> DataFrame:
        masks = [
            _bit_mask(bits)
            for distance in range(radius + 1)
            for bits in combinations(range(FINGERPRINT_BITS), distance)
        ]
        exploded_df = fingerprints_df.select(
            "fingerprint", explode(lit(np.array(masks, np.int64))).alias("flip")
        )
        return exploded_df.select(
            "fingerprint", col("fingerprint").bitwiseXOR(col("flip")).alias("point")
        )

    right_df = (
        expand_hamming_ball(max_distance // 2)
        .groupBy("point")
        .agg(F.min("fingerprint").alias("right"))
        .hint("merge")
    )
    edges_df = (
        expand_hamming_ball(max_distance - max_distance // 2)
        .withColumnRenamed("fingerprint", "left")
        .join(right_df, "point")
    )
    return edges_df.filter(col("left") != col("right")).select("left", "right")


def _bit_mask(bits: range | tuple[int, ...]) -> int:
    """Return a signed 64-bit integer with only the given bits set."""
    return int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)
