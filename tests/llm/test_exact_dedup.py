"""Tests for exact deduplication: SQL parity, incremental deduplication against history, and hash collisions."""

import numpy as np
import pytest
from pyspark.sql.functions import length

from foilwake.llm import exact_dedup, queries
from foilwake.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_duplicates,
    find_duplicates_in_history,
    sha256,
)
from foilwake.llm.perfect_hash import PerfectHash
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import assert_matches_sql, make_documents_df, make_corpus_df

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "in_history")


def digest_of_length(text):
    return sha256(length(text).cast("string"))


@pytest.mark.parametrize("count", [0, 1, 2, 5_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.zeros((count, 4), np.uint64)
    keys[:, 3] = np.arange(count)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * len(perfect_hash.bits) <= 4 * count + 32


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_duplicate_groups_match_sql(spark, any_corpus):
    assert_matches_sql(
        queries.exact_copies(spark, any_corpus), "exact_copies", any_corpus
    )


def test_deduplicates_against_history_then_within_batch(spark, tmp_path):
    history_df = make_corpus_df(
        spark,
        "documents",
        [(1, "old"), (2, "OLD"), (3, "indexed"), (None, "nameless"), (4, "idle")],
    )
    DigestIndex.build(history_df, str(tmp_path / "index"))
    batch_rows = [
        (10, "Old"),
        (11, "old"),
        (12, "new"),
        (13, "NEW"),
        (3, "indexed"),
        (14, "indexed"),
        (15, "nameless"),
    ]

    index = DigestIndex.load(spark, str(tmp_path / "index"))
    assert collect_sorted_tuples(
        find_duplicates_in_history(
            make_corpus_df(spark, "documents", batch_rows), history_df, index
        ),
        *RESULT_COLUMNS,
    ) == [
        (3, 3, 2, True, True),
        (10, 2, 2, False, True),
        (11, 2, 2, False, True),
        (12, 13, 2, False, False),
        (13, 13, 2, True, False),
        (14, 3, 2, False, True),
        (15, 15, 1, True, False),
    ]


def test_extended_index_contains_history_and_new_batch_rows(spark, tmp_path):
    history_df = make_documents_df(spark, ["a", "b"])
    batch_df = make_corpus_df(spark, "documents", [(5, "a"), (6, "c"), (7, "C")])
    base_index = DigestIndex.build(history_df, str(tmp_path / "first"))
    extended_index = base_index.extended(
        find_duplicates_in_history(batch_df, history_df, base_index),
        str(tmp_path / "second"),
    )

    next_batch_df = make_corpus_df(spark, "documents", enumerate("abcd", 10))
    result_df = find_duplicates_in_history(
        next_batch_df, history_df.union(batch_df), extended_index
    )
    assert collect_sorted_tuples(result_df, "doc_id", "keep_id") == [
        (10, 0),
        (11, 1),
        (12, 7),
        (13, 13),
    ]


def test_stale_index_entries_do_not_drop_documents(spark, tmp_path):
    index = DigestIndex.build(
        make_documents_df(spark, ["edited", "removed"]), str(tmp_path / "index")
    )
    batch_df = make_corpus_df(spark, "documents", [(7, "edited"), (8, "removed")])
    result_df = find_duplicates_in_history(
        batch_df, make_documents_df(spark, ["otherwise now"]), index
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == [
        (7, 7, 1, True, False),
        (8, 8, 1, True, False),
    ]


def test_hash_collisions_are_resolved_by_comparing_bytes(spark):
    result_df = find_duplicates(
        make_documents_df(spark, ["aa", "bb", "AA", "cc", "bb", "x", "dd"]),
        digest_of_length,
    )
    assert collect_sorted_tuples(result_df, "doc_id", "keep_id", "kept") == [
        (doc_id, keep_id, doc_id == keep_id)
        for doc_id, keep_id in enumerate([2, 4, 2, 3, 4, 5, 6])
    ]


def test_lookup_handles_batch_much_larger_than_multi_bucket_index(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_BUCKET", 2)
    history_df = make_documents_df(spark, map(str, range(20)))
    index = DigestIndex.build(history_df, str(tmp_path / "index"))
    batch_df = make_corpus_df(
        spark, "documents", ((1_000 + i, str(i)) for i in range(400))
    )

    assert index.buckets == 10
    assert collect_sorted_tuples(
        find_duplicates_in_history(batch_df, history_df, index), "keep_id"
    ) == [(keep_id,) for keep_id in (*range(20), *range(1_020, 1_400))]


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_schema(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (3, "twice"),
        (3, "twice"),
        (1, "b"),
        (None, None),
        (None, None),
        (None, "a"),
    ]
    documents_df = make_corpus_df(spark, "documents", rows)
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, None),
        (1, "b"),
        (2, "A"),
        (3, "twice"),
    ]
