"""Tests for word tokenization and hashing against a regex reference, and for batch slicing."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, repeat

from foilwake.llm.batches import (
    MAX_BATCH_BYTES,
    ARROW_BATCH_BYTES_KEY,
    configure_workers,
    iter_slices,
    to_python_strings,
)
from foilwake.llm.words import (
    ascii_alphabet,
    lookup_indices,
    split_words,
    unicode_alphabet,
)
from tests.builders import collect_sorted_tuples


def assert_tokenization_matches_regex(texts):
    words = split_words(texts, ascii_alphabet())
    hash_word_pairs = set()
    for row, text in enumerate(texts):
        matches = list(re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text))
        assert list(zip(words.starts[words.of(row)], words.ends[words.of(row)])) == [
            match.span() for match in matches
        ]
        hash_word_pairs |= set(
            zip(
                words.hashes[words.of(row)],
                (match[0].encode().lower() for match in matches),
            )
        )
    assert (
        len(hash_word_pairs)
        == len(dict(hash_word_pairs))
        == len(set(dict(hash_word_pairs).values()))
    )


@given(st.lists(st.text("aAb1 _\0\néÉ🙂", max_size=12), max_size=5))
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    assert_tokenization_matches_regex(texts)


def test_tokenizes_words_that_cross_chunk_boundaries_or_exceed_chunk_size():
    assert_tokenization_matches_regex(
        ["straddle " * 20_000, "x" * 200_000, "X" * 200_000, "x" * 199_999 + "y"]
    )


def test_unicode_tokenization_folds_case_strips_punctuation_and_keeps_combining_marks():
    words = split_words(
        ["«ÉTÉ»—ПРИВЕТ हिन्दी", "été привет हिन्दी"], unicode_alphabet()
    )
    assert (
        words.bounds.tolist() == [0, 3, 6]
        and words.hashes[:3].tolist() == words.hashes[3:].tolist()
    )


def test_ngrams_respect_text_boundaries_and_are_order_sensitive():
    positions, ngram_hashes = split_words(
        ["a b a b", "", "b", "a b"], ascii_alphabet()
    ).ngrams(2)
    assert (
        positions.tolist() == [0, 1, 2, 5]
        and ngram_hashes[0] == ngram_hashes[2] == ngram_hashes[3] != ngram_hashes[1]
    )


def test_lookup_returns_minus_one_for_unknown_hashes():
    hashes = np.array([5, -3, 5 + 2**20, 9])
    assert lookup_indices(np.array([-3, 5]), hashes).tolist() == [1, 0, -1, -1]
    assert lookup_indices(hashes[:0], hashes).tolist() == [-1] * 4


def test_slices_cover_all_rows_and_exceed_size_limit_by_at_most_one_value():
    texts = pa.array(["abc", None, "x" * 50, "", *["abcd"] * 9])
    chunks = [
        to_python_strings(texts[row_slice]) for row_slice in iter_slices(texts, 10)
    ]
    assert sum(chunks, []) == to_python_strings(texts)
    assert all(sum(map(len, chunk[1:])) <= 10 for chunk in chunks)


@pytest.mark.parametrize(
    "own, bound",
    [({}, MAX_BATCH_BYTES), ({ARROW_BATCH_BYTES_KEY: "9000000"}, 9_000_000)],
)
def test_arrow_batches_use_default_size_limit_unless_session_overrides_it(
    spark, settings, own, bound
):
    settings(own)
    configure_workers(spark)
    texts_df = spark.range(200, numPartitions=1).select(
        repeat(lit("x"), 100_000).alias("text")
    )
    sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    assert max(collect_sorted_tuples(sizes_df))[0] == pytest.approx(bound, abs=200_000)
