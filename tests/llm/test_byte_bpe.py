"""Tests that byte-level BPE encoding matches tiktoken on unsplit text and decodes back to bytes."""

import base64
import os
from hashlib import sha256
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from foilwake.llm import queries
from foilwake.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpeTokenizer,
    split_at_safe_boundaries,
)
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import make_documents_df, sort_rows, read_rows


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)


@pytest.fixture(scope="module")
def library(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, library, any_corpus):
    expected = []
    for doc_id, text in read_rows(any_corpus, "documents"):
        ids = library.encode_ordinary(text or "")
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_tuples(
        queries.token_round_trip(spark, any_corpus)
    ) == sort_rows(expected)


@given(st.text("ls'é1² \n\t\x1c\x85\u00a0!_。風\u0301", max_size=30), st.integers(1, 4))
def test_chunking_preserves_split_pattern_matches(text, chunk_chars):
    matches = [
        match
        for chunk in split_at_safe_boundaries(text, chunk_chars)
        for match in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(SPLIT_PATTERN, text)


def test_encoding_small_chunks_preserves_token_ids_and_other_columns(
    spark, rank_file, library
):
    text = "It's  they'll\n\n 12.5,風。é!'s   x\t \n"
    documents_df = make_documents_df(spark, [text])
    encoded_df = ByteBpeTokenizer.load(spark, rank_file, piece_chars=1).encode(
        documents_df
    )
    assert len(list(split_at_safe_boundaries(text, 1))) > 8
    assert collect_sorted_tuples(encoded_df, "token_ids", "`a.b`") == [
        (library.encode_ordinary(text), "a.b")
    ]
    assert sorted(encoded_df.columns) == sorted(set(documents_df.columns) - {"text"})


def test_long_text_without_safe_boundaries_round_trips(spark, rank_file):
    texts = [" " * 1_500_000 + "end", "ab" * 400_000]
    tokenizer = ByteBpeTokenizer.load(spark, rank_file)
    actual = collect_sorted_tuples(
        tokenizer.decode(tokenizer.encode(make_documents_df(spark, texts))),
        "doc_id",
        "decoded",
    )
    assert actual == [(doc_id, text.encode()) for doc_id, text in enumerate(texts)]


def test_decodes_partial_utf8_to_bytes_and_unknown_ids_to_null(
    spark, rank_file, library
):
    token_id_lists = [
        [library.encode_single_token(b"\xf0")],
        [],
        None,
        [1, None],
        [10**6],
        [-1],
    ]
    encoded_df = spark.createDataFrame(
        enumerate(token_id_lists), "doc_id int, token_ids array<int>"
    )
    actual = collect_sorted_tuples(
        ByteBpeTokenizer.load(spark, rank_file).decode(encoded_df), "doc_id", "decoded"
    )
    assert actual == list(enumerate([b"\xf0", b"", None, None, None, None]))
