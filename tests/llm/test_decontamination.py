"""Tests for alignment against a Smith-Waterman reference and for detecting edited synthetic leaks among clean texts."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from foilwake.llm import queries
from foilwake.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    MatchConfig,
    align,
    drop_contaminated,
    find_contamination,
)
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    generate_text,
    read_rows,
    make_corpus_df,
)

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)
NO_RARE_CONTEXTS = MatchConfig(rare_contexts=0)


def reference_score(item, passage):
    best_score = 0
    previous_row = [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for column, passage_word in enumerate(passage):
            diagonal = previous_row[column] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            row.append(max(0, diagonal, previous_row[column + 1] + GAP, row[-1] + GAP))
        best_score = max(best_score, *row)
        previous_row = row
    return best_score


@given(SEQUENCES, SEQUENCES)
def test_alignment_score_matches_reference_for_passage_and_span(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, any_corpus):
    items = {
        item_id: text
        for item_id, text in read_rows(any_corpus, "benchmark")
        if len((text or "").split()) > 2
    }
    expected = []
    for doc_id, text in read_rows(any_corpus, "documents"):
        matched_ids = sorted(
            item_id
            for item_id, item in items.items()
            if normalize_text(item) in normalize_text(text)
        )
        expected.append(
            (
                doc_id,
                bool(matched_ids),
                len(matched_ids),
                float(bool(matched_ids)),
                matched_ids[0] if matched_ids else None,
            )
        )
    flagged_df = queries.benchmark_contamination(spark, any_corpus)
    assert collect_sorted_tuples(
        flagged_df, "doc_id", "contaminated", "n_items", "similarity", "item_id"
    ) == sort_rows(expected)


def normalize_text(text):
    return " ".join(
        (text or "").lower().translate(dict.fromkeys(map(ord, ".,!|#$%&*"))).split()
    )


def test_edited_copy_scores_match_full_document_alignment(spark):
    random = Random(2)
    items = [generate_text(random, length).split() for length in (12, 30, 60)]
    texts = []
    for item in items * 12:
        edit_rate = random.choice([0.1, 0.2, 0.3, 0.6])
        edited = [
            (
                random.choice(["", "other", f"{word} extra"])
                if random.random() < edit_rate
                else word
            )
            for word in item
        ]
        texts.append(
            " ".join(
                [
                    generate_text(random, random.randrange(300)),
                    *edited,
                    generate_text(random, random.randrange(40)),
                ]
            )
        )

    similarities = [
        (doc_id, item_id, reference_score(item, text.split()) / (MATCH * len(item)))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = [
        row for row in similarities if row[2] >= max(0.5, 8 / len(items[row[1]]))
    ]
    benchmark_df = make_corpus_df(spark, "benchmark", enumerate(map(" ".join, items)))
    assert 15 < len(expected) < len(texts)
    assert (
        collect_sorted_tuples(
            find_contamination(make_documents_df(spark, texts), benchmark_df),
            "doc_id",
            "item_id",
            "similarity",
        )
        == expected
    )


def test_span_covers_copy_regardless_of_case_and_punctuation(spark):
    item = "Which élan did the seven quiet boats show on Sunday?"
    copy = "WHICH ÉLAN — did the (eight) quiet\nboats show, on sunday"
    text = f"🙂 {generate_text(Random(1), 700)}: {copy}! More words follow."
    [(start, end)] = collect_sorted_tuples(
        find_contamination(
            make_documents_df(spark, [text]),
            make_corpus_df(spark, "benchmark", [(1, item)]),
        ),
        "span_start",
        "span_end",
    )
    assert text[start:end] == copy


@pytest.mark.parametrize("excerpt", [slice(0, 40), slice(0, 20), slice(20, 40)])
def test_detects_leaks_with_high_frequency_ngrams(spark, excerpt):
    random = Random(3)
    item = generate_text(random, 40)
    texts = [
        f"{generate_text(random, 5)} {' '.join(item.split()[excerpt])}"
        for _ in range(30)
    ]
    leaks_df = find_contamination(
        make_documents_df(spark, texts),
        make_corpus_df(spark, "benchmark", [(1, item)]),
        NO_RARE_CONTEXTS,
    )
    assert leaks_df.count() == 30


def test_detects_copies_with_identical_or_distinct_edits(spark):
    random = Random(8)
    items = [generate_text(random, 40).split() for _ in range(2)]

    def replace_every_fifth_word(item):
        offset = random.randrange(5)
        return " ".join(
            generate_text(random, 1) if index % 5 == offset else word
            for index, word in enumerate(item)
        )

    texts = [replace_every_fifth_word(items[0])] * 200 + [
        replace_every_fifth_word(items[1]) for _ in range(200)
    ]
    leaks_df = find_contamination(
        make_documents_df(spark, texts),
        make_corpus_df(spark, "benchmark", enumerate(map(" ".join, items))),
    )
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id") == [
        (doc_id, doc_id // 200) for doc_id in range(400)
    ]


def test_detects_edited_partial_copies_of_widespread_leak(spark):
    random = Random(9)
    item = generate_text(random, 40).split()
    texts = [
        " ".join(
            generate_text(random, 1) if random.random() < 0.2 else word
            for word in item[:-1]
        )
        for _ in range(2_000)
    ]

    similarities = [
        reference_score(item, text.split()) / (MATCH * len(item)) for text in texts
    ]
    expected = [
        (doc_id, similarity)
        for doc_id, similarity in enumerate(similarities)
        if similarity >= 0.5
    ]
    leaks_df = find_contamination(
        make_documents_df(spark, texts),
        make_corpus_df(spark, "benchmark", [(1, " ".join(item))]),
    )
    actual = collect_sorted_tuples(leaks_df, "doc_id", "similarity")
    assert len(actual) == len(expected) > 1_800
    assert actual == expected


@pytest.mark.parametrize("matching", [MatchConfig(), NO_RARE_CONTEXTS])
def test_detects_copies_without_shared_trigrams(spark, matching):
    item = generate_text(Random(10), 41).split()
    replaced = ["other" if index % 3 == 2 else word for index, word in enumerate(item)]
    bigrams = [" ".join(item[start : start + 2]) for start in range(13, 41, 2)]
    texts = [" ".join(replaced), " extra ".join(item), " extra ".join(bigrams)]

    leaks_df = find_contamination(
        make_documents_df(spark, texts),
        make_corpus_df(spark, "benchmark", [(1, " ".join(item))]),
        matching,
    )
    similarities = [
        reference_score(item, text.split()) / (MATCH * len(item)) for text in texts
    ]
    assert collect_sorted_tuples(leaks_df, "doc_id", "similarity") == list(
        enumerate(similarities)
    )


def test_drops_long_item_excerpts_but_keeps_shared_prefixes_and_shuffled_words(spark):
    random = Random(4)
    long_item = generate_text(random, 1_000).split()
    prefix = "answer the following question with one word"
    question = generate_text(random, 25).split()
    benchmark_df = make_corpus_df(
        spark,
        "benchmark",
        [(1, " ".join(long_item)), (2, " ".join([prefix, *question]))],
    )
    clean_rows = [
        (1, f"{prefix} {generate_text(random, 25)}"),
        (2, " ".join(random.sample(question, 25))),
        (2, None),
    ]
    documents_df = make_corpus_df(
        spark,
        "documents",
        [*clean_rows, (1, " ".join(long_item[500:570])), (None, " ".join(question))],
    )

    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.dtypes == documents_df.dtypes and collect_sorted_tuples(
        clean_df, "doc_id", "text"
    ) == sort_rows(clean_rows)


def test_long_item_excerpt_score_is_independent_of_offset(spark):
    item = [f"word{index}" for index in range(128)]
    copies = [
        (item[start : start + size], size / 64)
        for size in (31, 32, 62)
        for start in range(129 - size)
    ]
    for start in range(65):
        edited = [
            "other" if index % 4 == 1 else word
            for index, word in enumerate(item[start : start + 64])
        ]
        copies.append((edited, (48 * MATCH + 16 * MISMATCH) / (64 * MATCH)))

    documents_df = make_documents_df(spark, (" ".join(words) for words, _ in copies))
    actual = collect_sorted_tuples(
        find_contamination(
            documents_df, make_corpus_df(spark, "benchmark", [(1, " ".join(item))])
        ),
        "doc_id",
        "similarity",
    )
    expected = [
        (doc_id, similarity)
        for doc_id, (_, similarity) in enumerate(copies)
        if similarity >= 0.5
    ]
    assert len(actual) == len(expected)
    assert actual == expected
