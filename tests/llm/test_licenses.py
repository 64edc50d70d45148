"""Tests comparing the filtered join with brute-force block-template matching. The corrupted notices are synthetic."""

import re
from random import Random

import pytest

from foilwake.llm import queries
from foilwake.llm.license_texts import PHRASES, TEMPLATES, LicenseNotice
from foilwake.llm.licenses import scan_licenses
from tests.builders import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    generate_text,
    read_rows,
    write_corpus,
)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_all_matches(text, threshold):
    tokens = tokenize(text)
    for template_index, notice in enumerate(TEMPLATES):
        template_tokens = tokenize(notice.text)
        block_size = min(
            2**power for power in range(12) if 2**power >= 2 * len(template_tokens)
        )
        for start in range(0, len(tokens), block_size // 2):
            containment = len(
                set(tokens[start : start + block_size]) & set(template_tokens)
            ) / len(set(template_tokens))
            if containment >= threshold:
                yield start, min(
                    start + block_size, len(tokens)
                ), template_index, notice.label, containment


def test_phrases_match_consecutive_tokens(spark, any_corpus):
    expected = []
    for doc_id, text in read_rows(any_corpus, "documents"):
        tokens = tokenize(text)
        matches = [
            (start, label)
            for label, phrase_tokens in (
                (phrase.label, tokenize(phrase.text)) for phrase in PHRASES
            )
            for start in range(len(tokens))
            if tokens[start : start + len(phrase_tokens)] == phrase_tokens
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(tokens),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )

    actual = collect_sorted_tuples(queries.license_findings(spark, any_corpus))
    assert [row[:6] for row in actual] == sort_rows(expected)
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(",")) and (
            0.9 <= score <= 1
        ) == bool(labels)


@pytest.mark.parametrize("threshold", [0.3, 0.7, 0.9, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = Random(6)

    def corrupt_notice(notice):
        words = [word for word in notice.text.split() if rng.random() > 0.1]
        return " ".join(
            [generate_text(rng, rng.randrange(20)), *rng.sample(words, len(words))]
        )

    texts = [" ".join(map(corrupt_notice, rng.sample(TEMPLATES, 3))) for _ in range(40)]
    rows = collect_dicts(
        scan_licenses(make_documents_df(spark, texts), threshold=threshold)
    )
    matches = {
        row["doc_id"]: [tuple(match.values()) for match in row["matches"]]
        for row in rows
    }
    assert sum(map(len, matches.values())) > 30
    assert matches == {
        doc_id: sorted(find_all_matches(text, threshold))
        for doc_id, text in enumerate(texts)
    }


def test_templates_detect_licenses_missed_by_phrases(spark, tmp_path):
    reworded = "Redistribution and use in source\n# and binary form, with or without\n# modification, are permitted"
    labels_by_text = {
        f"{reworded} provided that the following conditions are met:": "bsd",
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
        "Under the MIT license. All rights reserved.": "all-rights-reserved,mit",
        "The license of the pub under the bridge was a later version.": "",
    }
    findings_df = queries.license_findings(
        spark, write_corpus(tmp_path, documents=enumerate(labels_by_text))
    )
    assert collect_sorted_tuples(findings_df, "doc_id", "labels") == list(
        enumerate(labels_by_text.values())
    )


def test_counts_words_when_no_notices_are_configured(spark):
    assert collect_sorted_tuples(
        scan_licenses(make_documents_df(spark, ["two words"]), [], [])
    ) == [(0, 2, [], [])]


def test_rejects_notices_without_words_and_invalid_thresholds(spark):
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(make_documents_df(spark, []), [LicenseNotice("blank", "...")])
    with pytest.raises(ValueError, match="threshold"):
        scan_licenses(make_documents_df(spark, []), threshold=0)
