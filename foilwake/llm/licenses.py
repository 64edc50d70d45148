"""License notice detection using an exact set-similarity join between text blocks and templates.

*Containment* is the fraction of a template's distinct words that appear in a block. Words are ordered by
corpus frequency, rarest first, and the join uses the prefix, length and positional filters of Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (2008), which produce no false negatives.

Blocks are sliding windows of words with 50% overlap. A template's window size is the smallest power of two that
is at least twice its length, so a notice always fits entirely within some block, regardless of line breaks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    inline,
    least,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from foilwake.llm.batches import map_slices, to_python_strings
from foilwake.llm.documents import doc_id, text_or_empty
from foilwake.llm.license_texts import PHRASES, TEMPLATES, LicenseNotice
from foilwake.llm.words import WordBatch, ascii_alphabet, lookup_indices, split_words
from foilwake.session import write_out

# Capped because templates and phrases are sent to every executor.
MAX_NOTICE_WORDS = 1_000_000

_PHRASE_MATCH_TYPE = pa.struct({"label": pa.string(), "word": pa.int64()})
_BLOCK_TYPE = pa.struct(
    {"width": pa.int64(), "start": pa.int64(), "tokens": pa.list_(pa.int64())}
)
_SCAN_SCHEMA = (
    "doc_id bigint, n_words bigint, places array<struct<label: string, word: bigint>>, "
    "blocks array<struct<width: bigint, start: bigint, tokens: array<bigint>>>"
)


@dataclass(frozen=True)
class _Template:
    """A template encoded as the sorted frequency ranks of its distinct words."""

    label: str
    width: int
    tokens: list[int]
    needed: int

    @property
    def prefix(self) -> list[int]:
        """The prefix-filter tokens: the rarest words, at least one of which must appear in any matching block."""
        return self.tokens[: len(self.tokens) - self.needed + 1]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseNotice] = TEMPLATES,
    phrases: Sequence[LicenseNotice] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``places`` and ``matches`` for every input row, including duplicates.

    ``places`` lists (``label``, ``word``) for every exact phrase match. ``matches`` is a sorted list of
    (``first_word``, ``end_word``, ``template``, ``label``, ``containment``) for every block-template pair that
    meets the threshold. Word offsets are zero-based. Words are runs of ASCII letters, digits and any non-ASCII
    characters, with A-Z lower-cased. Null and empty texts yield zero words and two empty lists.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    notice_words = split_words(
        [notice.text for notice in (*templates, *phrases)], ascii_alphabet()
    )
    if (
        len(notice_words.hashes) > MAX_NOTICE_WORDS
        or not np.diff(notice_words.bounds).all()
    ):
        raise ValueError(
            f"Each notice needs a word, and all together may have {MAX_NOTICE_WORDS:,}."
        )
    texts = documents.select(doc_id(), text_or_empty())
    vocabulary = np.unique(notice_words.hashes)
    ranks = _compute_frequency_ranks(texts, vocabulary)
    notice_tokens = np.split(
        ranks[lookup_indices(vocabulary, notice_words.hashes)],
        notice_words.bounds[1:-1],
    )
    encoded_templates = [
        _build_template(notice.label, tokens, threshold)
        for notice, tokens in zip(templates, notice_tokens)
    ]
    encoded_phrases = [
        (notice.label, tokens)
        for notice, tokens in zip(phrases, notice_tokens[len(templates) :])
    ]

    scanned = map_slices(
        texts,
        "text",
        partial(_scan, vocabulary, ranks, encoded_templates, encoded_phrases),
        _SCAN_SCHEMA,
    )
    scanned = write_out(scanned.withColumn("row_no", monotonically_increasing_id()))
    blocks = scanned.select("row_no", "n_words", inline("blocks"))
    matches = _match_templates(blocks, encoded_templates)
    return scanned.join(matches, "row_no", "left").select(
        "doc_id", "n_words", "places", coalesce("matches", array()).alias("matches")
    )


def _compute_frequency_ranks(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Return each vocabulary word's corpus frequency rank, plus a trailing -1 for out-of-vocabulary words."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            indices = lookup_indices(
                vocabulary,
                split_words(to_python_strings(batch["text"]), ascii_alphabet()).hashes,
            )
            counts += np.bincount(indices[indices >= 0], minlength=len(vocabulary))
        yield pa.record_batch({"word": np.arange(len(counts)), "uses": counts})

    totals = (
        map_slices(texts, "text", count_words, "word bigint, uses bigint")
        .groupBy("word")
        .sum("uses")
        .toArrow()
    )
    frequencies = np.zeros(len(vocabulary), np.int64)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return np.append(np.argsort(np.argsort(frequencies, kind="stable")), -1)


def _build_template(label: str, word_ranks: np.ndarray, threshold: float) -> _Template:
    tokens = np.unique(word_ranks).tolist()
    min_overlap = max(math.ceil(round(threshold * len(tokens), 9)), 1)
    return _Template(
        label, 1 << (2 * len(word_ranks) - 1).bit_length(), tokens, min_overlap
    )


def _scan(
    vocabulary: np.ndarray,
    ranks: np.ndarray,
    templates: list[_Template],
    phrases: list[tuple[str, np.ndarray]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(to_python_strings(batch["text"]), ascii_alphabet())
        tokens = ranks[lookup_indices(vocabulary, words.hashes)]
        phrase_matches, blocks = ([[] for _ in range(len(batch))] for _ in range(2))
        for label, phrase in phrases:
            for row, position in _find_phrase_positions(words, tokens, phrase):
                phrase_matches[row].append((label, position))
        for width in sorted({template.width for template in templates}):
            same_width_templates = [
                template for template in templates if template.width == width
            ]
            for row, start, block_tokens in _find_candidate_blocks(
                words, tokens, width, same_width_templates
            ):
                blocks[row].append((width, start, block_tokens))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "places": pa.array(phrase_matches, pa.list_(_PHRASE_MATCH_TYPE)),
                "blocks": pa.array(blocks, pa.list_(_BLOCK_TYPE)),
            }
        )


def _find_phrase_positions(
    words: WordBatch, tokens: np.ndarray, phrase: np.ndarray
) -> Iterator[tuple[int, int]]:
    starts = np.flatnonzero(tokens == phrase[0])
    starts = starts[starts + len(phrase) <= words.bounds[words.owners[starts] + 1]]
    for offset, token in enumerate(phrase):
        starts = starts[tokens[starts + offset] == token]
    rows = words.owners[starts]
    return zip(rows.tolist(), (starts - words.bounds[rows]).tolist())


def _find_candidate_blocks(
    words: WordBatch, tokens: np.ndarray, width: int, templates: list[_Template]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (row, start offset, sorted in-vocabulary tokens) for blocks that pass the prefix and length filters."""
    stride = width // 2
    min_overlap = min(template.needed for template in templates)
    hits = np.flatnonzero(
        np.isin(tokens, [token for template in templates for token in template.prefix])
    )
    rows = words.owners[hits]
    block_indices = (hits - words.bounds[rows]) // stride
    candidates = np.column_stack(
        [
            np.tile(rows, 2),
            stride * np.append(block_indices, np.maximum(block_indices - 1, 0)),
        ]
    )
    for row, start in np.unique(candidates, axis=0).tolist():
        block = tokens[words.of(row)][start : start + width]
        block_tokens = np.unique(block[block >= 0])
        if len(block_tokens) >= min_overlap:
            yield row, start, block_tokens


def _match_templates(blocks: DataFrame, templates: list[_Template]) -> DataFrame:
    """Return the ``matches`` for each ``row_no`` that has at least one.

    A block and a template form a candidate pair if their prefixes share a token. The block's prefix is sized for
    the lowest required overlap of any template. The positional filter then checks that enough tokens remain on
    both sides to reach the overlap required by the paired template.
    """
    schema = "template int, label string, width bigint, wanted array<bigint>, needed int, prefix array<bigint>"
    rows = [
        (template_id, *astuple(template), template.prefix)
        for template_id, template in enumerate(templates)
    ]
    templates_df = blocks.sparkSession.createDataFrame(rows, schema).withColumn(
        "size", size("wanted")
    )
    prefix_index = templates_df.select(
        "template",
        "width",
        "size",
        "needed",
        posexplode("prefix").alias("template_place", "token"),
    )

    num_tokens = size("tokens")
    min_overlap = col("needed")
    block_prefix = F.slice(
        "tokens",
        1,
        num_tokens - min((template.needed for template in templates), default=1) + 1,
    )
    length_filter = num_tokens >= min_overlap
    positional_filter = (
        least(num_tokens - col("block_place"), col("size") - col("template_place"))
        >= min_overlap
    )
    candidates = (
        blocks.select("*", posexplode(block_prefix).alias("block_place", "token"))
        .join(broadcast(prefix_index), ["width", "token"])
        .filter(length_filter & positional_filter)
        .join(broadcast(templates_df.select("template", "label", "wanted")), "template")
        .withColumn("shared", array_intersect("tokens", "wanted"))
    )
    # Keep each pair only at its rarest shared token, which deduplicates pairs without a shuffle.
    verified = candidates.filter(
        (array_min("shared") == col("token")) & (size("shared") >= min_overlap)
    )
    match = struct(
        col("start").alias("first_word"),
        least(col("start") + col("width"), "n_words").alias("end_word"),
        "template",
        "label",
        (size("shared") / col("size")).alias("containment"),
    )
    return verified.groupBy("row_no").agg(
        sort_array(collect_list(match)).alias("matches")
    )
