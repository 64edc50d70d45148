"""A character 5-gram language model of words, trained on the full corpus.

Characters are mapped to 28 symbols: end of word, a to z with accents removed, and any other letter. The model is
therefore a 17 MB table regardless of corpus size, with no count pruning. A *context* is the last four symbols of
the current word encoded as a base-28 integer, and an n-gram (``gram``) is a context followed by a symbol.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import chain, islice
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foilwake.llm.batches import map_slices, to_python_strings
from foilwake.llm.documents import text_or_empty
from foilwake.llm.words import code_points, all_unicode_characters

NGRAM_ORDER = 5
NUM_SYMBOLS = 28
NUM_CONTEXTS = NUM_SYMBOLS ** (NGRAM_ORDER - 1)

# Costs are negative log probabilities, quantized to one byte in units of 1/8 nat.
COST_PER_NAT = 8

_END_OF_LATIN = 0x1F00
_SLICES_PER_FLUSH = 64
_CHUNK_CHARS = 1 << 16
_CHUNK_BOUNDARY = re.compile(r"\n|(?<=\w\w[.,;:?]) (?=\w\w)|(?<=\w{4}) (?=\w{8})")
_SPACE = re.compile(r"\s")


def train_character_model(documents: DataFrame) -> bytes:
    """Return the cost of every n-gram under Witten-Bell smoothing. An empty corpus gives uniform costs."""
    partial_counts = map_slices(
        documents.select(text_or_empty()),
        "text",
        _count_ngrams,
        "gram int, uses bigint",
    )
    totals = partial_counts.groupBy("gram").sum("uses").toArrow()
    return compute_ngram_costs(totals[0].to_numpy(), totals[1].to_numpy())


def compute_ngram_costs(ngrams: np.ndarray, ngram_counts: np.ndarray) -> bytes:
    """Convert counts of distinct n-grams to costs, interpolating each order with the next lower one."""
    counts = np.zeros(NUM_SYMBOLS**NGRAM_ORDER, np.float32)
    counts[ngrams] = ngram_counts
    probs = np.full((1, NUM_SYMBOLS), 1 / NUM_SYMBOLS, np.float32)
    for order in range(1, NGRAM_ORDER + 1):
        table = (
            counts
            if order == NGRAM_ORDER
            else counts.reshape(-1, NUM_SYMBOLS**order).sum(axis=0, dtype=np.float64)
        )
        for rows in table.reshape(-1, *probs.shape):
            num_continuations = np.maximum(
                np.count_nonzero(rows, axis=1, keepdims=True), 1
            )
            rows[:] = (rows + num_continuations * probs) / (
                rows.sum(axis=1, keepdims=True) + num_continuations
            )
        probs = table.reshape(-1, NUM_SYMBOLS)
    # Repeated separators between words have zero cost.
    probs[0, 0] = 1
    costs = np.log(np.maximum(probs, np.exp(-255 / COST_PER_NAT), out=probs), out=probs)
    return (
        np.rint(np.multiply(costs, -COST_PER_NAT, out=costs), out=costs)
        .astype(np.uint8)
        .tobytes()
    )


@cache
def symbol_table() -> np.ndarray:
    """Return the lookup table from code point to model symbol, for lowercased text."""
    table = np.where(
        np.char.isalpha(all_unicode_characters()), NUM_SYMBOLS - 1, 0
    ).astype(np.uint8)
    for code_point in np.flatnonzero(table[:_END_OF_LATIN]):
        table[code_point] = (
            ascii_lowercase.find(unicodedata.normalize("NFD", chr(code_point))[0]) + 1
            or NUM_SYMBOLS - 1
        )
    return table


def encode_contexts(symbols: np.ndarray) -> np.ndarray:
    """Return the encoded context preceding each symbol."""
    previous = np.zeros(len(symbols), np.int32)
    previous[1:] = symbols[:-1]
    multipliers = np.minimum(previous, 1) * NUM_SYMBOLS
    contexts = previous.copy()
    for _ in range(NGRAM_ORDER - 2):
        contexts[1:] = contexts[:-1] * multipliers[1:] + previous[1:]
    return contexts


def iter_text_chunks(text: str) -> Iterator[str]:
    """Yield the text in chunks to keep arrays small.

    Chunks end after a line, after a clause or between two long words, falling back to whitespace, then a hard limit.
    """
    start = 0
    while start < len(text):
        min_end = start + _CHUNK_CHARS
        max_end = start + 4 * _CHUNK_CHARS
        boundary = _CHUNK_BOUNDARY.search(text, min_end, max_end) or _SPACE.search(
            text, min_end, max_end
        )
        end = boundary.end() if boundary else max_end
        yield text[start:end]
        start = end


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        ngrams = np.zeros(1, np.int32)
        counts = np.zeros(1, np.int64)
        for batch in chain([first_batch], islice(batches, _SLICES_PER_FLUSH)):
            chunk_counts = map(
                _count_chunk_ngrams,
                iter_text_chunks("\n".join(to_python_strings(batch["text"])).lower()),
            )
            ngrams, counts = map(np.concatenate, zip((ngrams, counts), *chunk_counts))
            order = np.argsort(ngrams, kind="stable")
            starts = np.flatnonzero(np.diff(ngrams[order], prepend=-1))
            ngrams = ngrams[order[starts]]
            counts = np.add.reduceat(counts[order], starts)
        # Skip n-gram 0 (consecutive separators), which is not part of any word.
        yield pa.record_batch({"gram": ngrams[1:], "uses": counts[1:]})


def _count_chunk_ngrams(passage: str) -> tuple[np.ndarray, np.ndarray]:
    symbols = symbol_table().take(code_points(passage + "\n"))
    return np.unique(
        encode_contexts(symbols) * NUM_SYMBOLS + symbols, return_counts=True
    )
