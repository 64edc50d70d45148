"""Vectorized tokenization of text batches into word hashes, without creating a Python object per word.

An *alphabet* maps every code point to a 64-bit value, or to 0 for word separators. Each word gets a
polynomial hash of its character values, which can be computed from prefix sums over the text.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

_WINDOW_CHARS = 1 << 16
_MODULUS = 1 << 64
_HASH_BASE = 0x9E3779B97F4A7C15
_LAST_PLANE_WITH_MARKS = 0x1FFFF


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, in order. The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are character offsets within each word's source text.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of each word's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def of(self, text_index: int) -> slice:
        """Return the slice that selects one text's words."""
        return slice(self.bounds[text_index], self.bounds[text_index + 1])

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram that does not cross a text boundary."""
        hashes = ngram_hashes(self.hashes, n)
        start_indices = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[n - 1 :]
        )
        return start_indices, hashes[start_indices]


def split_words(texts: Sequence[str], alphabet: np.ndarray) -> WordBatch:
    """Tokenize each text into words, defined as maximal runs of non-separator characters."""
    boundaries, prefix_sums, inverse_powers = map(
        np.concatenate, zip(*_iter_word_boundaries("\n".join(texts) + "\n", alphabet))
    )
    hashes = mix64((prefix_sums[1::2] - prefix_sums[::2]) * inverse_powers[::2]).view(
        np.int64
    )
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(boundaries[::2], text_offsets)
    base_offsets = np.repeat(text_offsets[:-1], np.diff(bounds))
    return WordBatch(
        hashes, boundaries[::2] - base_offsets, boundaries[1::2] - base_offsets, bounds
    )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine every ``n`` consecutive word hashes into one n-gram hash."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    combined = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        combined = combined * np.uint64(_HASH_BASE) + hashes[
            offset : offset + num_ngrams
        ].view(np.uint64)
    return combined.view(np.int64)


def lookup_indices(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each hash's index in the sorted vocabulary, or -1 if it is missing."""
    prefilter = np.zeros(1 << 20, bool)
    prefilter[vocabulary & (len(prefilter) - 1)] = True
    candidates = np.flatnonzero(prefilter[hashes & (len(prefilter) - 1)])
    vocab_indices = np.minimum(
        np.searchsorted(vocabulary, hashes[candidates]), len(vocabulary) - 1
    )
    indices = np.full(len(hashes), -1, np.int32)
    indices[candidates] = np.where(
        vocabulary[vocab_indices] == hashes[candidates], vocab_indices, -1
    )
    return indices


def code_points(text: str) -> np.ndarray:
    """Return the text as an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def all_unicode_characters() -> np.ndarray:
    """Return every Unicode code point as a one-character string, in code point order."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers that maps 0 to 0."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@cache
def unicode_alphabet() -> np.ndarray:
    """Build a case-insensitive alphabet of the letters, digits and combining marks of any script."""
    characters = all_unicode_characters()
    char_codes = np.where(np.char.isalnum(characters), characters.view(np.uint32), 0)
    combining_marks = [
        code
        for code in range(_LAST_PLANE_WITH_MARKS)
        if unicodedata.category(chr(code))[0] == "M"
    ]
    char_codes[combining_marks] = combining_marks
    uppercase_codes = np.flatnonzero(np.char.isupper(characters) & (char_codes != 0))
    char_codes[uppercase_codes] = [
        ord(chr(code).lower()[0]) for code in uppercase_codes
    ]
    return mix64(char_codes.astype(np.uint64))


@cache
def ascii_alphabet() -> np.ndarray:
    """Build an alphabet in which only non-alphanumeric ASCII characters are separators and only A-Z are case-folded."""
    char_codes = np.arange(sys.maxunicode + 1, dtype=np.uint64)
    char_codes[:128] = [
        ord(chr(code).lower()) if chr(code).isalnum() else 0 for code in range(128)
    ]
    return mix64(char_codes)


def _iter_word_boundaries(
    text: str, alphabet: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each text window's word boundary offsets, with the prefix sum and inverse hash power at each boundary."""
    powers, inverse_powers = _hash_power_tables()
    running_sum, in_word = 0, False
    for offset in range(0, len(text), _WINDOW_CHARS):
        values = alphabet.take(code_points(text[offset : offset + _WINDOW_CHARS]))
        boundaries = np.flatnonzero(np.diff(values != 0, prepend=in_word))
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=prefix_sums[1:])
        scale = pow(_HASH_BASE, offset, _MODULUS)
        inverse_scale = pow(_HASH_BASE, -offset, _MODULUS)
        yield (
            offset + boundaries,
            prefix_sums[boundaries] * np.uint64(scale) + np.uint64(running_sum),
            inverse_powers[boundaries] * np.uint64(inverse_scale),
        )
        running_sum = (running_sum + scale * int(prefix_sums[-1])) % _MODULUS
        in_word = bool(values[-1])


@cache
def _hash_power_tables() -> tuple[np.ndarray, np.ndarray]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, _MODULUS))
    return tuple(np.cumprod(np.full(_WINDOW_CHARS, base, np.uint64)) for base in bases)
