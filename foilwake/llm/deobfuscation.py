"""Restore words obfuscated by leetspeak, spacing or repeated letters.

The text is modelled as plain words sent through a noisy channel. Each run of characters has several *candidates*,
each with a channel cost, and Viterbi decoding finds the lattice path with the lowest combined channel and
character model cost. The model's context resets at every word boundary, so spans of text are decoded
independently, and only spans with a plausible alternative spelling need a lattice.
"""

from __future__ import annotations

import re
from functools import cache, lru_cache
from itertools import product
from typing import NamedTuple

import numpy as np

from foilwake.llm.character_model import (
    NUM_CONTEXTS,
    COST_PER_NAT,
    NGRAM_ORDER,
    NUM_SYMBOLS,
    encode_contexts,
    iter_text_chunks,
    symbol_table,
)
from foilwake.llm.words import code_points

# Maps each leetspeak character to the letters it can represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Characters that may be inserted within a word; the last two are invisible. An asterisk may also mask a vowel.
FILLER_CHARS = " .-_*~^/\u00ad\u200b"
MASKABLE_LETTERS = "aeiou"

# Noisy channel costs.
SUBSTITUTION_COST = 3 * COST_PER_NAT
SYMBOL_IN_WORD_COST = 3 * COST_PER_NAT
DOUBLED_LETTER_COST = 5 * COST_PER_NAT
ELONGATION_COST = 1 * COST_PER_NAT
SPELLED_OUT_COST = COST_PER_NAT // 4
FILLER_COST = 3 * COST_PER_NAT
SPLIT_WORD_COST = 9 * COST_PER_NAT

_RUN_PATTERN = re.compile(rf"[{re.escape(FILLER_CHARS)}]+|(.)\1*", re.DOTALL)
_MAX_CACHED_CHARS = 40
_PADDING = "\n" * NGRAM_ORDER


class Candidate(NamedTuple):
    """A possible original spelling of a run of characters, with its channel cost."""

    text: str
    symbols: bytes
    cost: int


class Deobfuscator:
    """A Viterbi decoder for one character model, with an LRU cache for short spans."""

    def __init__(self, costs: bytes) -> None:
        self._costs = costs
        self._decode_short = lru_cache(maxsize=1 << 15)(self.decode)

    def restore(self, texts: list[str]) -> list[str]:
        """Lowercase the texts and restore their most likely spelling. Words are never joined across line breaks."""
        restored = "".join(
            map(self._restore_passage, iter_text_chunks("\n".join(texts).lower()))
        )
        lines = iter(restored.split("\n"))
        return [
            "\n".join(next(lines) for _ in range(text.count("\n") + 1))
            for text in texts
        ]

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a lowercased span of whole words. Spans without letters are unchanged."""
        if not any(map(str.isalpha, span)):
            return span
        costs = self._costs
        paths = {0: (0, None)}
        for candidates in build_lattice(span):
            next_paths = {}
            for prev_context, (path_cost, backpointer) in paths.items():
                for text, symbols, cost in candidates:
                    context, cost = prev_context, cost + path_cost
                    for symbol in symbols:
                        ngram = context * NUM_SYMBOLS + symbol
                        cost += costs[ngram]
                        context = ngram % NUM_CONTEXTS if symbol else 0
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = (cost, (backpointer, text))
            paths = next_paths
        pieces, backpointer = [], paths[0][1]
        while backpointer:
            backpointer, text = backpointer
            pieces.append(text)
        return "".join(reversed(pieces))

    def _restore_passage(self, passage: str) -> str:
        pieces, prev_end = [], 0
        for start, end in (
            self._doubtful_stretches(code_points(_PADDING + passage + _PADDING))
            - NGRAM_ORDER
        ).tolist():
            decode = (
                self._decode_short if end - start <= _MAX_CACHED_CHARS else self.decode
            )
            pieces += passage[prev_end:start], decode(passage[start:end])
            prev_end = end
        return "".join([*pieces, passage[prev_end:]])

    def _doubtful_stretches(self, char_codes: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of possibly obfuscated spans, expanded to word boundaries."""
        symbols = symbol_table().take(char_codes)
        is_letter = symbols != 0
        is_leet = _build_membership_table("".join(LEET_SUBSTITUTIONS)).take(char_codes)
        is_filler = _build_membership_table(FILLER_CHARS).take(char_codes)
        is_space = char_codes == ord(" ")

        is_repeat = is_letter & (char_codes == np.roll(char_codes, 1))
        is_suspect = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, 2))
        repeat_positions = np.flatnonzero(is_repeat)
        gaps = _find_runs(is_filler)
        splits = gaps[is_letter[gaps[:, 0] - 1] & is_letter[gaps[:, 1]]]
        gains = self._gain_without(
            symbols,
            np.append(repeat_positions, splits[:, 0]),
            np.append(repeat_positions + 1, splits[:, 1]),
        )
        is_suspect[repeat_positions] |= (
            gains[: len(repeat_positions)] > DOUBLED_LETTER_COST
        )
        _mark_runs(is_suspect, splits[gains[len(repeat_positions) :] > SPLIT_WORD_COST])

        is_special = (is_leet | is_filler) & ~is_space
        starts, ends = _find_runs(is_special).T
        follows_letter = is_letter[starts - 1]
        precedes_letter = is_letter[ends]
        in_word = (
            (follows_letter & precedes_letter)
            | (follows_letter & is_leet[starts])
            | (precedes_letter & is_leet[ends - 1])
        )
        is_suspect[is_special] |= np.repeat(in_word, ends - starts)

        is_letter_like = is_letter | is_leet
        is_isolated = (
            is_letter_like & ~np.roll(is_letter_like, 1) & ~np.roll(is_letter_like, -1)
        )
        _mark_runs(
            is_suspect,
            gaps[is_isolated[gaps[:, 0] - 1] & is_isolated[gaps[:, 1]]] + (-1, 1),
        )

        # The gain from joining a leetspeak word cannot be estimated from its letters, so flag all adjacent gaps.
        words = _find_runs(is_letter_like)
        in_leet_word = np.zeros_like(is_suspect)
        _mark_runs(in_leet_word, _find_containing_runs(words, np.flatnonzero(is_leet)))
        left, right = gaps[:, 0] - 1, gaps[:, 1]
        adjacent_gaps = gaps[
            is_letter_like[left]
            & is_letter_like[right]
            & (in_leet_word[left] | in_leet_word[right])
        ]
        _mark_runs(is_suspect, adjacent_gaps)
        _mark_runs(
            is_suspect, _find_containing_runs(words, (adjacent_gaps - (1, 0)).ravel())
        )

        return _find_containing_runs(
            _find_runs(is_letter | is_suspect), np.flatnonzero(is_suspect)
        )

    def _gain_without(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the reduction in model cost from removing each run, which must be one letter or only separators."""
        costs = np.frombuffer(self._costs, np.uint8)
        contexts = encode_contexts(symbols)
        baseline_costs = costs.take(contexts * NUM_SYMBOLS + symbols)
        gain = baseline_costs[starts].astype(np.int16)
        context = contexts[starts]
        for step in range(NGRAM_ORDER - 1):
            symbol = symbols[step:].take(ends)
            ngram = context * NUM_SYMBOLS + symbol
            gain += baseline_costs[step:].take(ends)
            gain -= costs.take(ngram)
            context = (ngram - ngram // NUM_CONTEXTS * NUM_CONTEXTS) * (symbol != 0)
        return gain


def build_lattice(span: str) -> list[tuple[Candidate, ...]]:
    """Return the candidates for each run in the span, literal spelling first, then a final end-of-word entry."""
    lattice = []
    padded = f"\n\n{span}\n\n"
    for run in _RUN_PATTERN.finditer(padded, 2, len(span) + 2):
        text, (start, end) = run[0], run.span()
        if text[0] in FILLER_CHARS:
            spelled_out = not _is_letter_like(
                padded[start - 2]
            ) and not _is_letter_like(padded[end + 1])
            within_word = _is_letter_like(padded[start - 1]) and _is_letter_like(
                padded[end]
            )
            lattice.append(
                _filler_candidates(text, spelled_out)
                if within_word
                else (_make_candidate(text, 0),)
            )
        elif text[0] in LEET_SUBSTITUTIONS:
            lattice.append(
                _symbol_candidates(
                    text, padded[start - 1].isalnum() and padded[end].isalnum()
                )
            )
        else:
            lattice.append(_letter_candidates(text))
    return [*lattice, (Candidate("", b"\0", 0),)]


@lru_cache(maxsize=1024)
def _letter_candidates(run: str) -> tuple[Candidate, ...]:
    cost = DOUBLED_LETTER_COST if len(run) == 2 else ELONGATION_COST
    shortened = [
        _make_candidate(run[:length], cost)
        for length in (1, 2)
        if length < len(run) and run.isalpha()
    ]
    return _make_candidate(run, 0), *shortened


@lru_cache(maxsize=1024)
def _symbol_candidates(run: str, within_word: bool) -> tuple[Candidate, ...]:
    spellings = (
        "".join(letters)
        for length in (1, 2)[: len(run)]
        for letters in product(LEET_SUBSTITUTIONS[run[0]], repeat=length)
    )
    return (
        _make_candidate(run, SYMBOL_IN_WORD_COST * within_word),
        *(
            _make_candidate(
                text,
                SUBSTITUTION_COST * len(text)
                + ELONGATION_COST * (len(text) < len(run)),
            )
            for text in spellings
        ),
    )


@lru_cache(maxsize=1024)
def _filler_candidates(run: str, spelled_out: bool) -> tuple[Candidate, ...]:
    removal_cost = (
        SPELLED_OUT_COST
        if spelled_out
        else SPLIT_WORD_COST if " " in run else FILLER_COST
    )
    vowels = [
        _make_candidate(vowel, SUBSTITUTION_COST)
        for vowel in MASKABLE_LETTERS
        if run == "*"
    ]
    return _make_candidate(run, 0), _make_candidate("", removal_cost), *vowels


def _make_candidate(text: str, cost: int) -> Candidate:
    return Candidate(text, symbol_table().take(code_points(text)).tobytes(), cost)


def _is_letter_like(character: str) -> bool:
    return character.isalpha() or character in LEET_SUBSTITUTIONS


@cache
def _build_membership_table(characters: str) -> np.ndarray:
    table = np.zeros(len(symbol_table()), bool)
    table[code_points(characters)] = True
    return table


def _find_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and end of each run of True values. The mask must begin and end with False."""
    return np.flatnonzero(mask[1:] != mask[:-1]).reshape(-1, 2) + 1


def _find_containing_runs(runs: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the distinct runs containing ``positions``. Every position must fall within a run."""
    return runs[np.unique(np.searchsorted(runs[:, 1], positions, side="right"))]


def _mark_runs(mask: np.ndarray, runs: np.ndarray) -> None:
    """Set the mask to True from the start to the end of each run."""
    lengths = runs[:, 1] - runs[:, 0]
    mask[
        np.repeat(runs[:, 1] - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
    ] = True
