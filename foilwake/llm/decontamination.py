"""Detect exact and edited copies of benchmark items in training documents.

Items are split into *parts* of bounded length. The first pass counts the parts' words and n-grams across the corpus
to select seeds such that every match contains one. The second pass extracts only the passages containing a seed and
joins them to the parts on that seed. Each pair is scored by word-level Smith-Waterman alignment. Full documents are
never shuffled, and the benchmark can be any size: executors receive only fixed-size Bloom filters built from it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    col,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    transform,
)

from foilwake.llm.batches import to_list_array, map_slices, to_python_strings
from foilwake.llm.documents import (
    DOC_KEY_SCHEMA,
    doc_key,
    drop_documents,
    text_or_empty,
)
from foilwake.llm.words import WordBatch, ngram_hashes, split_words, unicode_alphabet
from foilwake.operators.lookup import Lookup
from foilwake.session import write_out

MATCH, MISMATCH, GAP = 2, -1, -1

_BLOOM_FILTER_BLOCKS = 1 << 20
_HIT_BATCH_SIZE = 256


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a passage to a benchmark item.

    An item is compared as a single *window* or, above ``part_words`` words, as sliding windows of 1/k of its
    length, for the smallest k that fits. A window's *similarity* to a passage is their alignment score divided
    by the score of an exact match. At the default ``threshold``, half of a window may be missing or a third of
    its words replaced. A match must also score at least as high as ``min_words`` exactly matching words, and
    shorter windows must match in full.

    All n-grams of ``seed_words`` words are seeds, regardless of frequency. A match with no intact n-gram must
    retain most of the words, so enough of the rarest words are added as seeds that no match is missed. A seed
    with more than ``rare_contexts`` occurrences in the corpus is aligned only where the surrounding words could
    reach the required score. This pruning saves work without changing the results.
    """

    threshold: float = 0.5
    min_words: int = 8
    seed_words: int = 3
    rare_contexts: int = 50
    part_words: int = 64

    @property
    def seed_lengths(self) -> list[int]:
        """The possible seed lengths, in words."""
        return sorted({1, self.seed_words})

    @property
    def reach(self) -> int:
        """The maximum number of words a match can span."""
        return int(self.part_words * (1 + (1 - self.threshold) * MATCH / -GAP))

    def words_needed(self, length: Column) -> Column:
        """Return the minimum score for a window of ``length`` words, in units of exactly matching words."""
        return greatest(length * self.threshold, least(length, lit(self.min_words)))

    def scattered_words_needed(self, length: Column) -> Column:
        """Return how many words must match when no n-gram is intact, given an edit penalty between runs."""
        max_run = max(self.seed_words - 1, 1)
        edit_penalty = -max(MISMATCH, GAP)
        return ceil(
            (self.words_needed(length) * MATCH - edit_penalty)
            * max_run
            / (MATCH * max_run - edit_penalty)
        )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best Smith-Waterman score and the start and end of the aligned span in the passage.

    Each cell stores its score times ``scale`` plus its alignment's start column, so no traceback is needed.
    Gaps within a row are vectorized with a running maximum. Ties go to the latest start.
    """
    scale = len(passage) + 1
    initial_row = np.arange(scale)
    gap_offsets = initial_row * (GAP * scale)
    cells = np.tile(initial_row, (len(item) + 1, 1))
    match_scores = np.where(item[:, None] == passage, MATCH * scale, MISMATCH * scale)
    for prev_row, row, row_scores in zip(cells, cells[1:], match_scores):
        np.maximum(
            np.maximum(prev_row[:-1] + row_scores, prev_row[1:] + GAP * scale),
            initial_row[1:],
            out=row[1:],
        )
        np.add(np.maximum.accumulate(row - gap_offsets), gap_offsets, out=row)
    best_index = int(cells.argmax())
    score, start = divmod(int(cells.flat[best_index]), scale)
    return score, start, best_index % scale


def align_windows(
    part: np.ndarray, length: int, passage: np.ndarray, min_score: float
) -> tuple[int, int, int]:
    """Return :func:`align` for the best ``length``-word window, or a score below ``min_score`` if none reaches it.

    Uses branch and bound: a range's score is an upper bound for its windows, so only the best range is bisected.
    """

    def score_range(first_window: int, num_windows: int) -> tuple[int, ...]:
        score, start, end = align(
            part[first_window : first_window + num_windows + length - 1], passage
        )
        return -score, first_window, num_windows, start, end

    heap = [score_range(0, len(part) - length + 1)]
    while True:
        neg_score, first_window, num_windows, start, end = heapq.heappop(heap)
        if num_windows == 1 or -neg_score < min_score:
            return -neg_score, start, end
        half = num_windows // 2
        heapq.heappush(heap, score_range(first_window, half))
        heapq.heappush(heap, score_range(first_window + half, num_windows - half))


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the most similar span for each matching pair of document and benchmark item (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, ``similarity``, ``span_start``, ``span_end`` (zero-based character offsets,
    end exclusive) and ``doc_key``. Case, punctuation and spacing are ignored. Null items and items shorter than
    ``seed_words`` never match. Duplicate rows produce one row, and ties go to the earliest passage.
    """
    parts = write_out(_parts(benchmark, matching))
    seeds = Lookup(_build_seed_index(parts, documents, matching), ["gram"])

    extract_passages = partial(
        _extract_passages, _SeedFinder.of(seeds.table, parts, matching)
    )
    schema = f"{DOC_KEY_SCHEMA}, offset bigint, text string, grams array<bigint>"
    passages = map_slices(
        documents.select(doc_key(), text_or_empty()), "text", extract_passages, schema
    )
    passages = write_out(passages.withColumn("passage", monotonically_increasing_id()))

    hits = passages.select("passage", explode("grams").alias("gram"))
    pairs = seeds.attach(hits, spread_by="passage").select("passage", "part").distinct()
    candidates = Lookup(
        parts.select("part", "item_id", "words", "length", "score_needed"), ["part"]
    ).attach(passages.drop("grams").join(pairs, "passage"), spread_by="passage")
    schema = f"{DOC_KEY_SCHEMA}, item_id bigint, similarity double, span_start bigint, span_end bigint"
    return (
        map_slices(candidates, "text", _align_candidates, schema)
        .groupBy("doc_key", "item_id")
        .agg(_best_match("span_start", "span_end"))
        .select("doc_key.doc_id", "item_id", "best.*", "doc_key")
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best :func:`find_contamination` match per input row.

    Ties go to the smallest item id. Clean documents have similarity 0 and a null item and span.
    """
    matches_by_doc = find_contamination(documents, benchmark, matching).groupBy(
        "doc_key"
    )
    best_matches = matches_by_doc.agg(
        count("*").alias("n_items"), _best_match("item_id", "span_start", "span_end")
    )
    doc_keys = documents.select(doc_key(), spark_partition_id().alias("part"))
    return (
        Lookup(best_matches, ["doc_key"])
        .attach(doc_keys, spread_by="part", how="left")
        .select(
            "doc_key.doc_id",
            isnotnull("n_items").alias("contaminated"),
            "n_items",
            "best.*",
        )
        .fillna({"n_items": 0, "similarity": 0.0})
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that match a benchmark item, preserving all columns."""
    return drop_documents(documents, find_contamination(documents, benchmark, matching))


@dataclass(frozen=True)
class _NgramBloomFilter:
    """An 8 MB blocked Bloom filter of n-grams. It has no false negatives; later joins discard false positives."""

    blocks: Broadcast[np.ndarray]

    @classmethod
    def of(cls, ngrams: DataFrame) -> _NgramBloomFilter:
        def extract_bits(shift: int, size: int) -> Column:
            return shiftright("gram", shift).bitwiseAND(size - 1).cast("int")

        first_bit, second_bit = (
            call_function("shiftleft", lit(1).cast("bigint"), extract_bits(shift, 64))
            for shift in (20, 26)
        )
        block_masks = (
            ngrams.groupBy(extract_bits(32, _BLOOM_FILTER_BLOCKS))
            .agg(bit_or(first_bit.bitwiseOR(second_bit)))
            .toArrow()
        )
        blocks = np.zeros(_BLOOM_FILTER_BLOCKS, np.int64)
        blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
        return cls(ngrams.sparkSession.sparkContext.broadcast(blocks))

    def passes(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes that the filter might contain."""
        blocks = self.blocks.value[(ngrams >> 32) & (_BLOOM_FILTER_BLOCKS - 1)]
        return (
            (blocks >> ((ngrams >> 20) & 63)) & (blocks >> ((ngrams >> 26) & 63)) & 1
        ).astype(bool)

    def among(self, words: WordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the n-grams in ``words`` that pass the filter."""
        positions, ngrams = words.ngrams(length)
        hit_indices = np.flatnonzero(self.passes(ngrams))
        return positions[hit_indices], ngrams[hit_indices]


@dataclass(frozen=True)
class _SeedFinder:
    """Finds seed occurrences that could be part of a match.

    ``company`` contains each common seed XORed with every word of its parts and with every qualifying score for
    those parts. A false positive in any of the filters only adds alignment candidates.
    """

    seeds: _NgramBloomFilter
    rare: _NgramBloomFilter
    company: _NgramBloomFilter
    matching: MatchConfig

    @classmethod
    def of(
        cls, seeds: DataFrame, parts: DataFrame, matching: MatchConfig
    ) -> _SeedFinder:
        qualifying_scores = sequence(
            ceil("score_needed"), lit(MATCH * matching.part_words)
        )
        words_and_scores = concat(
            "words", transform(qualifying_scores, lambda score: shiftleft(score, 32))
        )
        common_seed_pairs = (
            seeds.filter(~col("rare"))
            .join(parts, "part")
            .select("gram", explode(words_and_scores).alias("other"))
        )
        pair_hashes = common_seed_pairs.select(
            col("gram").bitwiseXOR(col("other")).alias("gram")
        )
        return cls(
            *map(_NgramBloomFilter.of, (seeds, seeds.filter("rare"), pair_hashes)),
            matching,
        )

    def among(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the candidate seeds in ``words``, sorted by position."""
        hits = np.hstack(
            [self.seeds.among(words, length) for length in self.matching.seed_lengths]
        )
        positions, ngrams = hits[:, np.argsort(hits[0])]
        keep_mask = self.rare.passes(ngrams)
        common_indices = np.flatnonzero(~keep_mask)
        for start in range(0, len(common_indices), _HIT_BATCH_SIZE):
            batch_indices = common_indices[start : start + _HIT_BATCH_SIZE]
            keep_mask[batch_indices] = self._may_score_enough(
                words, positions[batch_indices], ngrams[batch_indices]
            )
        return positions[keep_mask], ngrams[keep_mask]

    def _may_score_enough(
        self, words: WordBatch, positions: np.ndarray, ngrams: np.ndarray
    ) -> np.ndarray:
        """Check whether each seed could reach the required score, using an upper bound that ignores word order."""
        distances = np.arange(1, self.matching.reach + 1)
        upper_bound = np.full(len(positions), MATCH, np.int64)
        for offsets in (-distances, distances):
            context_hashes = words.hashes.take(
                positions[:, None] + offsets, mode="clip"
            )
            word_scores = np.where(
                self.company.passes(ngrams[:, None] ^ context_hashes),
                MATCH,
                max(MISMATCH, GAP),
            )
            upper_bound += word_scores.cumsum(axis=1).max(axis=1, initial=0)
        return self.company.passes(
            ngrams ^ (np.minimum(upper_bound, MATCH * self.matching.part_words) << 32)
        )


def _parts(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Split items into overlapping parts so that every window of ``length`` words is fully contained in one."""

    def split_item(item: np.ndarray) -> list[tuple[int, np.ndarray]]:
        if len(item) <= matching.part_words:
            return [(len(item), item)]
        length = len(item) // -(-len(item) // matching.part_words)
        return [
            (length, item[start : start + 2 * length - 1])
            for start in range(0, len(item) - length + 1, length)
        ]

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(to_python_strings(batch["text"]), unicode_alphabet())
            splits = (
                (row, *split)
                for row in range(len(batch))
                for split in split_item(words.hashes[words.of(row)])
            )
            rows, lengths, parts = map(list, zip(*splits))
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(rows),
                    "length": pa.array(lengths, pa.int32()),
                    "words": to_list_array(parts),
                    "grams": to_list_array(
                        [ngram_hashes(part, matching.seed_words) for part in parts]
                    ),
                }
            )

    items = benchmark.select(col("item_id").cast("bigint"), text_or_empty()).distinct()
    parts = map_slices(
        items,
        "text",
        split_items,
        "item_id bigint, length int, words array<bigint>, grams array<bigint>",
    )
    return parts.filter(F.size("grams") > 0).withColumns(
        {
            "part": monotonically_increasing_id(),
            "score_needed": matching.words_needed(col("length")) * MATCH,
        }
    )


def _build_seed_index(
    parts: DataFrame, documents: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Build the (``gram``, ``part``) index used to join passages to parts, with a ``rare`` flag for each seed."""
    ngrams = parts.select("part", explode("grams").alias("gram"))
    length = col("length")
    windows = parts.withColumn(
        "first", explode(sequence(lit(1), F.size("words") - length + 1))
    )
    words = windows.select(
        "part",
        "first",
        "length",
        explode(F.slice("words", "first", "length")).alias("gram"),
    )

    count_occurrences = partial(
        _count_occurrences,
        _NgramBloomFilter.of(ngrams.union(words.select("part", "gram"))),
        matching,
    )
    partial_counts = map_slices(
        documents.select(text_or_empty()),
        "text",
        count_occurrences,
        "gram bigint, uses bigint",
    )
    frequencies = Lookup(
        partial_counts.groupBy("gram").agg(F.sum("uses").alias("uses")), ["gram"]
    )
    ngrams, words = (
        frequencies.attach(df, spread_by="part", how="left").fillna({"uses": 0})
        for df in (ngrams, words)
    )

    rarest_first = Window.partitionBy("part", "first").orderBy("uses", "gram")
    ranked = words.withColumn("rarity", row_number().over(rarest_first))
    unigram_seeds = ranked.filter(
        col("rarity") <= length - matching.scattered_words_needed(length) + 1
    )
    seeds = ngrams.union(unigram_seeds.select(*ngrams.columns))
    return seeds.select(
        "gram", "part", (col("uses") <= matching.rare_contexts).alias("rare")
    ).distinct()


def _count_occurrences(
    wanted: _NgramBloomFilter, matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts of the words and n-grams that pass the ``wanted`` filter."""
    for batch in batches:
        words = split_words(to_python_strings(batch["text"]), unicode_alphabet())
        for length in matching.seed_lengths:
            ngrams, counts = np.unique(
                wanted.among(words, length)[1], return_counts=True
            )
            yield pa.record_batch({"gram": ngrams, "uses": counts})


def _extract_passages(
    seeds: _SeedFinder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket seed hits by position and extract the text that an alignment through each bucket's seeds could span."""
    max_span = seeds.matching.reach
    for batch in batches:
        texts = to_python_strings(batch["text"])
        words = split_words(texts, unicode_alphabet())
        positions, ngrams = seeds.among(words)
        if not len(positions):
            continue
        hit_rows = words.owners[positions]
        buckets = positions - (positions - words.bounds[hit_rows]) % (2 * max_span)
        first_hits = np.flatnonzero(np.diff(buckets, prepend=-1))
        last_hits, rows = (
            np.append(first_hits[1:], len(positions)) - 1,
            hit_rows[first_hits],
        )
        starts = words.starts[
            np.maximum(positions[first_hits] - max_span, words.bounds[rows])
        ]
        ends = words.ends[
            np.minimum(positions[last_hits] + max_span, words.bounds[rows + 1] - 1)
        ]
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"].take(rows),
                "offset": starts,
                "text": [
                    texts[row][start:end] for row, start, end in zip(rows, starts, ends)
                ],
                "grams": to_list_array(np.split(ngrams, first_hits[1:])),
            }
        )


def _align_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(to_python_strings(batch["text"]), unicode_alphabet())
        parts = [part.values.to_numpy() for part in batch["words"]]
        lengths, min_scores = (
            batch["length"].to_numpy(),
            batch["score_needed"].to_numpy(),
        )
        alignments = [
            align_windows(
                part, lengths[row], words.hashes[words.of(row)], min_scores[row]
            )
            for row, part in enumerate(parts)
        ]
        scores, starts, ends = np.transpose(alignments)
        rows = np.flatnonzero(scores >= min_scores)
        char_offsets = batch["offset"].to_numpy()[rows]
        word_offsets = words.bounds[rows]
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"].take(rows),
                "item_id": batch["item_id"].take(rows),
                "similarity": scores[rows] / (MATCH * lengths[rows]),
                "span_start": char_offsets + words.starts[word_offsets + starts[rows]],
                "span_end": char_offsets + words.ends[word_offsets + ends[rows] - 1],
            }
        )


def _best_match(*columns: str) -> Column:
    """Aggregate to a ``best`` struct of the highest ``similarity`` and its ``columns``, which also break ties."""
    return min_by(
        struct("similarity", *columns), struct(-col("similarity"), *columns)
    ).alias("best")
