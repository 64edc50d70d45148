"""Toxicity scoring on deobfuscated document text.

A character model trained on the whole corpus drives the decoder in :mod:`foilwake.llm.deobfuscation`. The decoded
text is scored by a noisy-OR model: each feature (a word or word stem, stored as a ``cue``) independently makes a
document toxic with a learned probability. A toxic term therefore has the same weight regardless of document length.
Scoring is a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from foilwake.functions.columns import ColumnOrName
from foilwake.llm.batches import map_slices, map_texts, to_python_strings
from foilwake.llm.character_model import train_character_model
from foilwake.llm.deobfuscation import Deobfuscator
from foilwake.llm.documents import doc_id, sample_ids, text_or_empty
from foilwake.llm.words import (
    code_points,
    lookup_indices,
    mix64,
    split_words,
    unicode_alphabet,
)
from foilwake.session import write_out

STEM_LENGTH = 5

_EM_ITERATIONS = 200
_MIN_STRENGTH = 0.02


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the noisy-OR model; the character model always uses all documents.

    Features are learned from at most ``examples_per_class`` documents of each class. A candidate must occur in
    at least ``min_support`` distinct toxic texts, and the top ``max_cues`` candidates by precision are fitted.
    ``doubt`` is a pseudocount of clean texts added to each feature, which shrinks redundant features towards zero.
    """

    examples_per_class: int = 20_000
    min_support: int = 2
    max_cues: int = 20_000
    doubt: float = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR classifier: the character model, sorted feature hashes, their weights, and the leak probability."""

    character_costs: Broadcast[bytes]
    cues: np.ndarray
    strengths: np.ndarray
    leak: float

    @classmethod
    def train(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on ``labels_df`` (``doc_id``, and ``toxic`` as 0 or 1), using only text features.

        Labels with a null or unknown id or value are ignored. Texts are deduplicated per label, so a text with
        both labels counts in both classes. If several texts share an id, the lexicographically smallest is used.
        Without toxic examples every score is near 0.
        """
        costs = docs_df.sparkSession.sparkContext.broadcast(
            train_character_model(docs_df)
        )
        examples_df, clean_weight = _sample_training_examples(
            docs_df, labels_df, costs, config
        )
        candidates = _select_candidate_features(
            examples_df, clean_weight, config
        ).sort_by("cue")
        vocabulary = candidates["cue"].to_numpy()

        def encode_batch(texts: list[str]) -> pa.Array:
            row_ids, feature_ids = _find_active_features(texts, vocabulary)
            return pa.ListArray.from_arrays(
                np.searchsorted(row_ids, np.arange(len(texts) + 1)),
                feature_ids.astype(np.int32),
            )

        positives = (
            examples_df.filter("toxic")
            .select(map_texts("text", encode_batch, "array<int>"))
            .toArrow()[0]
        )
        exposure = candidates["exposure"].to_numpy() + config.doubt
        weights, leak = _fit_noisy_or(
            positives,
            exposure,
            len(positives) + clean_weight * (examples_df.count() - len(positives)),
        )
        return cls(
            costs,
            vocabulary[weights >= _MIN_STRENGTH],
            weights[weights >= _MIN_STRENGTH],
            leak,
        )

    def restore(self, text: ColumnOrName) -> Column:
        """Return the lowercased, deobfuscated text used for scoring. Null becomes an empty string."""
        return _deobfuscate_text(text, self.character_costs)

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the text is toxic. Null, empty and featureless texts get the leak probability."""
        deobfuscate = _BatchDeobfuscator(self.character_costs)

        def score_batch(texts: list[str]) -> pa.Array:
            row_ids, feature_ids = _find_active_features(deobfuscate(texts), self.cues)
            return pa.array(
                _predict_noisy_or(
                    row_ids, self.strengths[feature_ids], self.leak, len(texts)
                )
            )

        return map_texts(text, score_batch, "double")


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below the threshold, preserving all columns. Duplicate rows get the same result."""
    return docs_df.filter(model.score(text_or_empty()) < threshold)


@dataclass(frozen=True)
class _BatchDeobfuscator:
    """Deobfuscates texts with a task-scoped decoder, so idle workers do not keep one in memory."""

    costs: Broadcast[bytes]

    def __call__(self, texts: list[str]) -> list[str]:
        return self._decoder.restore(texts)

    @cached_property
    def _decoder(self) -> Deobfuscator:
        return Deobfuscator(self.costs.value)


def _deobfuscate_text(text: ColumnOrName, costs: Broadcast[bytes]) -> Column:
    deobfuscate = _BatchDeobfuscator(costs)
    return map_texts(
        text, lambda texts: pa.array(deobfuscate(texts), pa.string()), "string"
    )


def _sample_training_examples(
    docs_df: DataFrame,
    labels_df: DataFrame,
    costs: Broadcast[bytes],
    config: TrainingConfig,
) -> tuple[DataFrame, float]:
    """Return a deobfuscated sample (``toxic``, ``text``) and the clean-class weight that corrects for stratified sampling."""
    samples, sampling_rates = [], []
    for label in (0, 1):
        class_df = labels_df.filter(col("toxic").cast("int") == label)
        samples.append(
            sample_ids(class_df, config.examples_per_class).withColumn(
                "toxic", lit(bool(label))
            )
        )
        sampling_rates.append(
            config.examples_per_class / max(class_df.count(), config.examples_per_class)
        )
    sampled_df = docs_df.select(doc_id(), text_or_empty()).join(
        broadcast(samples[0].union(samples[1])), "doc_id"
    )
    deduplicated_df = sampled_df.groupBy("doc_id", "toxic").agg(
        F.min("text").alias("text")
    )
    examples_df = deduplicated_df.select(
        "toxic", _deobfuscate_text("text", costs).alias("text")
    ).distinct()
    return write_out(examples_df), sampling_rates[1] / sampling_rates[0]


def _select_candidate_features(
    examples_df: DataFrame, clean_weight: float, config: TrainingConfig
) -> pa.Table:
    """Return the top features by smoothed precision, each with its weighted document frequency (``exposure``)."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids, hashes = _extract_hashed_features(to_python_strings(batch["text"]))
            vocabulary, feature_ids = np.unique(hashes, return_inverse=True)
            row_ids, feature_ids = _distinct_pairs(
                row_ids, feature_ids, len(vocabulary)
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_ids]
            counts = [
                np.bincount(feature_ids[mask], minlength=len(vocabulary))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [vocabulary, *counts], names=["cue", "toxic", "clean"]
            )

    grouped_counts = map_slices(
        examples_df, "text", count_features, "cue bigint, toxic bigint, clean bigint"
    ).groupBy("cue")
    support = F.sum("toxic")
    totals_df = grouped_counts.agg(
        support.alias("support"),
        (support + clean_weight * F.sum("clean")).alias("exposure"),
    )
    precision = col("support") / (col("exposure") + 2)
    candidates_df = totals_df.filter(
        (col("support") >= config.min_support) & (col("support") * 4 >= col("exposure"))
    )
    return (
        candidates_df.orderBy(precision.desc(), "cue").limit(config.max_cues).toArrow()
    )


def _extract_hashed_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and hashes for all words, and for the stems of words with at least ``STEM_LENGTH`` characters."""
    words = split_words(texts, unicode_alphabet())
    long_word_ids = np.flatnonzero(words.ends - words.starts >= STEM_LENGTH)
    starts = (
        words.starts[long_word_ids]
        + np.cumsum([0, *map(len, texts)])[words.owners[long_word_ids]]
    )
    char_codes = code_points("".join(texts))
    stem_hashes = np.zeros(len(long_word_ids), np.uint64)
    for offset in range(STEM_LENGTH):
        stem_hashes = mix64(stem_hashes + char_codes[offset:].take(starts))
    return np.append(words.owners, words.owners[long_word_ids]), np.append(
        words.hashes, stem_hashes.view(np.int64)
    )


def _find_active_features(
    texts: list[str], vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row index, feature index) pairs for the vocabulary features found in the texts."""
    row_ids, hashes = _extract_hashed_features(texts)
    feature_ids = lookup_indices(vocabulary, hashes)
    return _distinct_pairs(
        row_ids[feature_ids >= 0], feature_ids[feature_ids >= 0], len(vocabulary)
    )


def _distinct_pairs(
    row_ids: np.ndarray, feature_ids: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    pair_keys = np.sort(row_ids * num_features + feature_ids)
    return np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) != 0], max(num_features, 1)
    )


def _predict_noisy_or(
    row_ids: np.ndarray, weights: np.ndarray, leak: float, num_rows: int
) -> np.ndarray:
    return 1 - (1 - leak) * np.exp(
        np.bincount(row_ids, np.log1p(-weights), minlength=num_rows)
    )


def _fit_noisy_or(
    positives: pa.ChunkedArray, exposure: np.ndarray, weighted_count: float
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and leak probability by expectation maximisation.

    A weight is the expected fraction of a feature's exposure in which it caused the toxic label. Clean examples have
    no cause, so they contribute only through the exposure. ``positives`` lists each toxic example's feature indices.
    """
    row_ids = np.repeat(
        np.arange(len(positives)), pc.list_value_length(positives).to_numpy()
    )
    feature_ids = pc.list_flatten(positives).to_numpy()
    weights, leak = np.full(len(exposure), 0.5), 0.01
    for _ in range(_EM_ITERATIONS):
        inverse_probs = 1 / _predict_noisy_or(
            row_ids, weights[feature_ids], leak, len(positives)
        )
        weights = (
            weights
            * np.bincount(feature_ids, inverse_probs[row_ids], minlength=len(exposure))
            / exposure
        )
        leak = float(leak * inverse_probs.sum() + 0.01) / (weighted_count + 1)
    return weights, leak
