"""A text quality classifier that needs only positive labels.

Features are extracted once per document, using statistics that apply to any language with space-delimited words.
Trusted documents are the positives and the whole corpus is the unlabelled set; :mod:`foilwake.llm.pu_learning`
estimates the class prior and fits the classifier. The model inputs measure how far each feature lies above or
below its typical range in the trusted documents, so outliers in either direction can be penalised.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast

from foilwake.llm.batches import to_list_array, map_texts, iter_slices
from foilwake.llm.documents import doc_id, sample_ids, text_or_empty
from foilwake.llm.pu_learning import (
    UnlabelledDataset,
    estimate_prior,
    minimise_risk,
    sigmoid,
)
from foilwake.llm.words import (
    code_points,
    all_unicode_characters,
    ngram_hashes,
    split_words,
    unicode_alphabet,
)
from foilwake.session import write_out

FEATURES = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "stutters",
    "repeated_phrases",
    "repeated_lines",
)

_LOWER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE = range(6)
_PROSE_PUNCTUATION = ".,;:?'\"()-–—‘’“”«»¿、。，"
_PHRASE_WORDS = 4

# Smoothing terms added to the denominators so that very short texts do not produce extreme ratios.
_PRIOR_WORDS = 10
_PRIOR_CHARS = 60

_MIN_SCALE = 0.02

# Precision of a Gaussian prior on the weights, which prevents overfitting when there are few positives.
_WEIGHT_PRECISION = 0.1


@dataclass(frozen=True)
class FeatureScaler:
    """Scales features using their mean and standard deviation in the trusted documents."""

    centre: np.ndarray
    spread: np.ndarray

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Return an intercept plus two inputs per feature that rise from 0 to 1 for unusually high or low values."""
        z_scores = (features - self.centre) / self.spread
        excess = np.maximum(np.hstack([z_scores, -z_scores]) - 2, 0)
        return np.hstack([np.ones((len(features), 1)), np.tanh(excess / 4)])


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier and the class prior used to train it."""

    usual: FeatureScaler
    weights: np.ndarray
    prior: float

    @classmethod
    def train(
        cls,
        features_df: DataFrame,
        trusted_ids: DataFrame,
        prior: float | None = None,
        max_positives: int = 100_000,
        ridge: float = 1e-4,
    ) -> QualityModel:
        """Train on the output of :func:`extract_features` and the ``doc_id`` values of the trusted documents.

        Uses at most ``max_positives`` trusted documents, one row per id, and treats all rows as unlabelled. The prior
        is estimated if not provided. Null and unknown ids are ignored; without positives every score is 0.5.
        """
        positives_df = features_df.join(
            broadcast(sample_ids(trusted_ids, max_positives)), "doc_id"
        )
        sample = (
            positives_df.groupBy("doc_id")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = _to_feature_matrix(sample["features"].combine_chunks())
        if not len(features):
            default_scaler = FeatureScaler(
                np.zeros(len(FEATURES)), np.ones(len(FEATURES))
            )
            return cls(default_scaler, np.zeros(2 * len(FEATURES) + 1), 0.5)
        scaler = FeatureScaler(
            features.mean(axis=0), np.maximum(features.std(axis=0), _MIN_SCALE)
        )
        positives = scaler.inputs(features)
        unlabelled = UnlabelledDataset(features_df, features_df.count(), scaler.inputs)
        ridge += _WEIGHT_PRECISION / len(positives)
        if prior is None:
            prior = estimate_prior(positives, unlabelled, ridge)
        return cls(scaler, minimise_risk(positives, unlabelled, prior, ridge), prior)

    def score(self, features: Column | str = "features") -> Column:
        """Return the probability that a document is high quality, given its features."""

        def score_batch(batch: pa.Array) -> pa.Array:
            margins = [
                self.usual.inputs(_to_feature_matrix(batch[row_slice])) @ self.weights
                for row_slice in iter_slices(batch)
            ]
            return pa.array(sigmoid(np.concatenate(margins)))

        return arrow_udf(score_batch, "double")(features)


def extract_features(documents: DataFrame) -> DataFrame:
    """Compute and materialise ``doc_id`` and ``features`` for every row. Null text is treated as empty."""
    features = map_texts(text_or_empty(), _extract_batch_features, "array<float>")
    return write_out(documents.select(doc_id(), features.alias("features")))


def _extract_batch_features(texts: list[str]) -> pa.Array:
    words = split_words(texts, unicode_alphabet())
    return to_list_array(
        [
            _extract_text_features(text, words.hashes[words.of(row)])
            for row, text in enumerate(texts)
        ]
    )


def _extract_text_features(text: str, word_hashes: np.ndarray) -> np.ndarray:
    char_class_counts = np.bincount(
        _character_class_table().take(code_points(text)), minlength=_SPACE + 1
    )
    lines = [line for line in text.split("\n") if line.strip()]
    ngrams = np.sort(ngram_hashes(word_hashes, _PHRASE_WORDS))
    word_count = len(word_hashes) + _PRIOR_WORDS
    char_count = len(text) + _PRIOR_CHARS
    lengths = (
        len(word_hashes) + 1,
        char_count / word_count,
        word_count / (len(lines) + 1),
    )
    ratios = (
        *char_class_counts[[_CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL]] / char_count,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / word_count,
        np.count_nonzero(ngrams[1:] == ngrams[:-1]) / word_count,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / char_count,
    )
    # The square root stabilises the variance across small and large ratios.
    return np.concatenate([np.log(lengths), np.sqrt(ratios)], dtype=np.float32)


@cache
def _character_class_table() -> np.ndarray:
    characters = all_unicode_characters()
    predicates = (np.char.isupper, np.char.isalpha, np.char.isdigit, np.char.isspace)
    char_classes = np.select(
        [predicate(characters) for predicate in predicates],
        [_CAPITAL, _LOWER, _DIGIT, _SPACE],
        _SYMBOL,
    )
    char_classes[(char_classes == _SYMBOL) & (unicode_alphabet() != 0)] = _LOWER
    char_classes[code_points(_PROSE_PUNCTUATION)] = _PUNCTUATION
    return char_classes.astype(np.uint8)


def _to_feature_matrix(feature_vectors: pa.Array) -> np.ndarray:
    return (
        feature_vectors.flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
        .astype(np.float64)
    )
