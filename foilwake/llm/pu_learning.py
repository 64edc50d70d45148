"""Positive-unlabelled (PU) learning for a linear classifier.

The class prior is estimated by the best-bin method of Garg et al., "Mixture Proportion Estimation and PU
Learning" (2021). The weights minimise the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator" (2017), with the logistic loss::

    prior * R+(positives) + max(0, R-(unlabelled) - prior * R-(positives))

With this loss the risk is the maximum of two convex functions, so Newton's method converges in a few steps. Each
step aggregates over all unlabelled rows in Spark, and only the fixed-size sums are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foilwake.llm.batches import map_slices

_NUM_BINS = 20
_CONFIDENCE = 0.1
_TOLERANCE = 1e-5
_MAX_ITERATIONS = 40

BasisFunction = Callable[[np.ndarray], np.ndarray]


class UnlabelledDataset(NamedTuple):
    """Rows with a ``features`` array column, their count, and the basis function that maps features to model inputs."""

    rows: DataFrame
    count: int
    basis: BasisFunction

    def mean(self, sum_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Compute the mean of a per-row vector over all rows. ``sum_fn`` sums that vector over a matrix of inputs."""
        basis = self.basis

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matrices = (
                batch["features"].flatten().to_numpy().reshape(len(batch), -1)
                for batch in batches
            )
            totals = np.atleast_1d(
                sum((sum_fn(basis(matrix)) for matrix in matrices), start=0.0)
            )
            yield pa.record_batch({"place": np.arange(len(totals)), "total": totals})

        partial_sums = map_slices(
            self.rows.select("features"),
            "features",
            sum_partition,
            "place bigint, total double",
        )
        return (
            partial_sums.groupBy("place")
            .sum("total")
            .toArrow()
            .sort_by("place")[1]
            .to_numpy()
            / self.count
        )


def estimate_prior(
    positives: np.ndarray, unlabelled: UnlabelledDataset, ridge: float
) -> float:
    """Estimate the class prior: the fraction of unlabelled rows that are positive.

    Rows are scored by a least-squares fit of the density ratio. Only positives score above a high enough threshold,
    so the prior is the fraction of unlabelled rows above it divided by the fraction of positives above it. The
    positives are cross-fitted over two folds, because scores on training rows are optimistically biased.
    """
    if len(positives) < 2:
        return 1.0
    dim = positives.shape[1]
    moments = unlabelled.mean(lambda inputs: (inputs.T @ inputs).ravel()).reshape(
        dim, dim
    )
    folds = (positives[::2], positives[1::2])
    fold_weights = np.linalg.solve(
        moments + ridge * np.eye(dim), np.column_stack([fold.mean(0) for fold in folds])
    )
    held_out_scores = [
        fold @ weights for fold, weights in zip(reversed(folds), fold_weights.T)
    ]
    # Set thresholds just below each quantile so that floating-point error cannot split tied rows.
    thresholds = (
        np.array(
            [
                np.quantile(scores, np.arange(_NUM_BINS) / _NUM_BINS, method="lower")
                for scores in held_out_scores
            ]
        )
        - 1e-9
    )

    fraction_above = unlabelled.mean(
        lambda inputs: ((inputs @ fold_weights)[:, :, None] >= thresholds)
        .sum(axis=0)
        .ravel()
    )
    unlabelled_fraction = fraction_above.reshape(thresholds.shape).mean(axis=0)
    positive_fraction = np.mean(
        [
            (scores[:, None] >= cutoffs).mean(axis=0)
            for scores, cutoffs in zip(held_out_scores, thresholds)
        ],
        axis=0,
    )
    margin = sum(
        math.sqrt(math.log(4 / _CONFIDENCE) / (2 * count))
        for count in (len(positives), unlabelled.count)
    )
    best_bin = np.argmin((unlabelled_fraction + margin) / positive_fraction)
    return float(min(unlabelled_fraction[best_bin] / positive_fraction[best_bin], 1))


def minimise_risk(
    positives: np.ndarray, unlabelled: UnlabelledDataset, prior: float, ridge: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative risk plus ``ridge / 2`` times their squared L2 norm."""

    def evaluate_risks(weights: np.ndarray) -> np.ndarray:
        """Return the value, gradient and Hessian of the clamped risk (second term set to 0) and the unbiased risk."""
        penalty = ridge * np.concatenate(
            [[weights @ weights / 2], weights, np.eye(len(weights)).ravel()]
        )
        sample_weight = prior / len(positives)
        clamped = penalty + sample_weight * _negative_class_loss(-positives, weights)
        unlabelled_loss = unlabelled.mean(
            lambda inputs: _negative_class_loss(inputs, weights)
        )
        return np.array(
            [
                clamped,
                clamped
                + unlabelled_loss
                - sample_weight * _negative_class_loss(positives, weights),
            ]
        )

    weights = np.zeros(positives.shape[1])
    risks = evaluate_risks(weights)
    step, predicted_decrease = _newton_step(risks, len(weights))
    for _ in range(_MAX_ITERATIONS):
        if predicted_decrease < _TOLERANCE:
            break
        trial_risks = evaluate_risks(weights + step)
        if trial_risks[:, 0].max() < risks[:, 0].max():
            weights, risks = weights + step, trial_risks
            step, predicted_decrease = _newton_step(risks, len(weights))
        else:
            step = step / 2
            predicted_decrease = predicted_decrease / 2
    return weights


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def _negative_class_loss(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the total logistic loss with all rows labelled negative, concatenated with its gradient and Hessian."""
    margins = inputs @ weights
    probabilities = sigmoid(margins)
    hessian = (inputs.T * (probabilities * (1 - probabilities))) @ inputs
    return np.concatenate(
        [[np.logaddexp(0, margins).sum()], probabilities @ inputs, hessian.ravel()]
    )


def _newton_step(risks: np.ndarray, dim: int) -> tuple[np.ndarray, float]:
    """Return the step that minimises the maximum of two quadratic models, and the predicted decrease in risk.

    Uses bisection to find the convex combination of the two models whose Newton step makes them equal.
    """
    values = risks[:, 0]
    gradients = risks[:, 1 : dim + 1]
    hessians = risks[:, dim + 1 :].reshape(2, dim, dim)
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        mixture = np.array([1 - middle, middle])
        step = -np.linalg.solve(np.tensordot(mixture, hessians, 1), mixture @ gradients)
        clamped, unbiased = values + gradients @ step + hessians @ step @ step / 2
        low, high = (middle, high) if unbiased > clamped else (low, middle)
    return step, values.max() - max(clamped, unbiased)
