"""Tests for positive-unlabelled (PU) learning on synthetic points with known classes and on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from foilwake.llm import queries
from foilwake.llm.pu_learning import UnlabelledDataset, estimate_prior, minimise_risk
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import sort_rows, is_held_out, read_rows, write_corpus

RIDGE = 1e-4


def make_positive_unlabelled_data(spark, prior, gap):
    """Generate labelled positives and an unlabelled mixture whose first ``prior`` fraction of rows is positive."""
    rng = np.random.default_rng(1)

    def sample_features(count, centre):
        return np.column_stack(
            [np.ones(count), np.tanh(rng.normal([centre, 0], 1, (count, 2)) / 2)]
        )

    unlabelled = np.vstack(
        [
            sample_features(round(4_000 * prior), gap / 2),
            sample_features(round(4_000 * (1 - prior)), -gap / 2),
        ]
    )
    unlabelled_df = spark.createDataFrame(pa.table({"features": unlabelled.tolist()}))
    return (
        sample_features(2_000, gap / 2),
        unlabelled,
        UnlabelledDataset(unlabelled_df, len(unlabelled), np.asarray),
    )


def non_negative_risk(weights, positives, unlabelled, prior):
    def logistic_loss(features, sign):
        return np.logaddexp(0, -sign * features @ weights).mean()

    negative_class_risk = logistic_loss(unlabelled, -1) - prior * logistic_loss(
        positives, -1
    )
    return (
        prior * logistic_loss(positives, 1)
        + max(0, negative_class_risk)
        + RIDGE / 2 * weights @ weights
    )


@pytest.mark.parametrize("prior", [0.25, 0.8])
def test_estimates_prior_and_separates_classes(spark, prior):
    positives, unlabelled, dataset = make_positive_unlabelled_data(spark, prior, gap=5)
    estimated_prior = estimate_prior(positives, dataset, RIDGE)
    weights = minimise_risk(positives, dataset, estimated_prior, RIDGE)

    assert estimated_prior == pytest.approx(prior, abs=0.03)
    assert (
        np.mean(
            (unlabelled @ weights > 0)
            == (np.arange(len(unlabelled)) < prior * len(unlabelled))
        )
        > 0.97
    )


@pytest.mark.parametrize(
    "assumed_prior",
    [0.5, 0.8],
    ids=["as it is", "so high that the plain risk has no minimum"],
)
def test_minimise_risk_converges_to_local_minimum(spark, assumed_prior):
    positives, unlabelled, dataset = make_positive_unlabelled_data(spark, 0.5, gap=2)
    weights = minimise_risk(positives, dataset, assumed_prior, RIDGE)
    perturbed_weights = (
        weights
        + np.random.default_rng(2).normal(size=(300, 3))
        * np.logspace(-2, 0, 300)[:, None]
    )
    fitted_risk, *perturbed_risks = (
        non_negative_risk(candidate, positives, unlabelled, assumed_prior)
        for candidate in (weights, *perturbed_weights)
    )
    assert 0 < fitted_risk < min(perturbed_risks) + 1e-4


def test_every_row_gets_a_score(spark, any_corpus):
    actual = collect_sorted_tuples(queries.quality_scores(spark, any_corpus))
    ids = [doc_id for doc_id, _ in read_rows(any_corpus, "documents")]
    assert [row[:2] for row in actual] == sort_rows(
        (doc_id, is_held_out(doc_id)) for doc_id in ids
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in actual
    )


def test_classifies_held_out_documents_accurately(spark, larger):
    true_labels = {
        doc_id: quality for doc_id, quality, _ in read_rows(larger, "labels")
    }
    predictions = collect_sorted_tuples(
        queries.quality_scores(spark, larger).filter("held_out"), "doc_id", "predicted"
    )
    low_quality_preds, high_quality_preds = (
        [
            predicted
            for doc_id, predicted in predictions
            if true_labels.get(doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(high_quality_preds) > 0.99 and np.mean(low_quality_preds) < 0.05


def test_training_ignores_negative_and_held_out_labels(spark, tmp_path):
    documents = [(doc_id, "some words " * doc_id) for doc_id in range(40)]
    labels = [(doc_id, int(is_held_out(doc_id)), None) for doc_id, _ in documents]
    scores_df = queries.quality_scores(
        spark, write_corpus(tmp_path, documents=documents, labels=labels)
    )
    assert set(collect_sorted_tuples(scores_df, "score")) == {(0.5,)}
