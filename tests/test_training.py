"""Tests for trained models against an exact solver and holdout data, and for model release."""

import json

import numpy as np
import pytest
from pyspark import SparkContext
from holdfast.operators.training import (
    CANDIDATES,
    GRADIENT_BOOSTING,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    MissingClassError,
    TrainingSet,
)
from holdfast.plans import inputs
from holdfast.schema import PROBABILITY
from holdfast.sources.tables import read_table

BASELINE = CANDIDATES[LOGISTIC_REGRESSION]
SMALL_ENSEMBLES = {
    kind: CANDIDATES[kind].varied(n_trees=12)
    for kind in (RANDOM_FOREST, GRADIENT_BOOSTING)
}


@pytest.fixture(scope="module")
def split(spark, small_dir):
    return inputs.split_customers(spark, small_dir)


@pytest.fixture(scope="module")
def train(split):
    return TrainingSet.prepare(split.filter("subset = 'train'"))


def roc_auc(labels, scores) -> float:
    """Return the fraction of churner/non-churner pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def log_loss(labels, probabilities) -> float:
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def add_intercept(vectors) -> np.ndarray:
    return np.column_stack([np.ones(len(vectors)), np.stack(vectors)])


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    return len(labels) / (2 * np.bincount(labels)[labels])


def objective(
    features: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
) -> float:
    losses = np.logaddexp(0, (1 - 2 * labels) * (features @ coefficients))
    return balanced_weights(labels) @ losses + coefficients[1:] @ coefficients[1:] / 2


def minimise_objective(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimise :func:`objective` using Newton's method."""
    weights = balanced_weights(labels)
    coefficients = np.zeros(features.shape[1])
    penalty = np.diag(np.arange(features.shape[1]) > 0).astype(float)
    for _ in range(25):
        fitted = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (weights * (fitted - labels)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (features.T * (weights * fitted * (1 - fitted))) @ features + penalty,
            gradient,
        )
    return coefficients


def test_seeded_forest_is_deterministic_across_vector_formats_and_core_counts(
    split, monkeypatch
):
    def fit_and_score(max_dense_slots: int, cores: int) -> list:
        monkeypatch.setattr(
            "holdfast.operators.preprocessing._MAX_DENSE_SLOTS", max_dense_slots
        )
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        forest = TrainingSet.prepare(split).fit(SMALL_ENSEMBLES[RANDOM_FOREST])
        return forest.score(split).select(PROBABILITY).collect()

    monkeypatch.setattr("holdfast.operators.training._MIN_ROWS_PER_TREE_TASK", 200)
    assert (
        fit_and_score(1000, cores=1)
        == fit_and_score(1000, cores=4)
        == fit_and_score(0, cores=4)
    )


def test_training_requires_both_classes(split):
    with pytest.raises(MissingClassError):
        TrainingSet.prepare(split.filter("churn = 0"))
