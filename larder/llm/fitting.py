"""Utilities for fitting small models on bounded-size samples."""

import numpy as np
from pyspark.sql import DataFrame

from larder.functions.numbers import seeded_uniform

_MAX_NEWTON_STEPS = 100


def bounded_sample(
    df: DataFrame, size: int, key: str, seed: int = 0, total: int | None = None
) -> DataFrame:
    """Sample at most ``size`` rows, selected and ordered by a hash of ``key``, independently of partitioning.

    ``total`` is the row count, if known. Pre-filtering stops every task from sending ``size`` rows to the final limit.
    """
    total = df.count() if total is None else total
    random_value = seeded_uniform(seed, key)
    return (
        df.filter(random_value < (1.2 * size + 30) / max(total, 1))
        .orderBy(random_value)
        .limit(size)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit logistic regression weights, regularized towards ``prior`` by a ridge ``penalty``.

    Targets may be soft labels between 0 and 1. Uses Newton's method, halving any step that would increase the loss.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return np.sum(
            np.logaddexp(0, log_odds) - targets * log_odds
        ) + penalty / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + penalty * (weights - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features + penalty * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights
