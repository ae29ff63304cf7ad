"""Logistic regression on a bounded, in-memory feature matrix."""

from __future__ import annotations

import numpy as np

from propensity.llm.additive_model import sigmoid

_MAX_ITERATIONS = 50
_MIN_STEP_SIZE = 1e-4


def fit_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit coefficients for targets in [0, 1] using damped Newton's method with a unit L2 penalty."""

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        return (
            np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
            + coefficients @ coefficients / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probabilities = sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - targets) + coefficients
        weighted_features = (
            features * np.sqrt(probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            weighted_features.T @ weighted_features + np.eye(len(coefficients)),
            gradient,
        )
        while np.abs(step).max() > _MIN_STEP_SIZE and loss(coefficients - step) > loss(
            coefficients
        ):
            step /= 2
        coefficients -= step
        if np.abs(step).max() <= _MIN_STEP_SIZE:
            break
    return coefficients
