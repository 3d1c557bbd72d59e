"""Calibrate raw scores with Platt scaling (Platt, "Probabilistic outputs for support vector machines", 1999)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_L2_PENALTY = 1e-3
_MAX_ITERATIONS = 100


def fit_logistic_regression(
    features: np.ndarray, positive_counts: np.ndarray, negative_counts: np.ndarray
) -> list[float]:
    """Fit the intercept and weights for `predict_probability` from feature rows and their label counts.

    Labels are smoothed with one pseudo-count per class, so weights stay finite when the classes are separable.
    """
    design_matrix = np.column_stack([np.ones(len(features)), features])
    counts = positive_counts + negative_counts
    targets = positive_counts * (
        1 - 1 / (positive_counts.sum() + 2)
    ) + negative_counts / (negative_counts.sum() + 2)

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            counts @ np.logaddexp(0, logits)
            - targets @ logits
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = design_matrix.T @ (counts * probs - targets) + _L2_PENALTY * weights
        hessian = (
            design_matrix.T * (counts * probs * (1 - probs))
        ) @ design_matrix + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights.tolist()


def predict_probability(weights: Sequence[float], features: Sequence[Column]) -> Column:
    """Return the sigmoid of the intercept plus the weighted sum of the features."""
    logit = sum(
        (feature * weight for weight, feature in zip(weights[1:], features)),
        F.lit(weights[0]),
    )
    return 1 / (1 + F.exp(-logit))
