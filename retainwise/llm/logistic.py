"""A small logistic regression for calibrating scores on the Spark driver."""

from __future__ import annotations

import numpy as np


def sigmoid(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probabilities from features; the last weight is the intercept."""
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Newton's method with an L2 penalty on all weights but the intercept.

    Without rows of both classes only the intercept is set: the share of
    positive labels, with half a row of each class added.
    """
    positive = float(np.sum(labels == 1))
    weights = np.zeros(features.shape[1] + 1)
    weights[-1] = np.log((positive + 0.5) / (len(labels) - positive + 0.5))
    if positive in (0, len(labels)):
        return weights
    inputs = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([ridge] * features.shape[1] + [1e-6])
    for _ in range(steps):
        p = sigmoid(features, weights)
        slope = inputs.T @ (labels - p) - penalty @ weights
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + penalty
        step = np.linalg.solve(curve, slope)
        weights = weights + step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights
