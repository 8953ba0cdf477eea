"""Logistic regression on a small matrix, for models fitted on bounded samples."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 25,
                 weights: np.ndarray | None = None) -> np.ndarray:
    """Intercept and coefficients by Newton's method, with an L2 penalty on the coefficients.

    `weights` may count rows more or less than once.
    """
    x = np.column_stack([np.ones(len(features)), features])
    w = np.ones(len(x)) if weights is None else weights
    ridge = np.diag([1e-6, *[penalty] * features.shape[1]])
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ beta)
        gradient = x.T @ (w * (labels - p)) - ridge @ beta
        curvature = (x * (w * p * (1 - p))[:, None]).T @ x + ridge
        move = np.linalg.solve(curvature, gradient)
        beta += np.clip(move, -5, 5)
        if np.abs(move).max() < 1e-8:
            break
    return beta
