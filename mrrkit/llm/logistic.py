"""A small logistic regression for scores that are fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """The weights of the columns of ``x``, and last of a constant, by Newton's method. Without rows all are 0."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    for _ in range(steps if len(x) else 0):
        p = sigmoid(x @ weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ weights)
        weights += np.clip(step, -5, 5)
    return weights


def apply_logistic(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sigmoid(x @ weights[:-1] + weights[-1])
