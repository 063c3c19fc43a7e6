"""Logistic regression on sparse binary features, for samples of bounded size."""

from __future__ import annotations

import numpy as np

Rows = tuple[np.ndarray, np.ndarray]  # row and feature of every entry


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(entries: Rows, extra: np.ndarray, y: np.ndarray, features: int, ridge: float = 1.0, steps: int = 150) -> np.ndarray:
    """Weights of ``features`` binary features, the columns of ``extra`` and a bias.

    Both classes weigh the same in total. Accelerated gradient descent with a step
    for each weight, from a bound on its curvature.
    """
    row, feature = entries
    n, wide = len(y), features + extra.shape[1] + 1
    dense = np.hstack([extra, np.ones((n, 1))])
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * n
    degree = np.bincount(row, minlength=n) + np.abs(dense).sum(axis=1)
    curvature = np.empty(wide)
    curvature[:features] = np.bincount(feature, (weight * degree)[row], features)
    curvature[features:] = np.abs(dense).T @ (weight * degree)
    step = 1 / (curvature / 4 + ridge)
    w = before = np.zeros(wide)
    for k in range(steps):
        ahead = w + k / (k + 3) * (w - before)
        error = weight * (sigmoid(scores(ahead, entries, dense[:, :-1], n)) - y)
        slope = np.concatenate([np.bincount(feature, error[row], features), dense.T @ error]) + ridge * ahead
        before, w = w, ahead - step * slope
    return w


def scores(w: np.ndarray, entries: Rows, extra: np.ndarray, n: int) -> np.ndarray:
    """Log odds of ``n`` rows."""
    row, feature = entries
    return np.bincount(row, w[feature], n) + extra @ w[len(w) - 1 - extra.shape[1] : -1] + w[-1]
