"""Leading eigenvectors of a symmetric matrix.

The matrix is brought to tridiagonal form by Householder reflections. How many
eigenvalues lie below a number shows in the signs of a Sturm sequence, so bisection finds
each one by its place. Inverse iteration gives the eigenvectors; those of eigenvalues that
lie close together are kept orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Eigenvalues closer than this share of the matrix's norm form a cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, the numbers beside it, and the orthogonal ``q`` with ``matrix`` equal to
    ``q @ tridiagonal @ q.T``."""
    a, n = matrix.astype(float), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v[0] += np.copysign(size, v[0])
        v /= np.linalg.norm(v)
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def counts_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each ``x``: the negative pivots."""
    tiny = EPS * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), 1e-300)
    below, pivot = np.zeros(len(x), np.int64), np.ones(len(x))
    for d, b in zip(diagonal, np.concatenate([[0], beside]), strict=True):
        pivot = d - x - b * b / pivot
        pivot = np.where(np.abs(pivot) < tiny * EPS, -tiny * EPS, pivot)
        below += pivot < 0
    return below


def eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest, in falling order."""
    n = len(diagonal)
    radius = np.abs(np.concatenate([[0], beside])) + np.abs(np.concatenate([beside, [0]]))
    low = np.full(count, (diagonal - radius).min())
    high = np.full(count, (diagonal + radius).max())
    margin = EPS * max(np.abs(low).max(), np.abs(high).max())
    low, high = low - margin, high + margin
    place = n - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= margin / 4)).all():
            return middle
        above = counts_below(diagonal, beside, middle) <= place
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solved(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """The solution of a tridiagonal system by elimination with row exchanges; pivots
    are ``least`` at least."""
    n = len(diagonal)
    rows = np.zeros((n, 3))  # the pivot and the two numbers after it
    x = right.copy()
    here = np.array([diagonal[0], beside[0] if n > 1 else 0.0, 0.0])
    for k in range(n - 1):
        below = np.array([beside[k], diagonal[k + 1], beside[k + 1] if k + 2 < n else 0.0])
        if abs(below[0]) > abs(here[0]):
            here, below = below, here
            x[k], x[k + 1] = x[k + 1], x[k]
        if abs(here[0]) < least:
            here[0] = least
        rows[k] = here
        factor = below[0] / here[0]
        x[k + 1] -= factor * x[k]
        here = np.array([below[1] - factor * here[1], below[2] - factor * here[2], 0.0])
    rows[-1] = here if abs(here[0]) >= least else (least, 0, 0)
    for k in range(n - 1, -1, -1):
        after = rows[k, 1] * x[k + 1] if k + 1 < n else 0.0
        x[k] = (x[k] - after - (rows[k, 2] * x[k + 2] if k + 2 < n else 0.0)) / rows[k, 0]
    return x


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues in falling order, and their unit eigenvectors as
    columns."""
    n = len(matrix)
    count = min(count, n)
    diagonal, beside, q = tridiagonal(matrix)
    values = eigenvalues(diagonal, beside, count)
    norm = np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0) or 1.0
    vectors = np.zeros((n, count))
    start = np.random.default_rng(1).standard_normal((n, count))
    first = 0  # of the cluster
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * norm:
            first = k
        x, near = start[:, k], vectors[:, first:k]
        for _ in range(4):
            x = solved(diagonal - value, beside, x / np.linalg.norm(x), EPS * norm)
            for _ in range(2):
                x = x - near @ (near.T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    return values, q @ vectors
