"""Leading eigenvalues and eigenvectors of a symmetric matrix."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of an equal-valued tridiagonal matrix, and the Householder vectors that lead to it."""
    a, vectors = matrix.astype(np.float64), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        v = v / size if size else v
        vectors.append(v)
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), vectors


def count_below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Number of eigenvalues below each of ``values``, by the signs of a Sturm sequence."""
    tiny = EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) + np.finfo(np.float64).tiny
    q = diagonal[0] - values
    found = (q < 0).astype(np.int64)
    for d, o in zip(diagonal[1:], off, strict=True):
        q = d - values - o * o / np.where(np.abs(q) < tiny, -tiny, q)
        found += q < 0
    return found


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection."""
    around = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    place = len(diagonal) - np.arange(k)  # from the smallest, which is 1
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, off, middle) >= place
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solve(diagonal: np.ndarray, off: np.ndarray, value: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solution of (T - value) x = right by elimination with row exchanges."""
    n = len(diagonal)
    rows = []  # pivot and the two entries right of it
    a, b, c = diagonal[0] - value, off[0] if n > 1 else 0.0, 0.0
    x = right.copy()
    for i in range(n - 1):
        below, d, e = off[i], diagonal[i + 1] - value, off[i + 1] if i + 2 < n else 0.0
        if abs(below) > abs(a):
            rows.append((below, d, e))
            x[i], x[i + 1] = x[i + 1], x[i]
            factor = a / below
            a, b, c = b - factor * d, c - factor * e, 0.0
        else:
            a = a or tiny
            rows.append((a, b, c))
            factor = below / a
            a, b, c = d - factor * b, e - factor * c, 0.0
        x[i + 1] -= factor * x[i]
    rows.append((a if abs(a) > tiny else tiny, 0.0, 0.0))
    for i in range(n - 1, -1, -1):
        a, b, c = rows[i]
        x[i] = (x[i] - (b * x[i + 1] if i + 1 < n else 0) - (c * x[i + 2] if i + 2 < n else 0)) / a
    return x


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvectors come from inverse iteration on the tridiagonal form; those of
    eigenvalues that lie close together are made orthogonal to each other in every step.
    """
    diagonal, off, reflections = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, k)
    size = np.abs(values).max(initial=0) or 1.0
    random = np.random.default_rng(42)
    vectors = np.zeros((len(diagonal), k))
    for j, value in enumerate(values):
        first = j
        while first and values[first - 1] - values[first] <= 1e-3 * size:
            first -= 1
        near, x = vectors[:, first:j], random.standard_normal(len(diagonal))
        for _ in range(4):
            x = _solve(diagonal, off, value, x / np.linalg.norm(x), EPS * size)
            for _ in range(2):
                x = x / np.linalg.norm(x)
                x = x - near @ (near.T @ x)
        vectors[:, j] = x / np.linalg.norm(x)
    for k_, v in reversed(list(enumerate(reflections, 1))):
        vectors[k_:] -= 2 * np.outer(v, v @ vectors[k_:])
    return values, vectors
