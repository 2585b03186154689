"""The leading eigenpairs of a symmetric matrix by contour integration (FEAST).

The resolvent of the matrix, integrated along a circle in the complex plane,
projects onto the eigenvectors whose eigenvalues lie inside.  A quadrature of
a few complex shifted solves replaces the integral, and a Rayleigh-Ritz step
extracts the pairs.  Inertia counts say how many eigenvalues lie beyond any
point: they place the circles in gaps and prove that no pair is missed.
"""

from __future__ import annotations

import numpy as np

# Gauss-Legendre nodes on the upper half of a circle; the lower half mirrors it.
NODES = 12
# Eigenvalues that one circle holds at most, unless gaps are missing.
PER_CIRCLE = 4
_TINY = np.finfo(float).tiny


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = np.array(matrix, float)
    for i in range(len(a) - 2):
        v = a[i + 1:, i].copy()
        beyond = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= beyond
        if not (square := v @ v):
            continue
        p = a[i + 1:, i + 1:] @ v * (2 / square)
        w = p - v * (v @ p / square)
        a[i + 1:, i + 1:] -= np.outer(v, w) + np.outer(w, v)
        a[i + 1, i] = beyond
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, point: float) -> int:
    """Number of eigenvalues above a point: the positive pivots of the shifted matrix (Sylvester)."""
    pivot, n = diagonal[0] - point, 0
    for d, e in zip(diagonal[1:], beside, strict=True):
        n += pivot > 0
        pivot = d - point - e * e / (pivot or _TINY)
    return int(n + (pivot > 0))


def _edges(diagonal: np.ndarray, beside: np.ndarray, k: int) -> list[float]:
    """Falling points between which at least ``k`` leading eigenvalues lie, each in the widest gap near it."""
    n = len(diagonal)
    span = float(np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0)) or 1.0
    values = []
    for i in range(min(n, 2 * k)):
        low, high = -span * 1.01, values[-1] if values else span * 1.01
        while high - low > 1e-9 * span:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(diagonal, beside, middle) > i else (low, middle)
        values.append(high)
    edges, done = [span * 1.02], 0
    while done < min(k, n):
        ends = range(done + 1, min(done + PER_CIRCLE, len(values)) + 1)
        gaps = {end: values[end - 1] - (values[end] if end < len(values) else -span * 1.02) for end in ends
                if end < len(values) or end == n} or {ends[-1]: 0.0}
        done = max(gaps, key=gaps.get)
        edges.append(values[done - 1] - max(gaps[done] / 2, 2e-9 * span))
    return edges


def _ritz(matrix: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    q, _ = np.linalg.qr(basis)
    values, turn = np.linalg.eigh(q.T @ matrix @ q)
    return values[::-1], (q @ turn)[:, ::-1]


def _inside(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors with eigenvalues between two points."""
    n, norm = len(matrix), np.abs(matrix).max() * len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    at, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (1 + at))
    size = min(n, 2 * count + 8)
    while True:
        vectors = np.random.default_rng(size).normal(size=(n, size))
        for _ in range(12):
            projected = sum(w / 2 * radius * (t * np.linalg.solve(
                (centre + radius * t) * np.eye(n) - matrix, vectors.astype(complex))).real
                for t, w in zip(turns, weights, strict=True))
            values, vectors = _ritz(matrix, projected)
            found = np.flatnonzero((values > low) & (values <= high))
            rest = matrix @ vectors[:, found] - vectors[:, found] * values[found]
            if len(found) == count and np.abs(rest).max(initial=0) <= 1e-14 * norm:
                return vectors[:, found]
        if size == n:  # the basis spans everything: the pairs are as exact as the arithmetic allows
            order = np.argsort(np.abs(values - centre), kind="stable")[:count]
            return vectors[:, order]
        size = min(n, 2 * size)


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    All pairs are returned if the matrix has no more than ``k``.
    """
    if len(matrix) == 1:
        return matrix[0].astype(float), np.ones((1, 1))
    diagonal, beside = tridiagonal(matrix)
    edges = _edges(diagonal, beside, k)
    counts = [count_above(diagonal, beside, e) for e in edges]
    found = [_inside(matrix, low, high, below - above)
             for high, low, above, below in zip(edges, edges[1:], counts, counts[1:], strict=False) if below > above]
    values, vectors = _ritz(matrix, np.hstack(found))
    return values[:k], vectors[:, :k]
