"""Singular values and right singular vectors of a small square matrix, each to full precision.

Householder reflections make the matrix bidiagonal, the differential quotient-difference algorithm
with shifts (dqds) finds the squared singular values, and twisted factorisations give each vector on its own.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Eigenvalues that differ by a smaller share have their vectors made orthogonal explicitly.
CLOSE = 1e-3


def _reflection(x: np.ndarray) -> np.ndarray | None:
    """The unit vector v for which x - 2 v (v.x) is zero behind its first entry; None if it is already."""
    if not x[1:].any():
        return None
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    return v / np.linalg.norm(v)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal``, ``above`` (both without negative entries) and ``right`` of matrix = Q B right.T."""
    a, n = matrix.astype(float), len(matrix)
    right = np.eye(n)
    for k in range(n):
        if (v := _reflection(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 1 and (v := _reflection(a[k, k + 1 :])) is not None:
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    diagonal, above = np.diag(a).copy(), np.diag(a, 1).copy()
    sign = 1.0  # of the column; flipping rows and columns makes every entry positive
    for k in range(n - 1):
        sign *= np.copysign(1, diagonal[k]) * np.copysign(1, above[k])
        right[:, k + 1] *= sign
    return np.abs(diagonal), np.abs(above), right


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds transform; None if the shift exceeds the smallest eigenvalue."""
    d, new_q, new_e = q[0] - shift, [], []
    for k in range(len(e)):
        if d < 0:
            return None
        new_q.append(d + e[k])
        ratio = q[k + 1] / new_q[k]
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """All eigenvalues of B.T B, largest first, for a bidiagonal B with positive entries."""
    q, e = (diagonal**2).tolist(), (above**2).tolist()
    found, shifts = [], 0.0
    while q:
        if not e or e[-1] <= (10 * EPS) ** 2 * (shifts + q[-1]):
            found.append(shifts + q.pop())
            e = e[:-1]
            continue
        # The trace of the inverse, summed without cancellation, bounds the smallest eigenvalue from below.
        rows = [1 / q[-1]] if q[-1] else [np.inf]
        for k in range(len(e) - 1, -1, -1):
            rows.append((1 + e[k] * rows[-1]) / q[k] if q[k] else np.inf)
        shift = (1 - 1e-9) / sum(rows)
        step = _shifted(q, e, shift)
        if step is None:
            shift, step = 0.0, _shifted(q, e, 0.0)
        (q, e), shifts = step, shifts + shift
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both factorisations of B.T B - value, from the top and from the bottom, and the pivots where they meet."""
    n, tiny = len(diagonal), (EPS * diagonal.max()) ** 2
    pivots, ratio = diagonal**2, above / diagonal[:-1]
    down, up, s, p = np.empty(n - 1), np.empty(n - 1), np.empty(n), np.empty(n)
    s[0] = -value
    for k in range(n - 1):
        down[k] = pivots[k] * ratio[k] / (s[k] + pivots[k] or tiny)
        s[k + 1] = down[k] * ratio[k] * s[k] - value
    p[-1] = pivots[-1] - value
    for k in range(n - 2, -1, -1):
        share = pivots[k] / (pivots[k] * ratio[k] ** 2 + p[k + 1] or tiny)
        up[k] = ratio[k] * share
        p[k] = p[k + 1] * share - value
    return down, up, s + p + value


def _vector(down: np.ndarray, up: np.ndarray, twist: int) -> np.ndarray:
    z = np.ones(len(down) + 1)
    for k in range(twist - 1, -1, -1):
        z[k] = -down[k] * z[k + 1]
    for k in range(twist, len(up)):
        z[k + 1] = -up[k] * z[k]
    return z / np.linalg.norm(z)


def _vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The vectors of some eigenvalues, sorted downwards, of B.T B, as columns."""
    vectors = np.empty((len(diagonal), 0))
    for i, value in enumerate(values):
        down, up, pivots = _twisted(diagonal, above, value)
        near = vectors[:, values[:i] - value <= CLOSE * value]
        best, most_left = None, 0.0
        for twist in np.argsort(np.abs(pivots)):
            z = _vector(down, up, twist)
            z -= near @ (near.T @ z)
            if (left := np.linalg.norm(z)) > most_left:
                best, most_left = z / left, left
            if left > 0.1:  # else the twist leads to a vector that was already found
                break
        best -= near @ (near.T @ best)
        vectors = np.column_stack([vectors, best / np.linalg.norm(best)])
    return vectors


def right_singular(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values and their right vectors, as columns.

    Values that rounding can't tell from zero are left out, so there may be fewer.
    """
    diagonal, above, right = bidiagonal(matrix)
    size = max(diagonal.max(initial=0), above.max(initial=0))
    if not size > 0:
        return np.empty(0), np.empty((len(matrix), 0))
    # Entries lost in rounding are lifted to its size, so that no factorisation divides by zero.
    diagonal = np.maximum(diagonal, EPS * size)
    # Where nothing links neighbours, the matrix falls into blocks; equal values never share one.
    edges = [0, *(np.flatnonzero(above <= EPS * size) + 1), len(matrix)]
    blocks = [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    parts = [(diagonal[b], above[b.start : b.stop - 1]) for b in blocks]
    found = [squared_singular_values(*part) for part in parts]
    ranked = np.sort(np.concatenate(found))[::-1]
    least = max(ranked[min(count, len(ranked)) - 1], ranked[0] * (len(matrix) * 8 * EPS) ** 2)
    values, vectors = [], []
    for block, part, own in zip(blocks, parts, found, strict=True):
        own = own[own >= least]
        whole = np.zeros((len(matrix), len(own)))
        whole[block] = _vectors(*part, own)
        values.append(own)
        vectors.append(whole)
    order = np.argsort(-np.concatenate(values), kind="stable")[:count]
    return np.concatenate(values)[order], right @ np.column_stack(vectors)[:, order]
