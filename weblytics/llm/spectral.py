"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor U of ``A - s I`` has eigenvalue 1 where A's eigenvalue is above
the shift s and -1 where it is below. So (U + I) / 2 projects on the subspace of
the larger eigenvalues. Bases of that subspace and of the rest split A into two
smaller matrices, and each is split again until single vectors are left. The
polar factor comes from dynamically weighted Halley steps (QDWH), which need QR
decompositions only.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of the symmetric, non-singular matrix ``a``."""
    size = len(a)
    x = a / np.linalg.norm(a)
    low = _EPS  # the least singular value that a step still tells from zero
    for _ in range(12):  # some seven steps reach double precision from there
        root = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        first = np.sqrt(1 + root)
        weight_a = first + np.sqrt(max(8 - 4 * root + 8 * (2 - low ** 2) / (low ** 2 * first), 0.0)) / 2
        weight_b = (weight_a - 1) ** 2 / 4
        weight_c = weight_a + weight_b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(weight_c) * x, np.eye(size)]))
        following = (weight_b / weight_c) * x + (
            (weight_a - weight_b / weight_c) / np.sqrt(weight_c)) * q[:size] @ q[size:].T
        following = (following + following.T) / 2
        change = np.linalg.norm(following - x)
        x = following
        low = min(low * (weight_a + weight_b * low ** 2) / (1 + weight_c * low ** 2), 1.0)
        if change < 10 * _EPS * size:
            break
    return x


def _shift(a: np.ndarray) -> float:
    """A value between the eigenvalues of ``a``, away from the nearest ones where that shows on the diagonal."""
    diagonal = np.sort(np.diag(a))
    gaps = np.diff(diagonal)
    middle = slice(len(gaps) // 4, max(len(gaps) - len(gaps) // 4, len(gaps) // 4 + 1))
    widest = middle.start + int(np.argmax(gaps[middle]))
    return (diagonal[widest] + diagonal[widest + 1]) / 2


def _divide(a: np.ndarray, basis: np.ndarray, scale: float, found: list[np.ndarray]) -> None:
    """Append the eigenvectors of ``a``, written in the columns of ``basis``, to ``found``."""
    size = len(a)
    spread = np.linalg.norm(a - np.eye(size) * np.trace(a) / size)
    if size == 1 or spread <= size * _EPS * scale:  # equal eigenvalues: every basis will do
        found.append(basis)
        return
    # The trace mean always lies strictly between the extreme eigenvalues.
    for shift in (_shift(a), np.trace(a) / size, np.trace(a) / size + spread * _EPS ** 0.5):
        u = polar_factor(a - shift * np.eye(size))
        upper = int(round((np.trace(u) + size) / 2))
        if 0 < upper < size:
            break
    else:
        raise np.linalg.LinAlgError("no shift divides the spectrum")
    # Two rounds of orthogonal iteration with the projector give bases of its range and of the rest.
    projector = (u + np.eye(size)) / 2
    order = np.argsort(-np.diag(projector), kind="stable")
    q, _ = np.linalg.qr(projector[:, order])
    for _ in range(2):
        top, _ = np.linalg.qr(projector @ q[:, :upper])
        rest, _ = np.linalg.qr((np.eye(size) - projector) @ q[:, upper:])
        q = np.hstack([top, rest])
    q, _ = np.linalg.qr(q)
    for part in (q[:, :upper], q[:, upper:]):
        inner = part.T @ a @ part
        _divide((inner + inner.T) / 2, basis @ part, scale, found)


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors as columns.

    The largest entry of every vector is positive, so equal input gives equal
    signs. Equal eigenvalues get any orthonormal basis of their space.
    """
    found: list[np.ndarray] = []
    scale = np.linalg.norm(covariance)
    _divide(covariance, np.eye(len(covariance)), scale, found)
    vectors = np.hstack(found)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    return values, vectors * np.where(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))] < 0, -1.0, 1.0)
