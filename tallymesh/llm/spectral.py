"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor of a shifted matrix is +1 on eigenvectors above the shift and -1 on those below it,
which gives a projector onto each invariant subspace. The problem then splits into two smaller ones.
Only matrix products and QR factorisations are used, and blocks that contain none of the requested
eigenvalues are skipped.
"""

import math
from collections.abc import Iterator

import numpy as np

EPSILON = float(np.finfo(np.float64).eps)

_MAX_SHIFTS = 24


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues, descending, and their unit eigenvectors as columns.

    The largest-magnitude entry of each vector is positive. Repeated eigenvalues get an arbitrary
    orthonormal basis of their eigenspace.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0) or 1.0
    matrix = matrix / scale
    rng = np.random.default_rng(0)
    tolerance = 10 * math.sqrt(size) * EPSILON * np.linalg.norm(matrix)
    values, vectors = np.zeros(0), np.zeros((size, 0))
    # Stack of (block, subspace basis) pairs, with the largest eigenvalues on top.
    pending = [(matrix, np.eye(size))]
    while pending and len(values) < count:
        block, basis = pending.pop()
        diagonal = np.diag(block)
        if np.linalg.norm(block - np.diag(diagonal)) <= tolerance:
            values, vectors = np.append(values, diagonal), np.hstack([vectors, basis])
        else:
            subspaces = _split_spectrum(block, tolerance, rng)
            pending += [
                (_symmetrize(subspace.T @ block @ subspace), basis @ subspace)
                for subspace in subspaces
            ]
    order = np.argsort(-values, kind="stable")[:count]
    signs = [np.sign(vector[np.abs(vector).argmax()]) for vector in vectors.T[order]]
    return scale * values[order], vectors[:, order] * signs


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a symmetric matrix.

    Uses the QR-based dynamically weighted Halley (QDWH) iteration. Each iteration's weights
    maximise ``lower_bound``, the lower bound on the singular values, so six iterations raise it
    from machine epsilon to 1.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = EPSILON
    while lower_bound < 1 - 4 * EPSILON:
        d = math.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
        root = math.sqrt(1 + d)
        a = root + math.sqrt(2 - d + 2 * (2 - lower_bound**2) / (lower_bound**2 * root))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([math.sqrt(c) * factor, np.eye(size)])).Q
        factor = _symmetrize(
            b / c * factor + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        )
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces below and above a suitable shift."""
    identity = np.eye(len(block))
    for shift in _candidate_shifts(block, rng):
        projector = (polar_factor(block - shift * identity) + identity) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < len(block):
            continue
        initial_basis = np.linalg.qr(projector @ rng.normal(size=(len(block), rank))).Q
        above, below = np.hsplit(
            np.linalg.qr(projector @ initial_basis, "complete").Q, [rank]
        )
        if np.linalg.norm(below.T @ block @ above) <= tolerance:
            return below, above
    raise ArithmeticError("No shift divides the spectrum.")


def _candidate_shifts(block: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield estimates of the spectrum's middle. A shift equal to an eigenvalue may not split it."""
    diagonal = np.diag(block)
    yield np.median(diagonal)
    spread = np.linalg.norm(block - diagonal.mean() * np.eye(len(block))) / math.sqrt(
        len(block)
    )
    yield from diagonal.mean() + spread * rng.uniform(-0.5, 0.5, _MAX_SHIFTS)


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
