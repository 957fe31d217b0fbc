"""4-bit scalar quantization of vectors, precise enough to prune nearly all distant pairs.

Each sketch also stores its quantization error. By the triangle inequality, if two sketches are further apart than a
threshold plus both errors, the original vectors are further apart than the threshold. Pruning never drops a close pair.
"""

from __future__ import annotations

import numpy as np

_MIDDLE_LEVEL = 7.5
# The sketch header stores the quantization scale and error as float32 values.
_HEADER_BYTES = 8
# Exceeds the float32 rounding error in the squared distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-4


def sketch_vectors(vectors: np.ndarray) -> np.ndarray:
    """Quantize each vector to a row of bytes. The error scales with magnitude, so center the vectors first."""
    vectors = np.pad(vectors, [(0, 0), (0, vectors.shape[1] % 2)])
    scales = (
        np.abs(vectors).max(axis=1, keepdims=True, initial=1e-30) / _MIDDLE_LEVEL
    ).astype(np.float32)
    quantized = np.rint(vectors / scales + _MIDDLE_LEVEL).astype(np.uint8)
    errors = np.linalg.norm(
        vectors - (quantized - _MIDDLE_LEVEL) * scales, axis=1, keepdims=True
    )
    header = np.hstack([scales, errors]).astype("<f4").view(np.uint8)
    return np.hstack([header, quantized[:, ::2] << 4 | quantized[:, 1::2]])


def distance_bound_factors(
    sketches: np.ndarray, max_distance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices ``A`` and ``B`` such that ``A @ B.T`` is negative only for pairs beyond ``max_distance``.

    Both have one row per sketch. Up to a rounding tolerance, entry ``(i, j)`` of the product is
    ``((max_distance + error_i + error_j)**2 - sketch_distance**2) / 2``.
    """
    scales, errors = np.hsplit(sketches[:, :_HEADER_BYTES].copy().view("<f4"), 2)
    packed = sketches[:, _HEADER_BYTES:]
    vectors = (
        np.hstack([packed >> 4, packed & 15]) - np.float32(_MIDDLE_LEVEL)
    ) * scales
    radii = max_distance / 2 + errors
    bias = (
        radii**2
        - np.einsum("ij,ij->i", vectors, vectors)[:, None]
        + _ROUNDING_TOLERANCE
    ) / 2
    return np.hstack([vectors, radii, bias, np.ones_like(bias)]), np.hstack(
        [vectors, radii, np.ones_like(bias), bias]
    )
