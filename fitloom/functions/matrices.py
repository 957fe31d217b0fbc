"""NumPy helpers for processing a single Arrow batch on an executor."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fitloom.errors import InvalidInputError

_SLICE_VALUES = 1 << 20


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of validated vectors to a matrix with one row per vector."""
    values = vectors.flatten()
    widths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if values.null_count or np.any(widths != width):
        raise InvalidInputError(
            f"expected {width} numbers in each vector; validate the rows"
        )
    return values.to_numpy().astype(np.float64, copy=False).reshape(len(vectors), width)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow ``array<double>`` column."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def row_slices(n_rows: int, values_per_row: int) -> Iterator[slice]:
    """Split rows into chunks that limit intermediate matrices to a few megabytes."""
    chunk_size = max(1, _SLICE_VALUES // max(1, values_per_row))
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def nearest_center_indices(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center, breaking ties by lowest index.

    Centers are ranked with a single matrix product. Rounding error can misorder near ties, so points whose
    second-nearest center is within the error bound fall back to distances computed from coordinate differences.
    """
    nearest = np.empty(len(points), dtype=np.intp)
    rel_tolerance = 8 * (centers.shape[1] + 2) * np.finfo(np.float64).eps
    with np.errstate(over="ignore", invalid="ignore"):
        sq_norms = np.square(centers).sum(axis=1)
        for row_slice in row_slices(len(points), len(centers)):
            chunk = points[row_slice]
            scores = (-2 * centers) @ chunk.T
            scores += sq_norms[:, None]
            candidates = scores <= scores.min(axis=0) + rel_tolerance * (
                np.einsum("ij,ij->i", chunk, chunk) + sq_norms.max()
            )
            best_indices = candidates.argmax(axis=0)
            ambiguous_rows = np.flatnonzero(candidates.sum(axis=0, dtype=np.int32) != 1)
            if len(ambiguous_rows):
                best_indices[ambiguous_rows] = _nearest_by_differences(
                    chunk[ambiguous_rows], centers
                )
            nearest[row_slice] = best_indices
    return nearest


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to the matching row of ``others``, or to a single vector."""
    differences = points - others
    return np.einsum("ij,ij->i", differences, differences)


def sum_by_label(matrix: np.ndarray, labels: np.ndarray, n_labels: int) -> np.ndarray:
    """Sum the matrix rows grouped by their zero-based label."""
    width = matrix.shape[1]
    flat_indices = labels[:, None] * width + np.arange(width)
    return np.bincount(flat_indices.ravel(), matrix.ravel(), n_labels * width).reshape(
        n_labels, width
    )


def _nearest_by_differences(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    if not (np.isfinite(points).all() and np.isfinite(centers).all()):
        raise InvalidInputError("expected finite points and centers; validate the rows")
    return np.argmin([squared_distances(points, center) for center in centers], axis=0)
