"""NumPy and Arrow helpers for ragged arrays, stored as contiguous variable-length runs of values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def element_run_ids(counts: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_runs(counts: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Return each element's position within its run, offset by that run's entry in ``starts``."""
    offsets = counts_to_offsets(counts)
    positions = np.repeat(starts - offsets[:-1], counts)
    positions += np.arange(offsets[-1])
    return positions


def sum_runs(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each run using 64-bit arithmetic. Empty runs sum to zero."""
    sums = np.zeros(len(counts), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets = counts_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a string or binary column without nulls."""
    _, offsets_buffer, data_buffer = values.buffers()
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large else np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from ``values``, split at ``offsets`` given in elements rather than bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def list_column(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Build an array column with one row per run of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )
