"""Elias-Fano encoding: ``n`` sorted integers up to ``u`` in about ``2 + log2(u / n)`` bits each, with random access.

The low bits of each value are stored verbatim. The high bits are stored in unary: value ``i`` sets bit
``i + (value >> n_low_bits)`` of a bit vector, so decoding it is a *select* query for the ``i``-th set bit. The position
of every 256th set bit is stored as a 32-bit sample, which adds an eighth of a bit per value and leaves only a short
range to scan.

Layout, little-endian: count (32 bits), number of low bits (8 bits), select samples, low bits, bit vector.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = "<IB"
_SAMPLE_EVERY = 256
# The bit vector uses fewer than three bits per value, so this limit keeps its positions within 32 bits.
MAX_COUNT = 1 << 30


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit integers."""
    values = np.asarray(values, np.uint64)
    if len(values) > MAX_COUNT or np.any(values[1:] < values[:-1]):
        raise ValueError(f"expected at most {MAX_COUNT} numbers, in ascending order")
    if not len(values):
        return struct.pack(_HEADER, 0, 0)
    n_low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    all_bits = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    positions = (values >> n_low_bits).astype(np.int64) + np.arange(len(values))
    bit_vector = np.zeros(positions[-1] + 1, np.uint8)
    bit_vector[positions] = 1
    sections = (
        positions[::_SAMPLE_EVERY].astype("<u4"),
        np.packbits(all_bits[:, :n_low_bits], bitorder="little"),
        np.packbits(bit_vector, bitorder="little"),
    )
    return struct.pack(_HEADER, len(values), n_low_bits) + b"".join(
        section.tobytes() for section in sections
    )


class EliasFano:
    """A sequence that decodes values on demand from the bytes produced by :func:`encode`."""

    def __init__(self, encoded: bytes):
        self._count, self._n_low_bits = struct.unpack_from(_HEADER, encoded)
        samples_end = 4 * -(-self._count // _SAMPLE_EVERY)
        low_end = samples_end + -(-self._count * self._n_low_bits // 8)
        body = np.frombuffer(encoded, np.uint8)[struct.calcsize(_HEADER) :]
        samples, self._low, self._vector = np.split(body, [samples_end, low_end])
        self._samples = samples.view("<u4")

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.between(index, index + 1)[0])

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``. The cost scales with the range, not the whole sequence."""
        if not 0 <= start < stop <= self._count:
            raise IndexError(f"{start} to {stop} is not within {self._count} numbers")
        low_bits = np.zeros((stop - start, 64), np.uint8)
        stored_bits = _bits(
            self._low, start * self._n_low_bits, stop * self._n_low_bits
        )
        low_bits[:, : self._n_low_bits] = stored_bits.reshape(
            stop - start, self._n_low_bits
        )
        high_bits = (self._select(start, stop) - np.arange(start, stop)).astype(
            np.uint64
        )
        return high_bits << self._n_low_bits | np.packbits(
            low_bits, bitorder="little"
        ).view("<u8")

    def _select(self, start: int, stop: int) -> np.ndarray:
        first_sample = start // _SAMPLE_EVERY
        end_sample = -(-stop // _SAMPLE_EVERY)
        first_bit = int(self._samples[first_sample])
        end_bit = (
            int(self._samples[end_sample])
            if end_sample < len(self._samples)
            else 8 * len(self._vector)
        )
        positions = first_bit + np.flatnonzero(_bits(self._vector, first_bit, end_bit))
        return positions[start % _SAMPLE_EVERY :][: stop - start]


def _bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
