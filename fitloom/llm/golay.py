"""Fuzzy hashing with the binary Golay code: 23-bit words within Hamming distance 2 always share a key.

The code is perfect: every word lies within three bits of exactly one of its 4,096 codewords. A word's keys are the
12-bit indices of the codewords to which it and its 23 neighbours decode, giving either one or six distinct keys. Two
words that differ in at most two bits have a neighbour in common, and hence a key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
TOLERATED_ERRORS = 2

_CHECK_BITS = WORD_BITS - INDEX_BITS
_MAX_KEYS = 6
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b1100_0111_0101


def bit_flip_masks(n_bits: int, max_flips: int) -> list[int]:
    """Return all masks of width ``n_bits`` with at most ``max_flips`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for n in range(max_flips + 1)
        for bits in combinations(range(n_bits), n)
    ]


class GolayCode:
    """Vectorized Golay codec based on lookup tables. A codeword's index is its upper 12 bits."""

    def __init__(self):
        remainders = np.arange(1 << INDEX_BITS) << _CHECK_BITS
        for shift in reversed(range(INDEX_BITS)):
            remainders ^= (remainders >> (_CHECK_BITS + shift) & 1) * (
                _GENERATOR << shift
            )
        self._checks = remainders

        error_patterns = np.array(bit_flip_masks(WORD_BITS, 3))
        self._errors = error_patterns[np.argsort(self._syndromes(error_patterns))]

        # The code is linear, so the XOR offsets from a word to its nearby codewords depend only on its syndrome.
        neighbour_indices = self.decode(
            np.arange(1 << _CHECK_BITS)[:, None]
            ^ np.array(bit_flip_masks(WORD_BITS, 1))
        )
        self._nearby = np.full((len(neighbour_indices), _MAX_KEYS), -1)
        for row, indices in zip(self._nearby, map(np.unique, neighbour_indices)):
            row[: len(indices)] = indices

    def encode(self, indices: np.ndarray) -> np.ndarray:
        """Return the codewords for the given indices."""
        return indices << _CHECK_BITS | self._checks[indices]

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the index of each word's nearest codeword."""
        return (words ^ self._errors[self._syndromes(words)]) >> _CHECK_BITS

    def keys(self, words: np.ndarray) -> np.ndarray:
        """Return one row of keys per word, padded with -1 to length six."""
        offsets = self._nearby[self._syndromes(words)]
        return np.where(offsets >= 0, offsets ^ (words[:, None] >> _CHECK_BITS), -1)

    def _syndromes(self, words: np.ndarray) -> np.ndarray:
        return self._checks[words >> _CHECK_BITS] ^ (words & ((1 << _CHECK_BITS) - 1))
