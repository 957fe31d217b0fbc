"""Executor-side word splitting for a batch of texts, with the byte offsets of each word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from fitloom.functions.runs import (
    binary_column,
    counts_to_offsets,
    raw_bytes,
    element_run_ids,
    positions_in_runs,
)


class Words:
    """The words in a batch of texts, split on ASCII whitespace, in input order.

    ``data`` holds the concatenated bytes of the texts and ``bounds`` their offsets. ``starts`` and ``stops`` give each
    word's byte range, and ``owners`` the index of its text. ``counts`` is the number of words per text.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = raw_bytes(texts)
        self._solid = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._solid[1:] & self._solid[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(self._solid & ~continues_word[:-1])
        self.stops = np.flatnonzero(self._solid & ~continues_word[1:]) + 1
        self.counts = np.diff(np.searchsorted(self.starts, self.bounds))
        self.owners = element_run_ids(self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the dictionary."""
        encoded = binary_column(
            self.data[self._solid], counts_to_offsets(self.stops - self.starts)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word, deterministic across tasks."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def is_window_start(word_counts: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the words that start a full window of ``window_size`` words, given per-text ``word_counts``."""
    return positions_in_runs(word_counts, -word_counts) <= -window_size


def find_run_bounds(
    mask: np.ndarray, is_last: np.ndarray | bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of true values. A run also ends wherever ``is_last`` is true."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = (mask & np.logical_not(is_last))[:-1] & mask[1:]
    return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
        mask & ~continues_run[1:]
    )
