"""Content-defined chunking of texts into passages, so that identical word windows always get the same key.

A window's *anchor* is the minimum hash of its n-grams, as in winnowing (Schleimer, Wilkerson and Aiken, 2003). Adjacent
windows usually share an anchor and form one *passage*, about seven windows for a window size of 20 words. *Hot* anchors
(common phrases that occur in many contexts) are not used; each of their windows is keyed by a hash of all its words.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from fitloom.llm.words import find_run_bounds, is_window_start

# N-gram size as a fraction of the window. Longer n-grams repeat less often by chance; shorter ones give fewer passages.
_PHRASE_SHARE = 0.4
# The odd multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


class Passages(NamedTuple):
    """Parallel arrays of each passage's key, the word offsets of its first and last windows, and its content hash.

    Every window belongs to exactly one passage, and the windows within a passage are distinct.
    """

    keys: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    contents: np.ndarray

    @classmethod
    def of(
        cls,
        word_hashes: np.ndarray,
        word_counts: np.ndarray,
        window_size: int,
        hot_anchors: np.ndarray,
    ) -> Passages:
        """Build passages from word hashes and the word count of each text. ``hot_anchors`` must be sorted."""
        ngram_size = max(1, round(_PHRASE_SHARE * window_size))
        ngrams, windows = (
            _rolling_reduce(word_hashes, size, _combine_hashes).view(np.int64)
            for size in (ngram_size, window_size)
        )
        anchors = _rolling_reduce(ngrams, window_size - ngram_size + 1, np.minimum)
        is_start = is_window_start(word_counts, window_size)
        # A passage's anchor has a fixed position in the text, so its offset is different in each window.
        is_last = (anchors == ngrams) | (anchors != np.roll(anchors, -1))

        firsts, lasts = find_run_bounds(is_start, is_last)
        is_hot = np.zeros(len(is_start), bool)
        is_hot[is_start] = np.repeat(
            isin_sorted(anchors[firsts], hot_anchors), lasts - firsts + 1
        )
        firsts, lasts = find_run_bounds(is_start, is_last | is_hot)
        keys = np.where(is_hot[firsts], windows[firsts], anchors[firsts])
        return cls(keys, firsts, lasts, windows[firsts] + 2 * windows[lasts])

    @property
    def n_windows(self) -> np.ndarray:
        return self.lasts - self.firsts + 1


def isin_sorted(keys: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that are present in ``sorted_values``."""
    return np.searchsorted(sorted_values, keys, "right") > np.searchsorted(
        sorted_values, keys
    )


def hash_to_32_bits(values: np.ndarray) -> np.ndarray:
    """Hash each 64-bit value to 32 bits. The hashes are well distributed even for evenly spaced inputs."""
    return _combine_hashes(values.view(np.uint64), 0) >> 32


def _rolling_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce the ``window_size`` values starting at each index, doubling the span each pass. Windows wrap around."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values, np.roll(values, -step))
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * _HASH_MULTIPLIERS[0] + right
    return (combined ^ combined >> 31) * _HASH_MULTIPLIERS[1]
