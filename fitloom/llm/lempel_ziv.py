"""Task-local relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010) against a single indexed block.

Each text is parsed greedily from left to right. A *factor* is the longest word sequence at the current position that
also occurs earlier in the block, found with a suffix array. The parser skips to the end of each factor, so a long
duplicate costs one lookup. Any window contained in a factor is a duplicate. Every other duplicate window must cross
the end of a factor, since a factor starting at its first word would have covered it. These few windows are looked up
separately, so no duplicates are missed.
"""

from __future__ import annotations

import numpy as np

from fitloom.functions.runs import counts_to_offsets, positions_in_runs
from fitloom.llm.words import is_window_start


class ReferenceBlock:
    """A suffix array over concatenated texts of word ids, each followed by a unique sentinel.

    Positions include the sentinels, and ``starts`` holds each text's offset. Matches never cross a sentinel.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.starts = counts_to_offsets(counts + 1)[:-1]
        ranks = np.insert(
            codes + len(counts), np.cumsum(counts), np.arange(len(counts))
        ).astype(np.int32)
        # Prefix doubling (Manber and Myers, 1993): equal ranks at level k mean that the next 2^k words are equal.
        self._levels = [ranks]
        suffix_array = np.argsort(ranks)
        n_distinct = 0
        while n_distinct < len(ranks):
            rank_pairs = (
                ranks.astype(np.int64) << 32
                | np.roll(ranks, -(1 << len(self._levels) - 1))
            )[suffix_array]
            pair_order = np.argsort(rank_pairs, kind="stable")
            suffix_array = suffix_array[pair_order]
            ranks = np.empty_like(ranks)
            ranks[suffix_array] = np.cumsum(
                np.diff(rank_pairs[pair_order], prepend=-1) != 0, dtype=np.int32
            )
            self._levels.append(ranks)
            n_distinct = ranks[suffix_array[-1]]

        # Sparse table: level k holds the minimum position of the 2^k suffixes from each rank. -1 bounds both ends.
        self._earliest = [np.pad(suffix_array.astype(np.int32), 1, constant_values=-1)]
        for level in range(len(suffix_array).bit_length() - 1):
            self._earliest.append(
                np.minimum(
                    self._earliest[-1], np.roll(self._earliest[-1], -(1 << level))
                )
            )

    def __len__(self) -> int:
        return len(self._levels[0])

    def occurs_earlier(self, level: int) -> np.ndarray:
        """Return a mask of positions whose next ``2^level`` words also occur at an earlier position."""
        ranks = self._levels[min(level, len(self._levels) - 1)]
        positions = np.arange(len(self))
        first_positions = np.full(ranks.max(initial=0) + 1, len(self))
        np.minimum.at(first_positions, ranks, positions)
        return first_positions[ranks] < positions

    def longest_matches(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of the longest earlier match at each of the given positions.

        The best match is the nearest suffix array entry, on either side, that starts at an earlier position.
        """
        low = self._levels[-1][positions].astype(np.int64)
        high = low + 1
        for level, min_positions in reversed(list(enumerate(self._earliest))):
            low -= (
                min_positions.take(low - (1 << level), mode="clip") > positions
            ) << level
            high += (min_positions[high] > positions) << level
        candidates = self._earliest[0][[low - 1, high]]
        queries = np.stack([positions, positions])
        lengths = np.zeros_like(queries)
        for level, ranks in reversed(list(enumerate(self._levels[:-1]))):
            lengths += (
                ranks[queries + lengths] == ranks[candidates + lengths]
            ) << level
        return lengths.max(axis=0)

    def factors(self, start_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Parse all texts in lockstep and return the positions and lengths of their greedy factors.

        Words where ``start_mask`` is false are skipped as literals. All other positions must have an earlier match.
        """
        stops = np.append(self.starts[1:], len(self))
        candidates = np.append(np.flatnonzero(start_mask), len(self))
        cursors = self.starts
        matches = [np.zeros((2, 0), np.int64)]
        while len(cursors):
            cursors = candidates[np.searchsorted(candidates, cursors)]
            cursors, stops = cursors[cursors < stops], stops[cursors < stops]
            matches.append(np.stack([cursors, self.longest_matches(cursors)]))
            cursors = matches[-1].sum(axis=0)
        return tuple(np.hstack(matches))


def repeated_windows(codes: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Flag each word that starts a previously seen sequence of ``window`` words. ``counts`` holds the text lengths."""
    block = ReferenceBlock(codes, counts)
    level = max(0, window.bit_length() - 2)
    has_match = block.occurs_earlier(level)
    starts, lengths = block.factors(has_match)
    n_contained = np.maximum(lengths - window + 1, 0)
    is_duplicate = np.zeros(len(block), bool)
    is_duplicate[positions_in_runs(n_contained, starts)] = True

    n_resolved = np.maximum(n_contained, 1)
    crossing_starts = positions_in_runs(lengths - n_resolved, starts + n_resolved)
    is_candidate = is_window_start(counts + 1, window + 1) & np.roll(
        has_match, (1 << level) - window
    )
    candidates = crossing_starts[is_candidate[crossing_starts]]
    is_duplicate[candidates] = block.longest_matches(candidates) >= window
    return is_duplicate[positions_in_runs(counts, block.starts)]
