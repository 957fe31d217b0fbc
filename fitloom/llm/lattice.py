"""Multi-probe locality-sensitive hashing (LSH) of unit vectors on the E8 lattice.

Each hash table projects a vector onto a few blocks of eight random directions, adds a random shift, and quantizes each
block to its nearest E8 point. E8 has the most nearly spherical cells of any known eight-dimensional lattice, so it
separates nearby vectors less often than rounding each coordinate would (Jégou et al., 2008). Each vector is also
assigned to the few adjacent cells whose boundaries are closest to it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

_BLOCK_DIM = 8
# The 240 shortest vectors of E8: the offsets from a cell to the neighbours that share a facet with it.
ROOTS = np.array(
    [
        root
        for root in product((-1, 0, 1), repeat=_BLOCK_DIM)
        if root.count(0) == _BLOCK_DIM - 2
    ]
    + [root for root in product((-0.5, 0.5), repeat=_BLOCK_DIM) if sum(root) % 2 == 0]
)
# Candidate standard deviations of the difference, per lattice coordinate, between two vectors at the threshold.
_NEAR_DEVIATIONS = (0.08, 0.11, 0.14)
# Approximate shuffle cost of assigning a vector to one more cell, measured in vector comparisons.
_COMPARISONS_PER_CELL = 1000
_MAX_BLOCKS = 12
_N_MEASURED_BLOCKS = 32
_N_TRIAL_PAIRS = 2000


def nearest_e8_points(blocks: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each eight-dimensional row (Conway and Sloane, 1982)."""
    integer_points = _nearest_d8_points(blocks)
    half_points = _nearest_d8_points(blocks - 0.5) + 0.5
    integer_is_nearer = np.square(blocks - integer_points).sum(axis=1) <= np.square(
        blocks - half_points
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integer_points, half_points)


@dataclass(frozen=True)
class LatticeHash:
    """An LSH scheme with ``n_tables`` hash tables of ``n_blocks`` blocks each and projections scaled by ``scale``."""

    scale: float
    n_blocks: int
    n_tables: int
    n_probes: int
    seed: int = 42

    @classmethod
    def tuned(
        cls,
        sample: np.ndarray,
        n_vectors: int,
        min_cosine: float,
        recall: float,
        seed: int = 42,
    ) -> LatticeHash:
        """Return the cheapest configuration that finds a pair at ``min_cosine`` with probability ``recall``.

        More or finer blocks reduce false positives but require more tables. The false positive rate is estimated on a
        ``sample`` of the unit vectors, since real vectors are rarely orthogonal. Recall does not depend on the sample.
        """
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError("min_cosine and recall must lie strictly between 0 and 1")
        costs = {}
        for deviation in _NEAR_DEVIATIONS:
            scale = deviation / math.sqrt(2 - 2 * min_cosine)
            rates = cls(scale, _N_MEASURED_BLOCKS, 1, 0, seed)._collision_rates(
                sample, min_cosine
            )
            for n_blocks, rate in enumerate(rates, 1):
                table = cls(
                    scale, n_blocks, n_tables=1, n_probes=n_blocks + 1, seed=seed
                )
                comparison_cost = (
                    n_vectors * min(1, rate * table.n_cells) / _COMPARISONS_PER_CELL
                )
                if comparison_cost < 20 or n_blocks == _MAX_BLOCKS:
                    candidate = table._with_recall(deviation, recall)
                    costs[candidate] = candidate.n_cells * (1 + comparison_cost)
                if comparison_cost < 1 / 4:
                    break
        return min(costs, key=costs.get)

    @property
    def n_cells(self) -> int:
        """The number of cells each vector is assigned to."""
        return self.n_tables * (1 + self.n_probes)

    @property
    def values_per_vector(self) -> int:
        """The per-vector size of the largest intermediate array in :meth:`cells`."""
        return self.n_tables * self.n_blocks * len(ROOTS)

    def projection(self, dim: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the random projection matrix and shifts for vectors of dimension ``dim``."""
        rng = np.random.default_rng([self.seed, dim])
        n_directions = self.n_tables * self.n_blocks * _BLOCK_DIM
        return rng.normal(0, self.scale, (dim, n_directions)), rng.uniform(
            0, 2, n_directions
        )

    def cells(
        self, unit_vectors: np.ndarray, projection: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """Return the 64-bit hashes of each unit vector's primary and probed cells across all tables."""
        directions, shifts = projection
        return self._cells_at(unit_vectors @ directions + shifts)

    def _collision_rates(self, sample: np.ndarray, min_cosine: float) -> list[float]:
        """Estimate, for 1, 2, ... blocks, the probability that a pair below ``min_cosine`` collides in every block.

        Averaging over all subsets of this table's blocks resolves rates far below one pair in the sample.
        """
        directions, shifts = self.projection(sample.shape[1])
        points = nearest_e8_points(
            (sample @ directions + shifts).reshape(-1, _BLOCK_DIM)
        )
        hashes = self._named(points).reshape(len(sample), self.n_blocks)
        n_shared = np.zeros((len(sample), len(sample)), np.uint8)
        for block_hashes in hashes.T:
            n_shared += block_hashes[:, None] == block_hashes
        n_pairs = np.bincount(n_shared[sample @ sample.T < min_cosine]).tolist()
        return [
            sum(n * math.comb(shared, size) for shared, n in enumerate(n_pairs))
            / (max(1, sum(n_pairs)) * math.comb(self.n_blocks, size))
            for size in range(1, _MAX_BLOCKS + 1)
        ]

    def _with_recall(self, deviation: float, recall: float) -> LatticeHash:
        """Return a copy with enough tables to reach ``recall``, estimated on simulated pairs ``deviation`` apart.

        Projections are Gaussian, so the collision probability depends only on distance and is higher for closer pairs.
        """
        rng = np.random.default_rng(self.seed)
        coordinates = rng.uniform(0, 2, (_N_TRIAL_PAIRS, self.n_blocks * _BLOCK_DIM))
        left = self._cells_at(coordinates)
        right = self._cells_at(rng.normal(coordinates, deviation))
        n_missed = np.sum(~(left[:, :, None] == right[:, None, :]).any(axis=(1, 2)))
        return replace(
            self,
            n_tables=math.ceil(
                math.log(1 - recall, (n_missed + 1) / (_N_TRIAL_PAIRS + 2))
            ),
        )

    def _cells_at(self, coordinates: np.ndarray) -> np.ndarray:
        blocks = coordinates.reshape(-1, _BLOCK_DIM)
        points = nearest_e8_points(blocks)
        probe_scores = ((blocks - points) @ ROOTS.T).reshape(
            len(coordinates), self.n_tables, -1
        )
        probes = np.argpartition(-probe_scores, self.n_probes, axis=2)[
            :, :, : self.n_probes
        ]

        hashes = self._named(points).sum(axis=2, keepdims=True)
        deltas = (self._factors() @ (2 * ROOTS).astype(np.int64).T).reshape(
            1, self.n_tables, -1
        )
        return np.concatenate(
            [hashes, hashes + np.take_along_axis(deltas, probes, axis=2)], axis=2
        ).reshape(len(coordinates), -1)

    def _named(self, points: np.ndarray) -> np.ndarray:
        """Return each lattice point's contribution to its cell hash, indexed by vector, table and block."""
        coefficients = self._factors()
        return (
            (2 * points).astype(np.int64).reshape(-1, *coefficients.shape)
            * coefficients
        ).sum(axis=3)

    def _factors(self) -> np.ndarray:
        """Return hash coefficients. Hashes are linear in doubled coordinates, so neighbours differ by a known delta."""
        return np.random.default_rng(self.seed).integers(
            -(2**63), 2**63, (self.n_tables, self.n_blocks, _BLOCK_DIM)
        )


def _nearest_d8_points(blocks: np.ndarray) -> np.ndarray:
    """Round each row to the nearest integer point with an even sum, re-rounding the largest-error coordinate if odd."""
    points = np.rint(blocks)
    errors = blocks - points
    odd_rows = np.flatnonzero(points.sum(axis=1) % 2)
    max_error_cols = np.abs(errors[odd_rows]).argmax(axis=1)
    points[odd_rows, max_error_cols] += np.where(
        errors[odd_rows, max_error_cols] >= 0, 1, -1
    )
    return points
