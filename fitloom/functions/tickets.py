"""Deterministic sampling based on a hash of the seed and each row's key.

Unlike ``rand(seed)``, the sampling hash does not depend on partitioning, so samples are reproducible across clusters
and task retries.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

MAX_SAMPLING_HASH = 2**63 - 1

_SPARK_HASH_SEED = 42
# The five primes of the XXH64 hash.
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def ticket(key: Column | str, seed: int, draw: Column | int = 0) -> Column:
    """Return a uniform signed 64-bit sampling hash. Each ``draw`` gives an independent sample for the same seed.

    The hash is one-to-one on integers, so distinct integer keys never collide.
    """
    return xxhash64(lit(seed).cast("bigint"), lit(draw).cast("bigint"), key)


def sampling_hash_sql(key: str, seed: int, draw: str | int = 0) -> str:
    """Return the SQL expression equivalent to :func:`ticket`."""
    return f"xxhash64({seed}L, bigint({draw}), {key})"


def uniform(key: Column | str, seed: int, draw: Column | int = 0) -> Column:
    """Return a uniform double in [0, 1) from the upper 53 bits of the sampling hash."""
    return shiftrightunsigned(ticket(key, seed, draw), 11) * 2.0**-53


def compute_sampling_hashes(keys: np.ndarray, seed: int, draw: int = 0) -> np.ndarray:
    """Compute :func:`ticket` in NumPy for ``bigint`` keys that a task already holds in memory."""
    state = np.array([_SPARK_HASH_SEED], np.uint64)
    for values in ([seed], [draw], keys):
        state = _xxh64(np.asarray(values, np.int64).view(np.uint64), state)
    return state.view(np.int64)


def _xxh64(values: np.ndarray, seed: np.ndarray) -> np.ndarray:
    def rotate_left(words: np.ndarray, n_bits: int) -> np.ndarray:
        return words << n_bits | words >> (64 - n_bits)

    prime1, prime2, prime3, prime4, prime5 = _XXH64_PRIMES
    hashes = (
        rotate_left(
            (seed + prime5 + 8) ^ (rotate_left(values * prime2, 31) * prime1), 27
        )
        * prime1
        + prime4
    )
    hashes = (hashes ^ hashes >> 33) * prime2
    hashes = (hashes ^ hashes >> 29) * prime3
    return hashes ^ hashes >> 32
