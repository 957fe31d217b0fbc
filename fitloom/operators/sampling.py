"""Reproducible exact-size sampling. ``DataFrame.sample`` only guarantees the expected size.

Sampling without replacement selects the ``n`` rows with the smallest seeded key hashes. Once the n-th smallest hash
is known, sampling is a simple filter and the table is never sorted or shuffled. That cutoff lies in a narrow band
around its expected value, so only about ``20 * sqrt(n)`` hashes are ranked to find it (Meng, "Scalable Simple Random
Sampling and Stratified Sampling", 2013).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    greatest,
    lit,
    pmod,
    shiftright,
    sqrt,
    when,
)

from fitloom.errors import EmptyInputError, InvalidInputError
from fitloom.functions.constants import typed_literal
from fitloom.functions.tickets import MAX_SAMPLING_HASH, ticket
from fitloom.operators.key_ranges import KeyRanges, SortKey
from fitloom.operators.ordering import with_group_position, with_row_index
from fitloom.workspace import get_shuffle_partitions

DEFAULT_SEED = 42


def compute_sample_size(n_rows: int, fraction: float) -> int:
    """Return ``fraction * n_rows`` rounded half up, treating ``fraction`` as an exact decimal rather than a float."""
    if not 0 <= fraction < math.inf:
        raise ValueError(f"a fraction must be finite and not negative, not {fraction}")
    return math.floor(Fraction(str(fraction)) * n_rows + Fraction(1, 2))


def group_sample_size(group_size: Column, fraction: float) -> Column:
    """Return a group's sample size, rounded as in :func:`compute_sample_size`, with a minimum of one row."""
    check_fraction(fraction)
    return greatest(
        lit(1),
        F.round(group_size.cast("decimal(16, 0)") * Decimal(str(fraction))).cast(
            "bigint"
        ),
    )


def check_fraction(fraction: float) -> None:
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")


class ExactSampler:
    """Builds filter conditions on a unique ``key`` that select exact-size samples without replacement."""

    def __init__(
        self,
        df: DataFrame,
        key: str,
        seed: int = DEFAULT_SEED,
        n_rows: int | None = None,
    ):
        self.n_rows = df.count() if n_rows is None else n_rows
        self._keys = df.select(key)
        self._key = key
        self._seed = seed

    def draw(self, n: int) -> Column:
        """Return a filter condition that matches exactly ``n`` rows."""
        return self.draw_each(n, 1)[0]

    def draw_each(self, n: int, n_draws: int) -> list[Column]:
        """Return filter conditions for ``n_draws`` independent samples, sharing a single pass over the keys."""
        return [
            (
                lit(False)
                if cutoff is None
                else ticket(self._key, self._seed, draw_id) <= cutoff
            )
            for draw_id, cutoff in enumerate(self.cutoffs(n, n_draws))
        ]

    def cutoffs(self, n: int, n_draws: int) -> list[int | None]:
        """Return the inclusive hash cutoff for each sample, or ``None`` for an empty sample."""
        if not 0 <= n <= self.n_rows:
            raise InvalidInputError(
                f"cannot draw {n} different rows from {self.n_rows}"
            )
        if n in (0, self.n_rows):
            return [MAX_SAMPLING_HASH if n else None] * n_draws
        hashed_df = with_random_keys(self._keys, self._key, self._seed, range(n_draws))
        cutoff_by_draw = find_cutoffs(hashed_df, ["_draw"], lit(self.n_rows), lit(n))
        return [
            (
                cutoff_by_draw[(draw_id,)]
                if (draw_id,) in cutoff_by_draw
                else self._cutoff_by_sorting(ticket(self._key, self._seed, draw_id), n)
            )
            for draw_id in range(n_draws)
        ]

    def _cutoff_by_sorting(self, hash_col: Column, n: int) -> int:
        """Find the cutoff with a full sort.

        This is the slower fallback for non-uniform hashes, such as in a table already sampled with the same seed.
        """
        ranked_df = with_row_index(
            self._keys.select(hash_col.alias("ticket")), "ticket"
        )
        cutoff, next_hash = sorted(
            row.ticket
            for row in ranked_df.filter(col("row_idx").between(n - 1, n)).collect()
        )
        if cutoff == next_hash:
            raise InvalidInputError(
                f"cannot draw an exact sample, since {self._key} is not unique"
            )
        return cutoff


def sample_n(df: DataFrame, key: str, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement. Raises ``InvalidInputError`` if there are too few."""
    return df.filter(ExactSampler(df, key, seed).draw(n))


def sample_exact_fraction(
    df: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows, rounded half up, uniformly without replacement."""
    sampler = ExactSampler(df, key, seed)
    return df.filter(sampler.draw(compute_sample_size(sampler.n_rows, fraction)))


def sample_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    fraction: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Exactly ``fraction`` of every group, rounded half up but at least one row, with its ``group_size``.

    Groups may be any in number and of any size.
    """
    sample_size = group_sample_size(col("group_size"), fraction)
    bucket_bits = (8 * get_shuffle_partitions(df.sparkSession)).bit_length()
    bucket = shiftright("_ticket", 64 - bucket_bits)
    sampled_df = with_group_position(
        df.withColumn("_ticket", ticket(key, seed)),
        group_cols,
        bucket,
        ["_ticket", key],
        sample_size,
    )
    return sampled_df.drop("_ticket", "group_pos")


def sample_with_replacement(
    df: DataFrame,
    sort_key: SortKey,
    n: int | None = None,
    fraction: float | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly ``n`` rows, or ``fraction`` times the row count, uniformly with replacement.

    The sample may be larger than the input. Each independent draw, identified by ``draw_no``, picks a row index that
    is then joined back to the input.
    """
    if (n is None) == (fraction is None) or (n is not None and n < 0):
        raise ValueError(
            "give either a number of draws or a fraction, and not a negative one"
        )
    ranges = KeyRanges(df, sort_key)
    n = compute_sample_size(ranges.n_rows, fraction) if n is None else n
    if n and not ranges.n_rows:
        raise EmptyInputError("cannot draw from a table without rows")
    position = pmod(ticket("draw_no", seed), lit(max(1, ranges.n_rows)))
    draws_df = df.sparkSession.range(n).toDF("draw_no").withColumn("_pos", position)
    return ranges.look_up(draws_df, "_pos").drop("_pos")


def with_random_keys(
    df: DataFrame, key: str, seed: int, draw_ids: Sequence[int]
) -> DataFrame:
    """Replicate each row once per draw, adding the draw ID as ``_draw`` and the row's sampling hash as ``_ticket``."""
    exploded_df = df.withColumn(
        "_draw", explode(typed_literal(list(draw_ids), "array<int>"))
    )
    return exploded_df.withColumn("_ticket", ticket(key, seed, col("_draw")))


def is_sample_candidate(population_size: Column, sample_size: Column) -> Column:
    """Return a condition that rejects ``_ticket`` hashes too large to be in the sample, assuming uniform hashes."""
    return _expected_rank(population_size) <= sample_size + _rank_margin(sample_size)


def find_cutoffs(
    hashed_df: DataFrame,
    group_cols: Sequence[str],
    population_size: Column,
    sample_size: Column,
) -> dict[tuple, int]:
    """Find the ``sample_size``-th smallest of each group's ``population_size`` hashes, if it is in the expected band.

    Hashes above the band are filtered out, and those below it are only counted. A cutoff is returned only if exactly
    ``sample_size`` hashes are at or below it, so a sample never has the wrong size.
    """
    hash_in_band = when(
        _expected_rank(population_size) >= sample_size - _rank_margin(sample_size),
        col("_ticket"),
    )
    candidates_df = hashed_df.filter(is_sample_candidate(population_size, sample_size))
    counts_df = candidates_df.groupBy(
        *group_cols, sample_size.alias("_quota"), hash_in_band.alias("_cutoff")
    ).count()
    rank = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(asc_nulls_first("_cutoff"))
    )
    cutoffs_df = counts_df.withColumn("_rank", rank).filter(
        "_rank = _quota AND _cutoff IS NOT NULL"
    )
    return {
        tuple(row[:-1]): row[-1]
        for row in cutoffs_df.select(*group_cols, "_cutoff").collect()
    }


def _expected_rank(population_size: Column) -> Column:
    return (col("_ticket") * 2.0**-64 + 0.5) * population_size


def _rank_margin(sample_size: Column) -> Column:
    """Return the margin around the cutoff's expected rank, exceeded with probability below 1e-21 (Chernoff bound)."""
    return 10 * sqrt(sample_size) + 100
