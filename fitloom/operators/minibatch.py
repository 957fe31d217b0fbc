"""Mini-batch sampling for data grouped into blocks.

If there are enough blocks, a batch is an exact fraction of the blocks, each taken whole. With too few blocks, the
sample size could round to zero, so the batch takes an exact fraction of the rows in each block instead.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    count,
    get,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
)

from fitloom.errors import EmptyInputError, InvalidInputError
from fitloom.functions.constants import typed_literal
from fitloom.functions.tickets import (
    MAX_SAMPLING_HASH,
    ticket,
    sampling_hash_sql,
    compute_sampling_hashes,
)
from fitloom.operators import side_tables
from fitloom.operators.blocks import (
    count_blocks,
    assign_blocks,
    is_valid_block,
    unpack_blocks,
)
from fitloom.operators.key_ranges import KeyRanges, SortKey
from fitloom.operators.moments import Selector
from fitloom.operators.sampling import (
    DEFAULT_SEED,
    ExactSampler,
    check_fraction,
    find_cutoffs,
    group_sample_size,
    compute_sample_size,
    with_random_keys,
)
from fitloom.workspace import materialize


def samples_whole_blocks(n_blocks: int, fraction: float) -> bool:
    """Return whether ``fraction`` of the blocks amounts to at least one block."""
    check_fraction(fraction)
    return n_blocks >= 1 / fraction


def minibatch(
    blocks: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one mini-batch of packed blocks, with the columns ``key``, ``targets`` and ``features``.

    Block sampling returns blocks unchanged. Row sampling preserves the row order within each block and drops blocks
    whose ``targets`` and ``features`` arrays do not match, since they have no rows to sample.
    """
    blocks = blocks.select(key, "targets", "features")
    sampler = ExactSampler(blocks, key, seed)
    if samples_whole_blocks(sampler.n_rows, fraction):
        return blocks.filter(
            sampler.draw(compute_sample_size(sampler.n_rows, fraction))
        )

    hashed_positions = transform(
        "targets", lambda _, pos: struct(ticket(key, seed, pos), pos.alias("place"))
    )
    positions = sort_array(
        F.slice(
            sort_array(hashed_positions)["place"],
            1,
            group_sample_size(array_size("targets"), fraction),
        )
    )

    def take_sampled(column: str) -> Column:
        return transform("_places", lambda pos: get(column, pos)).alias(column)

    return (
        blocks.filter(is_valid_block())
        .withColumn("_places", positions)
        .select(key, take_sampled("targets"), take_sampled("features"))
    )


class Batches(ABC):
    """Examples grouped into blocks, with a new mini-batch for each step from 1. Step 0 is the full dataset.

    ``rows`` holds the examples with their ``block_no``. When sampling rows rather than whole blocks, it also has a
    unique ``row_idx``, which identifies the block when taken modulo the block count. A step's sample depends only on
    these IDs, so the hash cutoffs for many steps are computed together. Selecting a batch is then just a filter.
    """

    rows: DataFrame

    def __init__(self, n_rows: int, n_blocks: int, fraction: float, seed: int):
        self.n_rows = n_rows
        self.n_blocks = n_blocks
        self.whole_blocks = samples_whole_blocks(n_blocks, fraction)
        self._fraction = fraction
        self._seed = seed
        # Either sample blocks from a single stratum, or sample rows stratified by block.
        self._unit, self._n_lotteries = (
            ("block_no", 1) if self.whole_blocks else ("row_idx", n_blocks)
        )
        self._cutoffs = {0: [MAX_SAMPLING_HASH] * self._n_lotteries}

    @property
    def steps_per_pass(self) -> int:
        """The number of steps whose sampling cutoffs fit in one query plan."""
        return max(1, side_tables.MAX_CONSTANT_VALUES // (1 + self._n_lotteries))

    def settle(self, steps: Sequence[int]) -> None:
        """Compute and cache any missing sampling cutoffs for ``steps`` in one Spark query."""
        steps = sorted(set(steps) - self._cutoffs.keys())
        if not steps:
            return
        sizes = [self.n_blocks] if self.whole_blocks else self._block_sizes()
        stratum_size, sample_size = (
            get(typed_literal(counts, "array<bigint>"), "_lottery")
            for counts in (sizes, self._quotas(sizes))
        )
        hashed_df = with_random_keys(
            self._units().withColumn("_lottery", self._lottery()),
            self._unit,
            self._seed,
            steps,
        )
        cutoffs = find_cutoffs(
            hashed_df, ["_draw", "_lottery"], stratum_size, sample_size
        )
        if len(cutoffs) < len(steps) * self._n_lotteries:
            raise InvalidInputError(
                "cannot draw exact mini-batches, since the blocks have no unique key"
            )
        for step in steps:
            self._cutoffs[step] = [
                cutoffs[step, stratum] for stratum in range(self._n_lotteries)
            ]

    def select(self, steps: Sequence[int]) -> DataFrame:
        """Return each row once for every step in ``steps`` that samples it, with a ``step`` column."""
        return self._drawn(self.rows, steps)

    def condition(self, step: int) -> str:
        """Return a SQL predicate that selects a step's batch from the rows, or from the blocks if sampled whole.

        This uses a SQL string because building Columns and compiling code would take longer than a small step itself.
        Step-specific values are wrapped in arrays, which Spark does not inline into the generated code.
        """
        self.settle([step])
        stratum_sql = f"{self._unit} % {self._n_lotteries}"
        cutoffs_sql = ", ".join(f"{n}L" for n in self._cutoffs[step])
        step_sql = f"array_repeat({step}L, {self._n_lotteries})[{stratum_sql}]"
        return f"{sampling_hash_sql(self._unit, self._seed, step_sql)} <= array({cutoffs_sql})[{stratum_sql}]"

    def selector(self, steps: Sequence[int]) -> Selector:
        """Return a selector for the same batches as :meth:`select`, so tasks need not copy their rows for each step."""
        self.settle(steps)
        cutoffs_by_step = {step: np.array(self._cutoffs[step]) for step in steps}
        unit_col = self._unit
        seed = self._seed
        n_strata = self._n_lotteries

        def select(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            unit_ids = batch[unit_col].to_numpy()
            strata = unit_ids % n_strata
            for step, cutoffs in cutoffs_by_step.items():
                yield step, np.flatnonzero(
                    compute_sampling_hashes(unit_ids, seed, step) <= cutoffs[strata]
                )

        return select

    @abstractmethod
    def _units(self) -> DataFrame:
        """Return the IDs of all sampling units, either blocks or rows."""

    @abstractmethod
    def _block_sizes(self) -> list[int]:
        """Return the row count of each block. Only called when there are too few blocks to sample them whole."""

    def _drawn(self, units_df: DataFrame, steps: Sequence[int]) -> DataFrame:
        self.settle(steps)
        step_cutoffs = [
            {"step": step, "_cutoffs": self._cutoffs[step]} for step in steps
        ]
        exploded_df = units_df.select(
            "*",
            inline(
                typed_literal(
                    step_cutoffs, "array<struct<step: int, _cutoffs: array<bigint>>>"
                )
            ),
        )
        is_sampled = ticket(self._unit, self._seed, col("step")) <= get(
            "_cutoffs", self._lottery()
        )
        return exploded_df.filter(is_sampled).drop("_cutoffs")

    def _lottery(self) -> Column:
        return (
            lit(0)
            if self._n_lotteries <= 1
            else pmod("row_idx", lit(self._n_lotteries)).cast("int")
        )

    def _quotas(self, sizes: Sequence[int]) -> list[int]:
        return [max(1, compute_sample_size(size, self._fraction)) for size in sizes]


class MiniBatches(Batches):
    """Indexed rows assigned round-robin to blocks. Sampling cutoffs are computed without scanning the rows."""

    def __init__(
        self,
        indexed_df: DataFrame,
        n_rows: int,
        n_blocks: int,
        fraction: float,
        seed: int = DEFAULT_SEED,
    ):
        super().__init__(n_rows, min(n_blocks, n_rows), fraction, seed)
        self.rows = assign_blocks(indexed_df, n_blocks)

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        order: SortKey,
        block_size: int,
        fraction: float,
        seed: int = DEFAULT_SEED,
    ) -> MiniBatches:
        """Index the examples by a unique sort key and assign them to blocks of at least ``block_size`` rows."""
        ranges = KeyRanges(examples, order)
        if not ranges.n_rows:
            raise EmptyInputError("there is no usable example")
        indexed_df = ranges.numbered().select("row_idx", "target", "features")
        return cls(
            indexed_df,
            ranges.n_rows,
            count_blocks(ranges.n_rows, block_size),
            fraction,
            seed,
        )

    def _units(self) -> DataFrame:
        return self.rows.sparkSession.range(
            self.n_blocks if self.whole_blocks else self.n_rows
        ).toDF(self._unit)

    def _block_sizes(self) -> list[int]:
        return [
            len(range(block_no, self.n_rows, self.n_blocks))
            for block_no in range(self.n_blocks)
        ]


class BlockBatches(Batches):
    """Mini-batches over validated input blocks with a unique integer ``key``. Blocks are never rebuilt or shuffled."""

    def __init__(
        self, blocks: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
    ):
        sized_df = blocks.withColumns(
            {"block_no": col(key).cast("bigint"), "n_rows": array_size("targets")}
        )
        # Materialize so that neither sampling nor losing a cached partition reruns the validation.
        self.blocks = materialize(
            sized_df.filter("n_rows > 0").select(
                "block_no", "n_rows", "targets", "features"
            )
        )
        ((n_blocks, n_rows),) = self.blocks.selectExpr(
            "count(*)", "sum(n_rows)"
        ).collect()
        if not n_blocks:
            raise EmptyInputError("there is no usable block")
        super().__init__(n_rows, n_blocks, fraction, seed)
        self.rows = unpack_blocks(self.blocks.drop("n_rows"))
        if not self.whole_blocks:
            # Safe to collect: there are fewer than 1 / fraction blocks.
            self._sizes = dict(
                sorted(self.blocks.select("block_no", "n_rows").collect())
            )
            rank = (
                array_position(
                    typed_literal(list(self._sizes), "array<bigint>"), col("block_no")
                )
                - 1
            )
            self.rows = self.rows.withColumn(
                "row_idx", col("row_no").cast("bigint") * n_blocks + rank
            )

    def batch_sizes(self, steps: Sequence[int]) -> list[tuple[int, int]]:
        """Return the block count and example count of the batch for each step in ``steps``."""
        if not self.whole_blocks:
            n_sampled = sum(self._quotas(self._block_sizes()))
            return [
                (self.n_blocks, n_sampled if step else self.n_rows) for step in steps
            ]
        sizes = {}
        for start in range(0, len(steps), self.steps_per_pass):
            sampled_df = self._drawn(
                self.blocks, steps[start : start + self.steps_per_pass]
            )
            sizes |= {
                row.step: row[1:]
                for row in sampled_df.groupBy("step")
                .agg(count("*"), F.sum("n_rows"))
                .collect()
            }
        return [sizes[step] for step in steps]

    def _units(self) -> DataFrame:
        return (self.blocks if self.whole_blocks else self.rows).select(self._unit)

    def _block_sizes(self) -> list[int]:
        return list(self._sizes.values())
