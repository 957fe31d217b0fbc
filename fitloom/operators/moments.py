"""Sufficient statistics for the squared error, stored as compact QR factors.

With ``Z = (features, target)`` and ``v = (weights, -1)``, the residuals are ``Z v``. The triangular factor ``R`` of
``Z = Q R`` has the same second moments, ``R'R = Z'Z``, so it gives the cost and gradient at any weights. Additional
steps, update rules or hyperparameters need no further pass over the data. Factors of disjoint row sets are merged by
stacking them and factorizing again.

Summing ``Z'Z`` directly would lose twice as many digits of precision when the mean is large or the residuals are
small. The factor is as accurate as the original rows.

If factorization would not at least halve the row count, the rows serve as their own factor, so moments never take more
space than the examples they summarize. In a DataFrame they are stored as ``n_rows`` and ``factor`` (row-major doubles).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, LongType, StructType

from fitloom.functions.matrices import to_matrix
from fitloom.functions.runs import (
    binary_column,
    counts_to_offsets,
    raw_bytes,
    element_run_ids,
    positions_in_runs,
)
from fitloom.operators.descent import Measurement, State, UpdateRule
from fitloom.operators.side_tables import collect_model
from fitloom.operators.validation import require_well_formed_examples
from fitloom.workspace import get_partition_count, get_shuffle_partitions

# Maps a batch of examples to (subset ID, row indices) pairs. Indices may repeat.
Selector = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]

# Values below this fraction of a column's norm are treated as rounding error.
NOISE_TOLERANCE = 1e-12

_HELD_VALUES = 1 << 21
_MERGE_FAN_IN = 256


@dataclass(frozen=True)
class Moments:
    """The row count and factor for one group of examples, or for a stack of groups."""

    n_rows: int | np.ndarray
    factor: np.ndarray

    @classmethod
    def unpack(cls, n_rows: int, factor: bytes, width: int) -> Moments:
        """Deserialize moments from their stored column values."""
        return cls(n_rows, np.frombuffer(factor).reshape(-1, width + 1))

    @classmethod
    def unpack_each(cls, batch: pa.RecordBatch, width: int) -> Moments:
        """Deserialize a batch into a stack with one group per row, zero-padding the factors to the same height."""
        heights, rows = _unpack_factors(batch["factor"], width + 1)
        return cls(batch["n_rows"].to_numpy(), _stack_factors(rows, heights))

    def pack(self) -> tuple[int, bytes]:
        """Serialize to the ``n_rows`` and ``factor`` column values."""
        return self.n_rows, self.factor.tobytes()

    def centered(self) -> tuple[np.ndarray, Moments]:
        """Return the means and centered moments of all columns after the leading constant 1.0.

        Columns that vary only within rounding error are treated as constant.
        """
        r_factor = np.linalg.qr(self.factor, "r")
        intercept_row = r_factor[0, 1:]
        centered_factor = r_factor[1:, 1:]
        has_variance = np.abs(centered_factor).max(
            axis=0, initial=0
        ) > NOISE_TOLERANCE * np.abs(intercept_row)
        return intercept_row / r_factor[0, 0], Moments(
            self.n_rows, centered_factor * has_variance
        )

    def measure(self, weights: np.ndarray) -> Measurement:
        """Compute half the mean squared error and the summed gradient ``X'(Xw - y)`` at ``weights``."""
        features = self.factor[..., :-1]
        targets = self.factor[..., -1]
        with np.errstate(all="ignore"):
            residuals = (features @ weights[..., None])[..., 0] - targets
            gradient = (residuals[..., None, :] @ features)[..., 0, :]
            return Measurement(
                self.n_rows,
                np.square(residuals).sum(axis=-1) / (2 * self.n_rows),
                gradient,
            )

    def descend(self, rule: UpdateRule, steps: int) -> np.ndarray:
        """Return the weights after ``steps`` full-batch updates from zero. Divergence yields non-finite weights."""
        state = State.at(np.zeros((*self.factor.shape[:-2], self.factor.shape[-1] - 1)))
        with np.errstate(all="ignore"):
            for _ in range(steps):
                state = rule(state, self.measure(state.weights))
        return state.weights


def packed_size(width: int) -> int:
    """Return the number of values in the square factor for examples with ``width`` features."""
    return (width + 1) ** 2


def empty_moments(width: int) -> Moments:
    return Moments(0, np.zeros((0, width + 1)))


def combined(partials: Sequence[Moments]) -> Moments:
    """Merge the moments of disjoint sets of examples."""
    rows = np.vstack([moments.factor for moments in partials])
    return Moments(
        sum(moments.n_rows for moments in partials),
        np.linalg.qr(rows, "r") if _is_tall(*rows.shape) else rows,
    )


def sum_moments(examples: DataFrame, width: int, key: str) -> DataFrame:
    """Aggregate the moments of validated examples by ``key``. Each task emits one partial aggregate per group."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_by_key(map(to_keyed_moments, batches))

    def to_keyed_moments(batch: pa.RecordBatch) -> _KeyedMoments:
        ones = np.ones(len(batch), np.int64)
        return _KeyedMoments(
            batch.select([key, "_group"]), ones, ones, _rows(batch, width)
        )

    keyed_df = require_well_formed_examples(examples, width).select(
        *dict.fromkeys([key, "features", "target"]), _group(examples, key)
    )
    return merge_moments(
        keyed_df.mapInArrow(aggregate_partition, _schema(examples, key)),
        width,
        key,
        get_partition_count(examples),
    )


def selected_moments(
    examples: DataFrame, width: int, name: str, selector: Selector
) -> DataFrame:
    """Compute the moments of overlapping subsets in one pass, with the subset ID in the column ``name``.

    The number of subsets must be small enough for all their moments to fit in memory.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments_by_id, empty = {}, empty_moments(width)
        for batch in batches:
            rows = _rows(batch, width)
            for subset_id, indices in selector(batch):
                moments_by_id[subset_id] = combined(
                    [
                        moments_by_id.get(subset_id, empty),
                        Moments(len(indices), rows[indices]),
                    ]
                )
        if moments_by_id:
            n_rows, factors = zip(
                *(moments.pack() for moments in moments_by_id.values())
            )
            yield pa.record_batch(
                {name: list(moments_by_id), "n_rows": n_rows, "factor": factors}
            )

    partials_df = require_well_formed_examples(examples, width).mapInArrow(
        aggregate_partition, f"{name} bigint, n_rows bigint, factor binary"
    )
    return merge_moments(partials_df, width, name, get_partition_count(examples))


def merge_moments(
    partials_df: DataFrame, width: int, key: str, n_parts: int
) -> DataFrame:
    """Merge the moments of up to about ``n_parts`` disjoint sets per ``key``, using tree aggregation for many sets."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_by_key(map(to_keyed_moments, batches))

    def to_keyed_moments(batch: pa.RecordBatch) -> _KeyedMoments:
        return _KeyedMoments(
            batch.select([key, "_group"]),
            batch["n_rows"].to_numpy(),
            *_unpack_factors(batch["factor"], width + 1),
        )

    def with_group_key(rows: DataFrame) -> DataFrame:
        return rows.select(key, "n_rows", "factor", _group(rows, key))

    def sort_and_merge(shuffled_df: DataFrame) -> DataFrame:
        return shuffled_df.sortWithinPartitions("_group").mapInArrow(
            merge_partition, _schema(shuffled_df, key)
        )

    while n_parts > _MERGE_FAN_IN:
        n_parts = -(-n_parts // _MERGE_FAN_IN)
        salt = pmod(xxhash64("factor", spark_partition_id()), lit(n_parts))
        partials_df = sort_and_merge(
            with_group_key(partials_df).repartition(
                max(n_parts, get_shuffle_partitions(partials_df.sparkSession)),
                "_group",
                salt,
            )
        )
    return sort_and_merge(with_group_key(partials_df).repartition("_group"))


def collect_moments(moments: DataFrame, width: int, key: str) -> dict:
    """Collect a small table of moments to the driver as a dict keyed by the ``key`` column."""
    rows = collect_model(moments, packed_size(width))
    return {row[key]: Moments.unpack(row.n_rows, row.factor, width) for row in rows}


def total_moments(examples: DataFrame, width: int) -> Moments:
    """Compute the moments of an entire table of validated examples."""
    rows = sum_moments(examples.withColumn("_all", lit(0)), width, "_all").collect()
    return next(
        (Moments.unpack(row.n_rows, row.factor, width) for row in rows),
        empty_moments(width),
    )


class _KeyedMoments(NamedTuple):
    """Per-group moments within a task: the keys, example counts, factor heights and concatenated factor rows."""

    keys: pa.RecordBatch
    n_rows: np.ndarray
    heights: np.ndarray
    rows: np.ndarray

    @classmethod
    def merge(cls, partials: Sequence[_KeyedMoments]) -> _KeyedMoments:
        """Merge partial moments into one group per key, in order of first appearance."""
        key_batches, *arrays = zip(*partials)
        keys, (n_rows, heights, rows) = pa.concat_batches(key_batches), map(
            np.concatenate, arrays
        )
        group_ids = (
            keys["_group"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        first_indices = np.unique(group_ids, return_index=True)[1]
        row_group_ids = np.repeat(group_ids, heights)
        factors = _factorize_segments(
            rows[np.argsort(row_group_ids, kind="stable")], np.bincount(row_group_ids)
        )
        return cls(
            keys.take(first_indices),
            np.bincount(group_ids, n_rows).astype(np.int64),
            *factors,
        )

    def split_off_last(self) -> tuple[_KeyedMoments, _KeyedMoments]:
        leading_rows, last_rows = np.split(self.rows, [-self.heights[-1]])
        return _KeyedMoments(
            *(field[:-1] for field in self[:3]), leading_rows
        ), _KeyedMoments(*(field[-1:] for field in self[:3]), last_rows)

    def pack(self) -> pa.RecordBatch:
        factors = binary_column(
            self.rows.ravel(), self.rows.shape[1] * counts_to_offsets(self.heights)
        )
        batch = self.keys.drop_columns("_group").append_column(
            "n_rows", pa.array(self.n_rows)
        )
        return batch.append_column("factor", factors)


def _merge_by_key(partials: Iterable[_KeyedMoments]) -> Iterator[pa.RecordBatch]:
    """Merge partial moments by key in bounded memory. If the input is sorted by key, each key is emitted once."""
    buffer, n_values = [], 0
    for moments in partials:
        buffer.append(moments)
        n_values += moments.rows.size
        if n_values > _HELD_VALUES:
            merged = _KeyedMoments.merge(buffer)
            if merged.rows.size > _HELD_VALUES:
                completed, merged = merged.split_off_last()
                yield completed.pack()
            buffer, n_values = [merged], 0
    if buffer:
        yield _KeyedMoments.merge(buffer).pack()


def _factorize_segments(
    rows: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the factor heights and factor rows of consecutive segments, batching segments of similar size."""
    n_cols = rows.shape[1]
    starts = counts_to_offsets(sizes)[:-1]
    is_tall = _is_tall(sizes, n_cols)
    size_buckets = np.frexp(sizes)[1]
    heights = np.where(is_tall, n_cols, sizes)
    factors = rows[positions_in_runs(heights, starts)]
    factor_starts = counts_to_offsets(heights)
    for bucket in np.unique(size_buckets[is_tall]):
        segments = np.flatnonzero(is_tall & (size_buckets == bucket))
        stack = _stack_factors(
            rows[positions_in_runs(sizes[segments], starts[segments])], sizes[segments]
        )
        factors[positions_in_runs(heights[segments], factor_starts[segments])] = (
            np.linalg.qr(stack, "r").reshape(-1, n_cols)
        )
    return heights, factors


def _is_tall(height: int | np.ndarray, n_cols: int) -> bool | np.ndarray:
    return height > 2 * n_cols


def _stack_factors(rows: np.ndarray, heights: np.ndarray) -> np.ndarray:
    stack = np.zeros((len(heights), heights.max(), rows.shape[1]))
    stack[element_run_ids(heights), positions_in_runs(heights)] = rows
    return stack


def _unpack_factors(factors: pa.Array, n_cols: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = raw_bytes(factors)
    return np.diff(offsets) // (8 * n_cols), np.frombuffer(data).reshape(-1, n_cols)


def _rows(examples: pa.RecordBatch, width: int) -> np.ndarray:
    return np.column_stack(
        [to_matrix(examples["features"], width), examples["target"].to_numpy()]
    )


def _group(df: DataFrame, key: str) -> Column:
    """Return a grouping key, serializing nested values to JSON because Arrow cannot compare them."""
    is_nested = not isinstance(df.schema[key].dataType, AtomicType)
    timestamp_formats = dict.fromkeys(
        ["timestampFormat", "timestampNTZFormat"], "yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    return (
        to_json(struct(key), {"timeZone": "UTC", **timestamp_formats})
        if is_nested
        else col(key)
    ).alias("_group")


def _schema(df: DataFrame, key: str) -> StructType:
    return (
        StructType([df.schema[key]])
        .add("n_rows", LongType())
        .add("factor", BinaryType())
    )
