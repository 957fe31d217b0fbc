"""Point caching for iterative k-means, and the pass that assigns each point and aggregates by cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from fitloom.errors import ModelTooLargeError
from fitloom.functions.matrices import (
    nearest_center_indices,
    squared_distances,
    sum_by_label,
    to_matrix,
    to_vectors,
)
from fitloom.functions.runs import binary_column, raw_bytes
from fitloom.operators import side_tables
from fitloom.operators.centers import InMemoryCenters
from fitloom.operators.folds import vector_sum
from fitloom.workspace import cached, estimate_small_table_partitions

# Large enough to amortize per-row overhead, and small enough to keep an Arrow batch within a few megabytes.
_PACKED_VALUES = 64
# Small enough for a block and its intermediate results to fit in the CPU cache.
_BLOCK_VALUES = 1 << 15
# Number of ClusterStats fields that precede ``totals``.
_N_METRICS = 4


class ClusterStats(NamedTuple):
    """Per-cluster statistics from one pass, in the same order as the centers.

    ``distance`` and ``inertia`` are the sums of the distances and squared distances from a cluster's points to its
    center. ``totals`` is the element-wise sum of those points.
    """

    n_points: np.ndarray
    n_moved: np.ndarray
    distance: np.ndarray
    inertia: np.ndarray
    totals: np.ndarray


@dataclass(frozen=True)
class PointSet:
    """Validated points cached in Spark, either one per row in ``features`` or several per row as ``packed`` bytes."""

    frame: DataFrame
    width: int
    n_points: int
    # Maximum number of tasks per pass. Only set for small datasets.
    n_tasks: int | None

    def tally(
        self,
        centers: InMemoryCenters,
        previous: InMemoryCenters | None = None,
        where: Column | None = None,
    ) -> ClusterStats:
        """Assign each point to its nearest center and sum the points and their distances by cluster.

        ``n_moved`` counts the points assigned to a different cluster under the ``previous`` centers, or all points if
        there are no previous centers. Recomputing those assignments is cheaper than storing one per point. ``where``
        filters the points and requires that they are not packed.
        """
        return self.tally_each([centers], previous, where)[0]

    def tally_each(
        self,
        center_sets: Sequence[InMemoryCenters],
        previous: InMemoryCenters | None = None,
        where: Column | None = None,
    ) -> list[ClusterStats]:
        """Compute :meth:`tally` for several independent sets of centers in a single pass."""
        shape = (sum(map(len, center_sets)), _N_METRICS + self.width)
        if shape[0] * self.width > side_tables.MAX_MODEL_VALUES:
            raise ModelTooLargeError(
                f"{shape[0]} centers hold more than {side_tables.MAX_MODEL_VALUES} values"
            )
        models = [
            (centers.ids, centers.coordinates)
            for centers in center_sets
            if len(centers)
        ]
        prev_model = (previous.ids, previous.coordinates) if previous else None
        sums = self.add_up(
            lambda block: np.vstack(
                [_block_sums(block, *model, prev_model) for model in models]
            ),
            shape,
            where,
        )
        return [
            ClusterStats(
                stats[:, 0].astype(np.int64),
                stats[:, 1].astype(np.int64),
                stats[:, 2],
                stats[:, 3],
                stats[:, _N_METRICS:],
            )
            for stats in np.split(
                sums, np.cumsum([len(centers) for centers in center_sets])
            )[:-1]
        ]

    def add_up(
        self,
        aggregate_block: Callable[[np.ndarray], np.ndarray],
        shape: tuple[int, int],
        where: Column | None = None,
    ) -> np.ndarray:
        """Sum a model-sized matrix over all blocks of points in one pass. Its first column must hold point counts."""
        sums = np.zeros(shape)
        if shape[0]:
            sums_df = _compute_partition_sums(
                self.frame if where is None else self.frame.filter(where),
                self.width,
                aggregate_block,
                shape,
            )
            # With few tasks, partial sums are merged on the driver to avoid a shuffle in every pass.
            if (
                self.n_tasks is None
                or self.n_tasks * sums.size > side_tables.MAX_CONSTANT_VALUES
            ):
                sums_df = vector_sum(sums_df, "sums", shape[1], ["place"]).select(
                    "place", "total"
                )
            for row_idx, partial_sum in sums_df.collect():
                sums[row_idx] += partial_sum
        return sums


@contextmanager
def packed_points(points: DataFrame, width: int) -> Iterator[PointSet]:
    """Cache only the coordinates, as raw bytes that can be copied into NumPy without per-value conversion."""
    bytes_per_point = 8 * max(1, width)
    points_per_row = max(1, 8 * _PACKED_VALUES // bytes_per_point)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.append(np.arange(0, len(batch), points_per_row), len(batch))
            yield pa.record_batch(
                {
                    "packed": binary_column(
                        to_matrix(batch.column(0), width).ravel(), width * offsets
                    )
                }
            )

    with cached(
        points.select("features").mapInArrow(pack_batches, "packed binary")
    ) as cached_df:
        yield _build_point_set(
            cached_df, width, expr(f"length(packed) div {bytes_per_point}")
        )


@contextmanager
def cached_points(
    points: DataFrame, width: int, parted_by: str | None = None
) -> Iterator[PointSet]:
    """Cache points with all their columns.

    If ``parted_by`` is given, each partition is sorted by that column. Passes that filter on one of its values can
    then skip the other cached batches using column statistics.
    """
    with cached(
        points.sortWithinPartitions(parted_by) if parted_by else points
    ) as cached_df:
        yield _build_point_set(cached_df, width, lit(1))


def _build_point_set(df: DataFrame, width: int, points_per_row: Column) -> PointSet:
    ((n_points,),) = df.agg(coalesce(F.sum(points_per_row), lit(0))).collect()
    n_tasks = estimate_small_table_partitions(n_points * width)
    return PointSet(df.coalesce(n_tasks) if n_tasks else df, width, n_points, n_tasks)


def _compute_partition_sums(
    points: DataFrame, width: int, aggregate_block: Callable, shape: tuple[int, int]
) -> DataFrame:
    """Compute each partition's ``sums`` matrix and emit the rows with a nonzero point count, indexed by ``place``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for block in _to_point_blocks(batch.column(0), width):
                sums += aggregate_block(block)
        nonempty_indices = np.flatnonzero(sums[:, 0])
        yield pa.record_batch(
            {"place": nonempty_indices, "sums": to_vectors(sums[nonempty_indices])}
        )

    input_col = "features" if "features" in points.columns else "packed"
    return points.select(input_col).mapInArrow(
        sum_partition, "place bigint, sums array<double>"
    )


def _to_point_blocks(column: pa.Array, width: int) -> list[np.ndarray]:
    """Split a ``features`` or ``packed`` column into small matrices of points."""
    if column.type in (pa.binary(), pa.large_binary()):
        matrix = np.frombuffer(raw_bytes(column)[0]).reshape(-1, width)
    else:
        matrix = to_matrix(column, width)
    block_size = max(1, _BLOCK_VALUES // width)
    return [
        matrix[start : start + block_size]
        for start in range(0, len(matrix), block_size)
    ]


def _block_sums(
    block: np.ndarray, ids: np.ndarray, centers: np.ndarray, prev_model: tuple | None
) -> np.ndarray:
    """Return a matrix with one row per center and the ``ClusterStats`` fields as columns."""
    labels = nearest_center_indices(block, centers)
    sq_distances = squared_distances(block, centers[labels])
    is_reassigned = (
        ids[labels] != prev_model[0][nearest_center_indices(block, prev_model[1])]
        if prev_model
        else None
    )
    metrics = [
        np.bincount(labels, weights, len(ids))
        for weights in (None, is_reassigned, np.sqrt(sq_distances), sq_distances)
    ]
    return np.column_stack([*metrics, sum_by_label(block, labels, len(ids))])
