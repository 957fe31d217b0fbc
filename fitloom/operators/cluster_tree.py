"""Bisecting k-means: recursively split the points in two to build a hierarchy of clusters.

Node 1 is the root, and node ``i`` has children ``2i`` and ``2i + 1``. Points are assigned by traversing the tree from
the root, so no assignments are stored, and all nodes of a level share the same passes over the cached points.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col

from fitloom.errors import ModelTooLargeError
from fitloom.functions.matrices import squared_distances, sum_by_label, to_matrix
from fitloom.operators.folds import aggregate_rows
from fitloom.operators.point_sets import PointSet, cached_points
from fitloom.operators.side_tables import rows_per_page
from fitloom.sources.small_tables import create_arrow_table, create_small_dataframe

NODES_SCHEMA = "node_id bigint, center array<double>, n_points bigint, inertia double"

_LEAVES_SCHEMA = f"{NODES_SCHEMA}, starts array<array<double>>"


@dataclass(frozen=True)
class _Splits:
    """For each node, whether it is split and the center used to route points between it and its sibling."""

    is_split: np.ndarray
    centers: np.ndarray

    def leaves(self, points: np.ndarray) -> np.ndarray:
        node_ids = np.ones(len(points), np.int64)
        while len(indices := np.flatnonzero(self.is_split[node_ids])):
            left, active_points = 2 * node_ids[indices], points[indices]
            left_dist, right_dist = (
                squared_distances(active_points, self.centers[child])
                for child in (left, left + 1)
            )
            node_ids[indices] = left + (right_dist < left_dist)
        return node_ids


@dataclass(frozen=True)
class ClusterTree:
    """A fitted tree: one ``NODES_SCHEMA`` row per node, and the splits that route points to them."""

    nodes: list[tuple]
    splits: _Splits

    @classmethod
    def grow(
        cls, points: DataFrame, key: str, width: int, depth: int, n_rounds: int
    ) -> ClusterTree:
        """Bisect validated points up to ``depth`` levels, running ``n_rounds`` of k-means at each node.

        A node's left child is initialized at its point with the lowest integer ``key``, and its right child at the
        lowest-keyed point with different features. A node whose points are all identical is not split. Each child
        holds the points assigned to it in the final round, with ties going to the left child.
        """
        if depth < 0 or n_rounds < 1:
            raise ValueError(
                "a tree needs a depth of 0 or more, and at least one round"
            )
        n_slots = 2 ** (depth + 1)
        if n_slots > rows_per_page(width):
            raise ModelTooLargeError(
                f"a tree of depth {depth} is beyond the size bound for models"
            )
        splits = _Splits(np.zeros(n_slots, bool), np.zeros((n_slots, width)))
        nodes = []
        with cached_points(
            points.select(col(key).alias("key"), "features"), width
        ) as point_set:
            for level in range(depth + 1):
                level_nodes = [
                    node
                    for node in _describe_leaves(point_set, splits)
                    if node.node_id >= 2**level
                ]
                nodes += [node[:-1] for node in level_nodes]
                splittable = [
                    node
                    for node in level_nodes
                    if level < depth and len(node.starts) == 2
                ]
                if not splittable:
                    break
                for node in splittable:
                    splits.is_split[node.node_id] = True
                    splits.centers[2 * node.node_id :][:2] = node.starts
                # The final round only assigns points, which _describe_leaves does at the next level.
                for _ in range(n_rounds - 1):
                    _update_centers(point_set, splits, first_node=2 ** (level + 1))
        return cls(nodes, splits)

    @property
    def n_points(self) -> int:
        return self.nodes[0][2] if self.nodes else 0

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``node_id`` with its mean (``center``), ``n_points``, ``inertia`` and ``is_leaf``."""
        rows = [(*node, not self.splits.is_split[node[0]]) for node in self.nodes]
        return create_small_dataframe(spark, rows, f"{NODES_SCHEMA}, is_leaf boolean")

    def with_leaves(self, points: DataFrame) -> DataFrame:
        """Add the ``node_id`` of each validated point's leaf."""
        splits = self.splits

        @arrow_udf("bigint")
        def find_leaf(vectors: pa.Array) -> pa.Array:
            return pa.array(splits.leaves(to_matrix(vectors, splits.centers.shape[1])))

        return points.withColumn("node_id", find_leaf("features"))


class _NodeSummary(NamedTuple):
    """A partial aggregate of a node's points, including the keys and features of the first two distinct points."""

    mean: np.ndarray
    n_points: int
    inertia: float
    start_keys: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, points: np.ndarray) -> _NodeSummary:
        mean = points[0] + (points - points[0]).mean(axis=0)
        return cls(
            mean,
            len(points),
            squared_distances(points, mean).sum(),
            *_first_two_distinct(keys, points),
        )

    def merge(self, other: _NodeSummary) -> _NodeSummary:
        n_points = self.n_points + other.n_points
        delta = other.mean - self.mean
        weight = other.n_points / n_points
        inertia = (
            self.inertia + other.inertia + self.n_points * weight * (delta @ delta)
        )
        starts = _first_two_distinct(
            np.append(self.start_keys, other.start_keys),
            np.vstack([self.starts, other.starts]),
        )
        return _NodeSummary(self.mean + delta * weight, n_points, inertia, *starts)


def _first_two_distinct(
    keys: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = [keys.argmin()]
    if len(candidates := np.flatnonzero((points != points[indices[0]]).any(axis=1))):
        indices.append(candidates[keys[candidates].argmin()])
    return keys[indices], points[indices]


def _describe_leaves(points: PointSet, splits: _Splits) -> list[Row]:
    """Return one ``_LEAVES_SCHEMA`` row per non-empty leaf."""
    width = points.width
    schema = create_arrow_table([], _LEAVES_SCHEMA).schema

    def merge(
        acc: dict[int, _NodeSummary], other: dict[int, _NodeSummary]
    ) -> dict[int, _NodeSummary]:
        return acc | {
            node: acc[node].merge(summary) if node in acc else summary
            for node, summary in other.items()
        }

    def accumulate(
        acc: dict[int, _NodeSummary], batch: pa.RecordBatch
    ) -> dict[int, _NodeSummary]:
        keys = batch["key"].to_numpy()
        matrix = to_matrix(batch["features"], width)
        leaf_ids = splits.leaves(matrix)
        order = np.argsort(leaf_ids)
        groups = np.split(order, np.flatnonzero(np.diff(leaf_ids[order])) + 1)
        return merge(
            acc,
            {
                int(leaf_ids[rows[0]]): _NodeSummary.of(keys[rows], matrix[rows])
                for rows in groups
            },
        )

    def finalize(acc: dict[int, _NodeSummary]) -> pa.RecordBatch:
        rows = (
            (node, *summary[:3], summary.starts.tolist())
            for node, summary in sorted(acc.items())
        )
        return pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )

    return aggregate_rows(
        points.frame, {}, accumulate, merge, finalize, _LEAVES_SCHEMA
    ).collect()


def _update_centers(points: PointSet, splits: _Splits, first_node: int) -> None:
    """Set the center of each non-empty node from ``first_node`` onward to the mean of its points."""

    def sum_by_leaf(block: np.ndarray) -> np.ndarray:
        return sum_by_label(
            np.insert(block, 0, 1.0, axis=1), splits.leaves(block), len(splits.centers)
        )

    sums = points.add_up(sum_by_leaf, (len(splits.centers), 1 + points.width))
    non_empty_ids = first_node + np.flatnonzero(sums[first_node:, 0])
    splits.centers[non_empty_ids] = sums[non_empty_ids, 1:] / sums[non_empty_ids, :1]
