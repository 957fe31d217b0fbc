"""Distributed connected components over an edge table."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from fitloom.llm.joins import salted_join
from fitloom.workspace import RollingScratchTable, materialize

EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(edges: DataFrame, edges_per_task: int = 1 << 20) -> DataFrame:
    """Map each ``node`` to its ``component_id``, the smallest node in its component. That root node itself is omitted.

    ``edges`` has the columns ``node`` and ``parent``; edge direction, duplicate edges and self-loops are ignored.

    In each iteration, tasks contract their local edges into stars, then pointer jumping moves every edge to its
    grandparent. This alternates the two star operations of Kiveris et al. (2014), so the iteration count is logarithmic
    in the component size. The latest iteration is materialized. Once the edges fit in one task, it finishes the job.
    """
    forest = materialize(
        _contract_to_stars(edges.select("node", "parent"), edges_per_task)
    )
    stars_scratch = RollingScratchTable()
    labels_scratch = RollingScratchTable()
    joined_scratch = RollingScratchTable()
    while (n_edges := forest.count()) > edges_per_task:
        by_node = forest.repartition(
            math.ceil(2 * n_edges / edges_per_task), "node"
        ).sortWithinPartitions("node")
        stars = stars_scratch.store(_contract_to_stars(by_node, edges_per_task))
        has_multiple_parents = (F.min("parent") != F.max("parent")).alias("torn")
        labels = labels_scratch.store(
            stars.groupBy("node").agg(
                F.min("parent").alias("component_id"), has_multiple_parents
            )
        )
        grandparents = labels.select(
            col("node").alias("parent"), col("component_id").alias("grandparent")
        )
        joined = joined_scratch.store(
            salted_join(stars, grandparents, "parent", "node", "left")
        )
        if (
            labels.filter("torn").isEmpty()
            and joined.filter(col("grandparent").isNotNull()).isEmpty()
        ):
            return labels.drop("torn")
        forest = joined.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
    return materialize(
        _contract_to_stars(forest.coalesce(1), edges_per_task)
    ).withColumnRenamed("parent", "component_id")


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same components, linking each node to the smallest node in its component."""
    node_ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = min_reachable_nodes(
        endpoints[: len(src)], endpoints[len(src) :], len(node_ids)
    )
    has_parent = roots != np.arange(len(node_ids))
    return pa.record_batch(
        {"node": node_ids[has_parent], "parent": node_ids[roots[has_parent]]}
    )


def min_reachable_nodes(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest reachable node for each node from 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots


def _contract_to_stars(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        return build_star_edges(table["node"].to_numpy(), table["parent"].to_numpy())

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += len(batch)
            if n_buffered >= edges_per_chunk:
                yield contract_chunk(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield contract_chunk(buffer)

    return edges.mapInArrow(contract_partition, EDGE_SCHEMA)
