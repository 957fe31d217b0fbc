"""Near-duplicate embedding detection: vectors that share a lattice cell are compared by exact cosine similarity.

Only sketches are shuffled by cell. They prune nearly all pairs without false negatives. The remaining candidates form
small groups, and only their full vectors are fetched and compared.

Pairs are never materialized as rows. Members are compared by matrix multiplication, with large cells or groups split
into tiles of bounded size. Each tile emits one row per member that has a match in it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    signum,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fitloom.functions.matrices import row_slices, to_matrix
from fitloom.functions.runs import (
    binary_column,
    slices_by_size,
    list_column,
    raw_bytes,
    element_run_ids,
)
from fitloom.functions.tickets import ticket
from fitloom.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    min_reachable_nodes,
)
from fitloom.llm.joins import look_up, salted_join
from fitloom.llm.lattice import LatticeHash
from fitloom.llm.sketches import distance_bound_factors, sketch_vectors
from fitloom.operators.side_tables import broadcast_if_small
from fitloom.workspace import materialize, get_shuffle_partitions

# Sample size for tuning the hash tables. It only affects performance: every vector is still hashed and compared.
_TUNING_SAMPLE_SIZE = 1024
# Number of sketches a tile can hold in place of one full vector.
_SKETCHES_PER_VECTOR = 6
# Small tiles are batched up to this many members so they share one matrix multiplication.
_STACKED_ROWS = 256


def embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    seed: int = 42,
    tile_rows: int = 768,
) -> DataFrame:
    """Return each ``vec_id`` with ``n_links``, ``component_id`` (the smallest reachable id) and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``. A pair at that
    threshold is found with probability ``recall``, and closer pairs with higher probability. Identical vectors are
    always found, and are collapsed into one node until the final join.

    A vector that is null, empty or zero, or contains a null, NaN or infinity, has no links, and vectors of different
    dimensions are never linked. Rows with a null id are dropped, duplicate rows link to each other and are all
    reported, and empty input returns no rows.
    """
    rows = embeddings.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("bigint"),
        "embedding",
        when(_is_valid_embedding(), _embedding_digest()).alias("digest"),
    )
    valid_rows = rows.filter(col("digest").isNotNull())
    sample = _sample_unit_vectors(valid_rows, seed)
    lattice = LatticeHash.tuned(sample, rows.count(), min_cosine, recall, seed)
    by_digest = _hash_embeddings(
        valid_rows, lattice, center=sample.sum(axis=0) / max(1, len(sample))
    ).groupBy("digest")
    first_aggs = (first(name).alias(name) for name in ("sketch", "cells"))
    nodes = materialize(
        by_digest.agg(
            F.min("vec_id").alias("node"), count("*").alias("copies"), *first_aggs
        )
    )

    candidate_groups = _find_candidate_groups(
        nodes, min_cosine, _SKETCHES_PER_VECTOR * tile_rows
    )
    candidates = broadcast_if_small(
        materialize(
            candidate_groups.join(nodes.select("node", "digest", "copies"), "node")
        )
    )
    vectors = (
        valid_rows.withColumnRenamed("vec_id", "node")
        .join(candidates, ["node", "digest"])
        .dropDuplicates(["digest"])
    )
    edges = materialize(
        _find_similarity_edges(
            _build_group_tiles(materialize(vectors), tile_rows), min_cosine
        )
    )

    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    groups = (
        nodes.join(link_counts, "node", "left")
        .join(connected_components(edges), "node", "left")
        .select(
            "digest",
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component_id", "node").alias("component_id"),
        )
    )
    component_id = coalesce("component_id", "vec_id")
    return salted_join(
        rows.drop("embedding"), groups, "digest", "vec_id", "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    # NaN sorts above infinity, so checking the min and max is enough to tell whether all values are finite.
    max_abs = greatest(F.abs(array_min("embedding")), F.abs(array_max("embedding")))
    return (max_abs > 0) & (max_abs < float("inf")) & ~exists("embedding", isnull)


def _embedding_digest() -> Column:
    return struct(
        xxhash64("embedding").alias("high"), xxhash64(lit(1), "embedding").alias("low")
    )


def _units(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = to_matrix(vectors, dim)
    # Scale by the largest absolute value first so the squares do not overflow or underflow.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _sample_unit_vectors(valid_rows: DataFrame, seed: int) -> np.ndarray:
    """Return a bounded uniform sample as unit vectors, keeping only those with the sample's most common dimension."""
    sampled_rows = valid_rows.orderBy(ticket("vec_id", seed), "digest").limit(
        _TUNING_SAMPLE_SIZE
    )
    vectors = sampled_rows.toArrow()["embedding"].combine_chunks()
    dims = vectors.value_lengths().to_numpy()
    dim = int(np.bincount(dims).argmax()) if len(dims) else 1
    return _units(vectors.filter(dims == dim), dim)


def _hash_embeddings(
    valid_rows: DataFrame, lattice: LatticeHash, center: np.ndarray
) -> DataFrame:
    """Replace each row's embedding with its ``sketch`` and lattice ``cells``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims).tolist():
                sub_batch, projection = batch.filter(dims == dim), lattice.projection(
                    dim
                )
                for rows in (
                    sub_batch[chunk]
                    for chunk in row_slices(
                        len(sub_batch), lattice.values_per_vector + dim
                    )
                ):
                    unit_vectors = _units(rows["embedding"], dim)
                    sketches = sketch_vectors(
                        unit_vectors - center if dim == len(center) else unit_vectors
                    )
                    # Offset by the dimension so that vectors of different dimensions get different cells.
                    cells = lattice.cells(unit_vectors, projection) + dim
                    yield pa.record_batch(
                        {
                            "vec_id": rows["vec_id"],
                            "digest": rows["digest"],
                            "sketch": binary_column(
                                sketches.ravel(),
                                np.arange(len(rows) + 1) * sketches.shape[1],
                            ),
                            "cells": list_column(
                                cells.ravel(), np.full(len(rows), lattice.n_cells)
                            ),
                        }
                    )

    schema = "vec_id bigint, digest struct<high: bigint, low: bigint>, sketch binary, cells array<bigint>"
    return valid_rows.mapInArrow(hash_batches, schema)


def _build_tiles(entries: DataFrame, *fields: Column | str) -> DataFrame:
    """Collect one row of ``members`` per multi-member ``cell``, or per pair of its ``n_parts`` blocks."""
    block = pmod(xxhash64("node"), col("n_parts"))
    replicated = entries.withColumn(
        "other", explode(sequence(lit(0), col("n_parts") - 1))
    )
    tile_keys = {
        "low": least(block, "other"),
        "high": greatest(block, "other"),
        "is_whole": col("n_parts") == 1,
    }
    member = struct(
        "node", signum(block - col("other")).cast("int").alias("side"), *fields
    )
    members = replicated.withColumns(tile_keys).select(
        "cell", *tile_keys, member.alias("member")
    )
    by_tile = members.repartition(
        get_shuffle_partitions(entries.sparkSession), "cell", *tile_keys
    ).groupBy("cell", *tile_keys)
    return by_tile.agg(collect_list("member").alias("members")).filter(
        array_size("members") > 1
    )


def _find_candidate_groups(
    nodes: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Return each ``node`` whose sketch is close to another in the same cell, with its candidate groups as ``cells``.

    A group is a connected component of close sketches within a cell. In a cell split into several blocks, all members
    with a candidate match form a single group.
    """
    entries = nodes.select("node", "sketch", explode("cells").alias("cell"))
    block_counts = entries.groupBy("cell").agg(
        ceil(count("*") / tile_rows).alias("n_parts")
    )
    sized_entries = look_up(
        entries, materialize(block_counts.filter("n_parts > 1")), "cell", "node", "left"
    ).fillna({"n_parts": 1})

    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["sketch_bytes"].to_numpy()
            for sub_batch in (
                batch.filter(lengths == length) for length in np.unique(lengths)
            ):
                chunks = slices_by_size(
                    sub_batch["members"].value_lengths().to_numpy(), _STACKED_ROWS
                )
                yield pa.concat_batches(
                    [_screen_tiles(sub_batch[chunk], min_cosine) for chunk in chunks]
                )

    tiles = _build_tiles(sized_entries, "sketch").withColumn(
        "sketch_bytes", expr("length(members[0].sketch)")
    )
    candidates = tiles.mapInArrow(
        screen_batches, "node bigint, cell bigint, root bigint"
    )
    return candidates.groupBy("node").agg(
        collect_set(xxhash64("cell", "root")).alias("cells")
    )


def _screen_tiles(tiles: pa.RecordBatch, min_cosine: float) -> pa.RecordBatch:
    """Return the members that may have a link within their tile, each with its ``cell`` and its group's ``root``."""
    members = tiles["members"].flatten()
    tile_ids = element_run_ids(tiles["members"].value_lengths().to_numpy())
    sketches = raw_bytes(members.field("sketch"))[0].reshape(len(members), -1)
    sides = members.field("side").to_numpy()
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    left_factors, right_factors = distance_bound_factors(
        sketches, math.sqrt(2 - 2 * min_cosine)
    )
    roots = np.arange(len(members))
    right_factors = right_factors[right].T
    for chunk in row_slices(len(left), len(right)):
        flat_indices = np.flatnonzero(left_factors[left[chunk]] @ right_factors >= 0)
        pairs = np.array(
            [left[chunk][flat_indices // len(right)], right[flat_indices % len(right)]]
        )
        roots = min_reachable_nodes(
            *roots[pairs[:, np.equal(*tile_ids[pairs])]], len(members)
        )[roots]
    candidates = np.flatnonzero(np.bincount(roots)[roots] > 1)
    roots *= tiles["is_whole"].to_numpy(zero_copy_only=False)[tile_ids]
    columns = [
        members.field("node").take(candidates),
        tiles["cell"].take(tile_ids[candidates]),
        roots[candidates],
    ]
    return pa.record_batch(columns, ["node", "cell", "root"])


def _build_group_tiles(candidates: DataFrame, tile_rows: int) -> DataFrame:
    """Return the sorted ``members`` of each group tile, with their vectors and the lower-id groups they belong to."""
    entries = candidates.select("node", explode("cells").alias("cell"))
    cells = entries.groupBy("cell").agg(
        count("*").alias("size"), bit_xor(xxhash64("node")).alias("roster")
    )
    # Similar vectors collide in most of their cells, so deduplicate groups by membership and keep the lowest id.
    unique_cells = cells.groupBy("size", "roster").agg(F.min("cell").alias("cell"))
    block_counts = materialize(
        unique_cells.select("cell", ceil(col("size") / tile_rows).alias("n_parts"))
    )
    members = look_up(
        candidates.withColumn("cell", explode("cells")), block_counts, "cell", "node"
    )
    lower_cells = F.filter("cells", lambda cell: cell < col("cell")).alias(
        "lower_cells"
    )
    return _build_tiles(members, "copies", "embedding", lower_cells).select(
        sort_array("members").alias("members")
    )


def _find_similarity_edges(tiles: DataFrame, min_cosine: float) -> DataFrame:
    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _compare_tile(tile.values, min_cosine) for tile in batch["members"]
            ]
            yield pa.record_batch(
                [np.concatenate(arrays) for arrays in zip(*results)],
                ["node", "parent", "n_links"],
            )

    return tiles.mapInArrow(compare_tiles, f"{EDGE_SCHEMA}, n_links bigint")


def _compare_tile(
    members: pa.StructArray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile's linked nodes, the smallest node reachable from each, and the number of rows each links to.

    A pair is counted only in its lowest shared cell, so link counts can be summed across tiles without listing pairs.
    """
    nodes, copies, sides = (
        members.field(name).to_numpy() for name in ("node", "copies", "side")
    )
    vectors = members.field("embedding")
    unit_vectors = _units(vectors, len(vectors[0]))
    # A single-block tile compares the block with itself; a two-block tile compares one block with the other.
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    is_linked = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    if not sides.any():
        is_linked = np.triu(is_linked, 1)
    if is_linked.any():
        lower_membership = _shared_cell_matrix(members.field("lower_cells"))
        is_linked &= lower_membership[left] @ lower_membership[right].T == 0
    rows, columns = np.nonzero(is_linked)
    left, right = left[rows], right[columns]
    n_links = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    has_links = n_links > 0
    return (
        nodes[has_links],
        nodes[min_reachable_nodes(left, right, len(nodes))][has_links],
        n_links[has_links].astype(np.int64),
    )


def _shared_cell_matrix(cells: pa.ListArray) -> np.ndarray:
    """Build a binary member-by-cell incidence matrix for the cells with more than one member."""
    _, columns, n_members = np.unique(
        cells.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = n_members > 1
    rows = element_run_ids(cells.value_lengths().to_numpy())
    in_shared_cell = is_shared[columns]
    matrix = np.zeros((len(cells), is_shared.sum()), np.float32)
    matrix[
        rows[in_shared_cell], (np.cumsum(is_shared) - 1)[columns[in_shared_cell]]
    ] = 1
    return matrix
