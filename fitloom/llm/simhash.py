"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code LSH keys to find candidate pairs.

A 64-bit fingerprint is split into three segments. If two fingerprints differ in at most two bits, one segment matches
exactly and the next has at most two bit errors, which its Golay keys tolerate. They therefore share a key made of one
segment and a codeword index of the next. At a distance of three or four bits, some pair of adjacent segments has at
most two errors each, so both segments are decoded. Fingerprints that share a key are then verified by Hamming distance.
There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, explode, size, struct

from fitloom.functions.constants import typed_literal
from fitloom.functions.runs import (
    slices_by_size,
    list_column,
    counts_to_offsets,
    element_run_ids,
    positions_in_runs,
)
from fitloom.llm.bloom import exclude_ids
from fitloom.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from fitloom.llm.golay import (
    INDEX_BITS,
    TOLERATED_ERRORS,
    WORD_BITS,
    GolayCode,
    bit_flip_masks,
)
from fitloom.llm.joins import salted_join
from fitloom.llm.texts import select_texts_with_ids, map_texts, split_words
from fitloom.operators.side_tables import broadcast_if_small
from fitloom.workspace import materialize

MAX_DISTANCE = 4

_HASH_SEED = 42
# The (bit offset, width) of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_SHINGLES_PER_BATCH = 1 << 16
_MEMBERS_PER_BATCH = 1 << 14


def simhash_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2, max_bucket: int = 256
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    Two documents share an edge if their fingerprints differ in at most ``max_distance`` bits. Fingerprints are
    deduplicated first, so exact duplicates add no comparisons. Buckets larger than ``max_bucket`` skip the pairwise
    comparison; their members are rebucketed by midpoint fingerprints, which is still exact and scales linearly.

    Null, empty and blank texts get a zero fingerprint and are matched like any other. Rows with a null id are dropped,
    duplicate rows are all returned, and empty input produces empty output.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    simhashes = materialize(fingerprints(docs, shingle_size))
    nodes = materialize(
        simhashes.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    # Materialize the edges, or each task would run two Python operators at once and double the executors' workers.
    components = connected_components(
        materialize(_find_similarity_edges(nodes, max_distance, max_bucket))
    )
    groups = nodes.join(components, "node", "left").select(
        "fingerprint", coalesce("component_id", "node").alias("component_id")
    )
    return salted_join(simhashes, groups, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`simhash_groups`, preserving all columns.

    Rows that share an id are kept or dropped together. Rows with a null id are kept.
    """
    groups = simhash_groups(docs, shingle_size, max_distance)
    return exclude_ids(docs, groups.filter(col("doc_id") != col("component_id")))


def fingerprints(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint`` of the full text after ASCII lowercasing.

    A bit is set if it is set in more than half of the XXH64 shingle hashes, counting duplicates. A text with fewer
    than ``shingle_size`` words is treated as a single shingle.
    """
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, n_shingles = _shingle_hashes(batch["text"], shingle_size)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": _majority_bits(hashes, n_shingles),
            }
        )

    return map_texts(
        select_texts_with_ids(docs),
        fingerprint_batch,
        "doc_id bigint, fingerprint bigint",
    )


def compute_lsh_keys(
    simhashes: np.ndarray, max_distance: int, code: GolayCode
) -> np.ndarray:
    """Return a row of LSH keys per fingerprint, padded with -1. Fingerprints within ``max_distance`` share a key."""
    segments = [simhashes >> offset & ((1 << width) - 1) for offset, width in _SEGMENTS]
    decoded = [code.keys(segment) for segment in segments]
    prefixes = (
        [segment[:, None] for segment in segments]
        if max_distance <= TOLERATED_ERRORS
        else decoded
    )
    keys = []
    for segment_index, (prefix, suffix) in enumerate(
        zip(prefixes, decoded[1:] + decoded[:1])
    ):
        prefix = prefix[:, :, None]
        suffix = suffix[:, None, :]
        combined = (segment_index << WORD_BITS | prefix) << INDEX_BITS | suffix
        keys.append(
            np.where((prefix >= 0) & (suffix >= 0), combined, -1).reshape(
                len(simhashes), -1
            )
        )
    return np.hstack(keys)


def _shingle_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words, n_words = split_words(pc.ascii_lower(texts))
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    first_words = positions_in_runs(n_shingles, counts_to_offsets(n_words)[:-1])
    widths = np.repeat(np.minimum(n_words, shingle_size), n_shingles)

    # Join all words with single spaces so that every shingle is a slice of one string.
    joined = pc.binary_join(list_column(words.cast(pa.binary()), [len(words)]), b" ")[
        0
    ].as_py()
    word_starts = counts_to_offsets(pc.binary_length(words).to_numpy() + 1)
    starts = word_starts[first_words]
    stops = word_starts[first_words + widths] - 1
    hashes = np.empty(len(starts), "<u8")
    for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
        chunk = slice(offset, offset + _SHINGLES_PER_BATCH)
        shingles = [
            joined[start:stop]
            for start, stop in zip(starts[chunk].tolist(), stops[chunk].tolist())
        ]
        hashes[chunk] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
    return hashes, n_shingles


def _majority_bits(hashes: np.ndarray, n_shingles: np.ndarray) -> np.ndarray:
    """Compute each document's bitwise majority. Counting byte values rather than bits takes 8 passes instead of 64."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    bin_offsets = element_run_ids(n_shingles) << 8
    majority = np.empty((len(n_shingles), 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        counts = np.bincount(
            bin_offsets + values, minlength=len(n_shingles) << 8
        ).reshape(-1, 256)
        majority[:, byte_index] = np.packbits(
            2 * (counts @ byte_to_bits) > n_shingles[:, None]
        )
    return majority.view("<i8").ravel()


def _find_similarity_edges(
    nodes: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    code = GolayCode()

    def explode_lsh_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = compute_lsh_keys(batch["fingerprint"].to_numpy(), max_distance, code)
            rows, cols = np.nonzero(keys >= 0)
            yield batch.take(rows).append_column("key", pa.array(keys[rows, cols]))

    def verify_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_size(
                batch["members"].value_lengths().to_numpy(), _MEMBERS_PER_BATCH
            ):
                yield _verify_candidates(batch["members"][rows], max_distance)

    keyed = nodes.mapInArrow(
        explode_lsh_keys, "fingerprint bigint, node bigint, key bigint"
    )
    bucket_sizes = keyed.groupBy("key").count()
    skewed_keys = broadcast_if_small(
        materialize(bucket_sizes.filter(col("count") > max_bucket).select("key"))
    )

    midpoint_masks = (
        np.array(bit_flip_masks(64, (max_distance + 1) // 2), np.uint64)
        .view(np.int64)
        .tolist()
    )
    midpoints = (
        keyed.join(skewed_keys, "key", "left_semi")
        .select("fingerprint", "node")
        .distinct()
        .withColumn("flips", explode(typed_literal(midpoint_masks, "array<bigint>")))
        .select(
            "fingerprint",
            "node",
            col("fingerprint").bitwiseXOR(col("flips")).alias("key"),
        )
    )
    rebucketed = keyed.join(skewed_keys, "key", "left_anti").unionByName(midpoints)
    # Most buckets have one member, so partial aggregation before the shuffle would only add overhead.
    buckets = (
        rebucketed.repartition("key")
        .groupBy("key")
        .agg(collect_list(struct("fingerprint", "node")))
    )
    return (
        buckets.toDF("key", "members")
        .filter(size("members") > 1)
        .mapInArrow(verify_buckets, EDGE_SCHEMA)
    )


def _verify_candidates(buckets: pa.Array, max_distance: int) -> pa.RecordBatch:
    """Return edges connecting the fingerprints in each bucket that are within ``max_distance`` bits of each other."""
    sizes = buckets.value_lengths().to_numpy()
    members = buckets.flatten()
    simhashes = members.field("fingerprint").to_numpy().view(np.uint64)
    nodes = members.field("node").to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    rows = np.arange(len(simhashes))
    left = []
    right = []
    for offset in count(1):
        rows = rows[rows + offset < bucket_ends[rows]]
        matches = rows[
            np.bitwise_count(simhashes[rows] ^ simhashes[rows + offset]) <= max_distance
        ]
        left.append(nodes[matches])
        right.append(nodes[matches + offset])
        if not len(rows):
            return build_star_edges(np.concatenate(left), np.concatenate(right))
