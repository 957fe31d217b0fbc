"""Bloom filters for prefiltering rows, so that only a small set of candidates is shuffled.

A filter within the size limit is broadcast. Above the limit, each range of stored rows receives only its own entries
(see :mod:`fitloom.llm.stretches`), so neither driver nor task memory grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from fitloom.llm.stretches import (
    has_matching_id,
    is_in_range_index,
    row_range_id,
    ensure_file_backed,
)
from fitloom.workspace import materialize

MAX_FILTER_BYTES_KEY = "spark.fitloom.maxFilterBytes"

# Together these give a false positive rate of about 1 in 250.
_BITS_PER_ITEM = 12
_N_PROBES = 6
# Gives the same false positive rate with a single probe, for a sparse filter that stores only its set bits.
_SPARSE_BITS_PER_ITEM = 250
_SEGMENT_BYTES = 1 << 16
_BIT_MASK_DTYPE = np.dtype([("cell", "<u2"), ("once", "u1"), ("twice", "u1")])


def max_filter_bytes(spark: SparkSession) -> int:
    """Return the filter size limit, ``spark.fitloom.maxFilterBytes`` (default 64 MB). Each Python worker holds a copy."""
    return int(spark.conf.get(MAX_FILTER_BYTES_KEY, str(64 << 20)))


def max_filter_items(spark: SparkSession) -> int:
    """Return the number of items a filter can hold before it exceeds its target false positive rate."""
    return max(1, 8 * max_filter_bytes(spark) // _BITS_PER_ITEM)


class BloomFilter:
    """A broadcast Bloom filter of a column's 64-bit hashes or, with ``repeated_only``, just its duplicate hashes.

    Each task tracks which bits its rows set at least once and at least twice, and emits only the nonzero bytes.
    These partial filters are merged by segment on the executors. The filter size is capped; above
    :func:`max_filter_items` the false positive rate rises, but there are never false negatives.
    """

    def __init__(self, rows: DataFrame, hashes: Column, repeated_only: bool = False):
        n_bytes = min(
            max_filter_bytes(rows.sparkSession), 8 + rows.count() * _BITS_PER_ITEM // 8
        )

        def build_partial_filter(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            seen, repeated = np.zeros((2, n_bytes), np.uint8)
            for batch in batches:
                positions, counts = np.unique(
                    _bit_positions(batch["hash"], n_bytes), return_counts=True
                )
                indices, masks = _byte_indices_and_masks(positions)
                is_repeated = (counts > 1) | (seen[indices] & masks > 0)
                np.bitwise_or.at(repeated, indices[is_repeated], masks[is_repeated])
                np.bitwise_or.at(seen, indices, masks)
            for start in range(0, n_bytes, _SEGMENT_BYTES):
                indices = np.flatnonzero(seen[start : start + _SEGMENT_BYTES])
                if len(indices):
                    entries = np.rec.fromarrays(
                        [indices, seen[start + indices], repeated[start + indices]],
                        _BIT_MASK_DTYPE,
                    )
                    yield pa.record_batch(
                        {"start": [start], "marks": [entries.tobytes()]}
                    )

        def merge_segment(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            start = key[0].as_py()
            seen, repeated = np.zeros(
                (2, min(_SEGMENT_BYTES, n_bytes - start)), np.uint8
            )
            for batch in batches:
                for entries in (
                    np.frombuffer(value.as_buffer(), _BIT_MASK_DTYPE)
                    for value in batch["marks"]
                ):
                    repeated[entries["cell"]] |= entries["twice"] | (
                        seen[entries["cell"]] & entries["once"]
                    )
                    seen[entries["cell"]] |= entries["once"]
            yield pa.record_batch(
                {
                    "start": [start],
                    "bits": [(repeated if repeated_only else seen).tobytes()],
                }
            )

        partials = rows.select(hashes.alias("hash")).mapInArrow(
            build_partial_filter, "start bigint, marks binary"
        )
        bits = np.zeros(n_bytes, np.uint8)
        for start, segment in (
            partials.groupBy("start")
            .applyInArrow(merge_segment, "start bigint, bits binary")
            .collect()
        ):
            bits[start : start + len(segment)] = np.frombuffer(segment, np.uint8)
        self._bits = rows.sparkSession.sparkContext.broadcast(bits)

    def may_hold(self, hashes: Column) -> Column:
        """Return a column that is true for every hash in the filter, with occasional false positives."""
        bits = self._bits

        @arrow_udf("boolean")
        def probe(values: pa.Array) -> pa.Array:
            indices, masks = _byte_indices_and_masks(
                _bit_positions(values, len(bits.value))
            )
            return pa.array((bits.value[indices] & masks).all(axis=1))

        return probe(hashes)

    def release(self) -> None:
        """Unpersist the broadcast on the executors. It is rebroadcast if the filter is used again."""
        self._bits.unpersist()


def flag_duplicate_candidates(df: DataFrame, hashes: Column) -> DataFrame:
    """Add ``suspect`` to a materialized table: true for all rows with a duplicate hash, plus a few false positives.

    Above :func:`max_filter_items`, a distributed single-shot Bloom filter (Sanders et al., 2013) replaces the
    broadcast: each row range emits its distinct set bits and receives those that were set more than once globally.
    """
    if _fits_single_filter(df):
        duplicate_filter = BloomFilter(df, hashes, repeated_only=True)
        flagged = materialize(
            df.withColumn("suspect", duplicate_filter.may_hold(hashes))
        )
        duplicate_filter.release()
        return flagged
    n_rows = df.count()
    range_id = row_range_id(df)
    bit = pmod(hashes, lit(n_rows * _SPARSE_BITS_PER_ITEM))
    bit_counts = (
        df.select(range_id.alias("stretch"), bit.alias("key"))
        .groupBy("stretch", "key")
        .count()
    )
    repeated_bits = bit_counts.withColumn(
        "hits", F.sum("count").over(Window.partitionBy("key"))
    ).filter(col("hits") > 1)
    return materialize(
        df.withColumn(
            "suspect", is_in_range_index(range_id, bit, repeated_bits, n_rows)
        )
    )


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs``, without shuffling them, into definite non-matches and candidate matches on ``doc_id``.

    ``ids`` must be materialized. If it exceeds one filter's capacity, the ids are distributed to the files backing
    ``docs``, which reads and shuffles only ids. In that case the split is exact.
    """
    if _fits_single_filter(ids):
        is_candidate = BloomFilter(ids, _id_hash()).may_hold(_id_hash())
    else:
        docs = ensure_file_backed(docs)
        is_candidate = has_matching_id(docs, ids)
    is_candidate &= col("doc_id").isNotNull()
    return docs.filter(~is_candidate), docs.filter(is_candidate)


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``ids`` on ``doc_id``, shuffling only documents that are candidate matches."""
    ids = materialize(ids.select("doc_id"))
    unmatched, candidates = split_by_ids(docs, ids)
    return (
        unmatched.unionByName(candidates.join(ids, "doc_id", "left_anti"))
        if _fits_single_filter(ids)
        else unmatched
    )


def _fits_single_filter(df: DataFrame) -> bool:
    return df.count() <= max_filter_items(df.sparkSession)


def _id_hash() -> Column:
    return xxhash64(col("doc_id").cast("bigint"))


def _bit_positions(hashes: pa.Array, n_bytes: int) -> np.ndarray:
    """Compute bit positions by double hashing, returning one row per hash."""
    base = hashes.to_numpy().view(np.uint64)[:, None]
    stride = (base >> 32) | (base << 32) | 1
    return (
        (base + stride * np.arange(_N_PROBES, dtype=np.uint64)) % (8 * n_bytes)
    ).astype(np.int64)


def _byte_indices_and_masks(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return positions >> 3, (1 << (positions & 7)).astype(np.uint8)
