"""Pack tokenized documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

Let ``N(g)`` be the number of open sequences with a gap of ``g`` tokens. Each chunk is placed to minimize the sum of
``N(g)^2``. This fills the most common gap sizes and preserves a variety of others, so later chunks can fit exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    reduce,
    sort_array,
    struct,
)

from fitloom.errors import InvalidInputError
from fitloom.functions.runs import (
    binary_column,
    counts_to_offsets,
    element_run_ids,
    positions_in_runs,
)
from fitloom.llm.texts import select_texts_with_ids, map_texts
from fitloom.llm.tokenization import ENCODE_BATCH_BYTES, get_shared_tokenizer
from fitloom.operators.key_ranges import KeyRanges
from fitloom.workspace import materialize, get_shuffle_partitions


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks: ``doc_id, piece, start, length, ids``.

    ``ids`` is a binary column of little-endian uint32 token ids. Only documents longer than ``max_length`` are split;
    the first chunk holds the remainder and the rest are full. A null or empty text yields one chunk with only the end
    id. Rows with a null id are dropped, and duplicate rows are chunked separately. Empty input returns no rows.
    """
    if max_length < 1:
        raise ValueError("a sequence needs room for at least one token")
    tokenizer = get_shared_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, n_tokens = tokenizer.encoder().encode(batch["text"], end_id)
        n_chunks = -(-n_tokens // max_length)
        doc_index = element_run_ids(n_chunks)
        chunk_index = positions_in_runs(n_chunks)
        stop = (
            n_tokens[doc_index] - (n_chunks[doc_index] - 1 - chunk_index) * max_length
        )
        length = np.minimum(stop, max_length)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": chunk_index.astype(np.int32),
                "start": stop - length,
                "length": length,
                "ids": binary_column(token_ids, counts_to_offsets(length)),
            }
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(
        select_texts_with_ids(docs), chunk_batch, schema, ENCODE_BATCH_BYTES
    )


def pack_chunks(
    chunks: DataFrame, max_length: int = 2048, pool_size: int = 1 << 14
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, contiguous from 0. Other columns are preserved.

    Packing uses only the lengths. They are distributed round-robin into pools of at most ``pool_size``, so every pool
    has a similar length distribution, and the pools are packed in parallel. Ties are broken by ``doc_id`` and
    ``piece``, making the result deterministic across clusters. A length outside 1 to ``max_length`` raises an error.
    """
    indexed = materialize(
        chunks.drop("sequence_id", "offset").withColumn(
            "_row", monotonically_increasing_id()
        )
    )
    sort_keys = ["length", "doc_id", "piece", "_row"]
    by_length = KeyRanges(indexed.select(*sort_keys), *sort_keys)
    n_pools = max(1, math.ceil(by_length.n_rows / pool_size))
    pooled = by_length.numbered("rank").select(
        "_row", "length", "rank", (col("rank") % n_pools).alias("pool")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("rank", "descending")])
        first_chunks, offsets = pack_lengths(pool["length"].to_numpy(), max_length)
        return pa.table(
            {
                "_row": pool["_row"],
                "sequence_id": pool["rank"].take(first_chunks),
                "offset": offsets,
            }
        )

    # The data is small but CPU-intensive, so set the partition count explicitly to prevent size-based coalescing.
    pools = pooled.repartition(
        get_shuffle_partitions(chunks.sparkSession), "pool"
    ).groupBy("pool")
    assignments = pools.applyInArrow(
        pack_pool, "_row bigint, sequence_id bigint, offset bigint"
    )
    return indexed.join(assignments, "_row").drop("_row")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with concatenated ``ids`` and ordered chunk ``doc_ids`` and ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.repartition("sequence_id").groupBy("sequence_id").agg(chunks)
    return sequences.select(
        "sequence_id",
        reduce(
            "pieces.ids", lit(b""), lambda acc, token_ids: concat(acc, token_ids)
        ).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order. For each, return the index of its sequence's first chunk and its own offset.

    A new sequence is opened only when a chunk does not fit in any open one. A sequence is closed once its gap is
    smaller than the shortest chunk. Ties are broken by tightest fit.
    """
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise InvalidInputError(f"a piece must have 1 to {capacity} tokens")
    min_length = lengths.min(initial=capacity)
    n_open = np.zeros(capacity + 1, np.int64)
    sequences_by_gap = defaultdict(list)
    first_chunks = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    for chunk_index, length in enumerate(lengths.tolist()):
        gap = capacity
        new_gaps = np.flatnonzero(n_open[length:] > 0)
        if len(new_gaps):
            cost_deltas = (
                np.where(new_gaps >= min_length, 2 * n_open[new_gaps] + 1, 0)
                - 2 * n_open[new_gaps + length]
                + 1
            )
            gap = length + int(new_gaps[cost_deltas.argmin()])
            n_open[gap] -= 1
            first_chunks[chunk_index], offsets[chunk_index] = (
                sequences_by_gap[gap].pop(),
                capacity - gap,
            )
        if gap - length >= min_length:
            n_open[gap - length] += 1
            sequences_by_gap[gap - length].append(first_chunks[chunk_index])
    return first_chunks, offsets
