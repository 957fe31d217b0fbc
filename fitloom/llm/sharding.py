"""Shuffle a corpus of any size into shards in two passes.

The first pass buckets documents by a seeded hash of their id. The second shuffles each bucket in memory with
Fisher-Yates. Concatenating the buckets gives a uniformly random permutation of the corpus (Sanders, 1998), and each
shard is a contiguous range of that permutation.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from fitloom.functions.constants import typed_literal
from fitloom.functions.runs import counts_to_offsets
from fitloom.functions.sizes import estimate_row_bytes
from fitloom.functions.tickets import ticket
from fitloom.functions.vectors import quoted
from fitloom.jobs.outputs import publish_table, read_output
from fitloom.operators.key_ranges import KeyRanges
from fitloom.operators.side_tables import broadcast_if_small
from fitloom.workspace import (
    materialize,
    get_shuffle_partitions,
    estimate_partitions_for_bytes,
)

# Fixed per-row overhead used when sizing buckets, which bounds the rows per bucket when texts are short.
_ROW_OVERHEAD_BYTES = 96
# Skew margin: a bucket exceeds twice the mean row count by this much only through duplicate ids, not by chance.
_CROWD_ROWS = 64
# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROWS_PER_TASK = 1 << 33
_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    **dict.fromkeys(["timestampFormat", "timestampNTZFormat"], "yyyyMMddHHmmss.SSSSSS"),
}


def text_size() -> Column:
    """Return the text length in UTF-8 bytes (0 for null), plus one for the end-of-document marker."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 42, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive, zero-based ``slot`` in it. Shard sizes differ by at most one row.

    The order depends only on the rows and arguments, so it is deterministic across task retries and clusters. Buckets
    are assigned by id alone, so duplicate texts are distributed like any others. All rows are preserved, including null
    or very long texts, duplicate rows and null ids. Rows with the same id are distinguished by a hash of all columns;
    if they skew a bucket, its rows are salted and redistributed individually. Existing ``shard`` and ``slot`` columns
    are replaced and all others are passed through. Empty input returns an empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    n_rows, n_bytes = docs.agg(
        count("*"),
        coalesce(F.sum(estimate_row_bytes(docs) + _ROW_OVERHEAD_BYTES), lit(0)),
    ).first()
    n_buckets = max(n_shards, math.ceil(n_bytes / bucket_bytes))
    n_tasks = min(
        n_buckets,
        max(
            get_shuffle_partitions(spark), estimate_partitions_for_bytes(spark, n_bytes)
        ),
    )
    # Assign consecutive buckets to each task so that every output file holds a contiguous range of a shard.
    task = expr(f"int(bucket * {n_tasks} div {n_buckets})").alias("task")

    bucket = pmod(ticket("doc_id", seed), lit(n_buckets))
    bucketed = docs.select(
        struct("*").alias("doc"),
        bucket.alias("bucket"),
        _row_hash(docs).alias("identity"),
    )
    max_rows = 2 * n_rows / n_buckets + _CROWD_ROWS
    task_sizes, max_bucket_sizes = _sizes(bucketed, task, n_tasks)
    if max_bucket_sizes.max() > max_rows:
        bucketed = _salt_oversized_buckets(bucketed, max_rows, n_buckets, seed)
        task_sizes, _ = _sizes(bucketed, task, n_tasks)
    schema = bucketed.select("doc", task).schema
    arrow_schema = to_arrow_schema(schema)

    def shuffle_bucket(rows: pa.Table) -> pa.Table:
        # Input order is nondeterministic, so sort by row hash before applying NumPy's Fisher-Yates shuffle.
        order = np.argsort(rows["identity"].to_numpy())
        np.random.default_rng([seed % 2**64, rows["bucket"][0].as_py()]).shuffle(order)
        return pa.table([rows["doc"].take(order), rows["task"]], schema=arrow_schema)

    buckets = (
        bucketed.select("*", task)
        .repartitionById(n_tasks, "task")
        .groupBy("task", "bucket")
    )
    task_offset = get(
        typed_literal(counts_to_offsets(task_sizes).tolist(), "array<bigint>"), "task"
    )
    position = task_offset + monotonically_increasing_id() % _ROWS_PER_TASK
    shuffled = buckets.applyInArrow(shuffle_bucket, schema).withColumn(
        "position", position
    )
    sharded = shuffled.withColumn(
        "shard", expr(f"int(((position + 1) * {n_shards} - 1) div {max(1, n_rows)})")
    )
    return sharded.select(
        "doc.*",
        "shard",
        expr(f"position - shard * {n_rows}L div {n_shards}").alias("slot"),
    )


def write_shards(
    docs: DataFrame,
    output: str,
    n_shards: int,
    seed: int = 42,
    bucket_bytes: int = 32 << 20,
) -> None:
    """Publish the result of :func:`shuffle_into_shards` as the Parquet table ``shards``, partitioned by ``shard``.

    Reading a shard's files in filename order yields its documents in ``slot`` order.
    """
    shuffled = shuffle_into_shards(docs, n_shards, seed, bucket_bytes)
    publish_table(
        shuffled.sortWithinPartitions("shard", "slot"),
        output,
        "shards",
        partition_by=["shard"],
    )


def read_shards(spark: SparkSession, output: str) -> DataFrame:
    """Read the documents most recently written to ``output`` by :func:`write_shards`."""
    return read_output(spark, output, "shards")


def _row_hash(docs: DataFrame) -> Column:
    """Hash the full row. Columns other than ``text`` are serialized to JSON to support maps and distinguish nulls."""
    return xxhash64(
        "text",
        to_json(
            struct(*map(quoted, docs.drop("text").columns)), _JSON_TIMESTAMP_OPTIONS
        ),
    )


def _sizes(bucketed: DataFrame, task: Column, n_tasks: int) -> np.ndarray:
    """Return each task's row count and largest bucket size. Collects at most ``n_tasks`` rows to the driver."""
    sizes = np.zeros((2, n_tasks), np.int64)
    bucket_counts = bucketed.groupBy("bucket").count()
    for task_id, *counts in (
        bucket_counts.groupBy(task).agg(F.sum("count"), F.max("count")).collect()
    ):
        sizes[:, task_id] = counts
    return sizes


def _salt_oversized_buckets(
    bucketed: DataFrame, max_rows: float, n_buckets: int, seed: int
) -> DataFrame:
    """Redistribute buckets larger than ``max_rows``, salting by row number so that identical rows also spread out."""
    skewed_buckets = broadcast_if_small(
        materialize(bucketed.groupBy("bucket").count().where(col("count") > max_rows))
    )
    skewed_rows = bucketed.join(skewed_buckets, "bucket", "left_semi").withColumn(
        "row", monotonically_increasing_id()
    )
    numbered = KeyRanges(materialize(skewed_rows), "identity", "row").numbered("number")
    salted = numbered.select(
        "doc",
        pmod(ticket("number", seed, draw=1), lit(n_buckets)).alias("bucket"),
        xxhash64("identity", "number").alias("identity"),
    )
    return bucketed.join(skewed_buckets, "bucket", "left_anti").unionByName(salted)
