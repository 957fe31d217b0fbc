"""Blocks of examples: a target vector and a feature matrix in one row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    posexplode,
    transform,
)

from fitloom.operators.folds import collect_sorted_lists
from fitloom.operators.key_ranges import KeyRanges, SortKey


def count_blocks(n_rows: int, block_size: int) -> int:
    """Return the number of blocks for ``n_rows``. Remainder rows enlarge the blocks instead of forming a partial one."""
    if block_size < 1:
        raise ValueError(f"a block needs at least one row, not {block_size}")
    return max(1, n_rows // block_size)


def assign_blocks(
    indexed_rows: DataFrame, n_blocks: int, name: str = "block_no"
) -> DataFrame:
    """Assign rows to blocks round-robin by ``row_idx``, so that each block spans the whole input order."""
    return indexed_rows.withColumn(name, pmod("row_idx", lit(n_blocks)))


def pack_blocks(examples: DataFrame, sort_key: SortKey, block_size: int) -> DataFrame:
    """Pack examples into blocks with ``block_no``, ``n_rows``, and ``targets`` and ``features`` arrays in input order.

    Block sizes differ by at most one and stay below twice ``block_size``.
    """
    ranges = KeyRanges(examples, sort_key)
    return collect_blocks(
        assign_blocks(ranges.numbered(), count_blocks(ranges.n_rows, block_size))
    )


def collect_blocks(assigned_examples: DataFrame) -> DataFrame:
    """Aggregate examples into one row per ``block_no``, in the format of :func:`pack_blocks`."""
    return collect_sorted_lists(
        assigned_examples,
        ["block_no"],
        "row_idx",
        {"targets": "target", "features": "features"},
    )


def is_valid_block() -> Column:
    """Return whether ``targets`` and ``features`` are non-null and of equal length. The result is never null."""
    return coalesce(array_size("targets") == array_size("features"), lit(False))


def unpack_blocks(blocks: DataFrame) -> DataFrame:
    """Explode valid blocks into one row per example, with values unchanged and a 0-based ``row_no`` within the block."""
    other_columns = [
        column for column in blocks.columns if column not in ("targets", "features")
    ]
    entries = posexplode(arrays_zip(col("targets").alias("target"), "features")).alias(
        "row_no", "_entry"
    )
    return (
        blocks.filter(is_valid_block())
        .select(*other_columns, entries)
        .select(*other_columns, "row_no", "_entry.*")
    )


def dataset_shape(blocks: DataFrame) -> DataFrame:
    """Return one row with the block, example and invalid block counts, and the minimum and maximum feature width."""
    widths = blocks.withColumn(
        "_widths", transform("features", lambda row: array_size(row))
    )
    return widths.agg(
        count("*").alias("n_blocks"),
        coalesce(F.sum(array_size("targets")), lit(0)).alias("n_examples"),
        F.min(array_min("_widths")).alias("min_width"),
        F.max(array_max("_widths")).alias("max_width"),
        count_if(~is_valid_block()).alias("n_broken"),
    )
