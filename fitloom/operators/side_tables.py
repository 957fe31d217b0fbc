"""All operations that collect a table to the driver or broadcast it, along with their size checks."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
)
from pyspark.sql.types import ArrayType

from fitloom.errors import ModelTooLargeError
from fitloom.functions.constants import typed_literal
from fitloom.functions.sizes import estimate_row_bytes
from fitloom.workspace import get_shuffle_partitions

# Maximum number of values held on the driver for one model: 64 MB of doubles.
MAX_MODEL_VALUES = 1 << 23
# Maximum number of values embedded in a query plan as literals: 1 MB.
MAX_CONSTANT_VALUES = 1 << 17
# Row and byte limits for a broadcast join.
MAX_BROADCAST_ROWS = 1 << 21
MAX_BROADCAST_BYTES = 128 << 20


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows, or return ``None`` if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def collect_model(df: DataFrame, values_per_row: int) -> list[Row]:
    """Collect model state to the driver. Raises ``ModelTooLargeError`` if it exceeds ``MAX_MODEL_VALUES`` values."""
    rows = collect_if_small(df, MAX_MODEL_VALUES // max(1, values_per_row))
    if rows is None:
        raise ModelTooLargeError(
            f"({', '.join(df.columns)}) holds more than {MAX_MODEL_VALUES} values"
        )
    return rows


def rows_per_page(values_per_row: int) -> int:
    """Return the maximum number of model state rows to hold on the driver at once."""
    return max(1, MAX_MODEL_VALUES // max(1, values_per_row))


def iter_pages(df: DataFrame, key: str, values_per_row: int) -> Iterator[list[Row]]:
    """A table of model state of any length, by its ascending unique ``key``, in pages within the size bound."""
    remaining_df = df
    page_size = rows_per_page(values_per_row)
    # A top-k preallocates memory for all k rows, so only use it when the remaining rows exceed one page.
    while (page := collect_if_small(remaining_df, page_size)) is None:
        page = remaining_df.orderBy(key).take(page_size)
        yield page
        remaining_df = df.filter(col(key) > page[-1][key])
    if page:
        yield sorted(page, key=lambda row: row[key])


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is within the broadcast row and byte limits."""
    ((n_rows, n_bytes),) = materialized_df.agg(
        count("*"), F.sum(estimate_row_bytes(materialized_df))
    ).collect()
    return n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough; otherwise fall back to a shuffle join."""
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def cross_join_side_table(
    rows: DataFrame, side_df: DataFrame, values_per_row: int
) -> DataFrame:
    """Cross join ``rows`` with ``side_df``, a numeric table of models or centers.

    A small side table is embedded in the plan as a literal, so ``rows`` is not shuffled. Above the size limit, both
    tables are hash-partitioned onto a square grid and joined cell by cell, so no task holds either table in full.
    """
    side_rows = collect_if_small(side_df, MAX_CONSTANT_VALUES // max(1, values_per_row))
    if side_rows is not None:
        return rows.select(
            "*",
            inline(
                typed_literal(
                    [row.asDict() for row in side_rows], ArrayType(side_df.schema)
                )
            ),
        )

    grid_size = math.isqrt(4 * get_shuffle_partitions(rows.sparkSession))

    def with_grid_keys(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        hash_bucket = pmod(F.hash(*df.columns), lit(grid_size))
        all_buckets = explode(sequence(lit(0), lit(grid_size - 1)))
        return df.select(
            "*", hash_bucket.alias(hashed_axis), all_buckets.alias(replicated_axis)
        )

    # Spark's size estimate ignores the replicated rows, so without the merge hint it might broadcast them all.
    return (
        with_grid_keys(rows, "_x", "_y")
        .join(with_grid_keys(side_df, "_y", "_x").hint("merge"), ["_x", "_y"])
        .drop("_x", "_y")
    )
