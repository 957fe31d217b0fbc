"""Global row numbering without a single-partition sort: range-partition by key and number each range from its offset."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    rand,
    row_number,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, StructType

from fitloom.functions.constants import typed_literal, prevent_inlining
from fitloom.functions.sizes import estimate_row_bytes
from fitloom.workspace import (
    MAX_TASKS,
    cached,
    get_shuffle_partitions,
    estimate_partitions_for_bytes,
)

RANGE_COLUMN = "_range"

_MIN_RANGES = 8
_MIN_ROWS_PER_RANGE = 50_000
_CANDIDATES_PER_RANGE = 12
_MAX_CANDIDATES = MAX_TASKS
_MAX_LITERAL_BOUNDARIES = 256

# Range boundaries of any type are serialized as JSON, whose default timestamp formats would drop microseconds.
_BOUNDARY_FORMAT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class Descending(NamedTuple):
    """A descending sort key, with nulls last. Plain keys sort ascending, with nulls first."""

    key: Column | str


SortKey = Column | str | Descending


def key_value(key: SortKey) -> Column:
    key = key.key if isinstance(key, Descending) else key
    return col(key) if isinstance(key, str) else key


def sort_order(key: SortKey) -> Column:
    return (
        key_value(key).desc() if isinstance(key, Descending) else key_value(key).asc()
    )


class KeyRanges:
    """A DataFrame split into contiguous key ranges of similar byte size, each with an exact row offset.

    The range count keeps each range at the session's advisory partition size, regardless of the shuffle partition count
    or row size skew. Keys and row sizes are scanned once: a sample provides candidate boundaries, and aggregating the
    rows between them determines the ranges and their offsets. The boundaries are then embedded in the plan as
    constants. Unlike ``repartitionByRange``, which resamples on every action, this keeps the ranges stable across task
    retries and actions, so the rows never need to be persisted.

    The composite key must be unique, which allows a skewed value of the leading key to span multiple ranges.
    The input must be deterministic. If ``weight`` is set, each row occupies that many positions.
    """

    def __init__(self, df: DataFrame, *keys: SortKey, weight: str | None = None):
        if not keys:
            raise ValueError("an order needs at least one key")
        self._keys = {
            f"_key{idx}": isinstance(key, Descending) for idx, key in enumerate(keys)
        }
        self._order = [
            desc(name) if descending else asc(name)
            for name, descending in self._keys.items()
        ]
        self._rows = df.withColumns(dict(zip(self._keys, map(key_value, keys))))
        self._weight = weight

        n_positions = F.sum(weight) if weight else count("*")
        row_sizes = self._rows.select(
            *self._keys,
            *([weight] if weight else []),
            estimate_row_bytes(df).alias("_bytes"),
        )
        with cached(row_sizes):
            ((self.n_rows, n_bytes),) = row_sizes.selectExpr(
                "count(*)", "coalesce(sum(_bytes), 0)"
            ).collect()
            n_ranges = _range_count(df.sparkSession, self.n_rows, n_bytes)
            candidates = self._sample_cuts(
                row_sizes, _CANDIDATES_PER_RANGE * n_ranges, n_bytes
            )
            range_sizes = np.zeros((2, len(candidates) + 1), dtype=np.int64)
            by_range = _assign_ranges(row_sizes, self._keys, candidates).groupBy(
                RANGE_COLUMN
            )
            for range_id, *size in by_range.agg(n_positions, F.sum("_bytes")).collect():
                range_sizes[:, range_id] = size

        position_offsets, byte_offsets = np.cumsum(range_sizes[:, :-1], axis=1)
        boundary_indices = np.unique(
            np.searchsorted(byte_offsets, np.arange(1, n_ranges) * (n_bytes / n_ranges))
        )
        boundary_indices = boundary_indices[boundary_indices < len(candidates)]
        self._cuts = [candidates[idx] for idx in boundary_indices]
        self._offsets = [0, *position_offsets[boundary_indices].tolist()]

    def __len__(self) -> int:
        return len(self._offsets)

    def tagged(self) -> DataFrame:
        """Return the rows with their range ID in ``RANGE_COLUMN``, without shuffling."""
        return _assign_ranges(self._rows, self._keys, self._cuts).drop(*self._keys)

    def numbered(self, name: str = "row_idx", keep_range: bool = False) -> DataFrame:
        """Return the sorted rows, one range per partition, with a contiguous 0-based position."""
        window = Window.partitionBy(RANGE_COLUMN).orderBy(*self._order)
        if self._weight:
            local_pos = F.sum(self._weight).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ) - col(self._weight)
        else:
            local_pos = row_number().over(window) - 1
        partitioned = _assign_ranges(
            self._rows, self._keys, self._cuts
        ).repartitionById(len(self), RANGE_COLUMN)
        rows = partitioned.withColumn(
            name,
            get(typed_literal(self._offsets, "array<bigint>"), RANGE_COLUMN)
            + local_pos,
        )
        return (
            rows.drop(*self._keys)
            if keep_range
            else rows.drop(RANGE_COLUMN, *self._keys)
        )

    def look_up(self, other: DataFrame, position_col: str) -> DataFrame:
        """Inner join ``other`` to the numbered rows on ``position_col``.

        ``other`` is co-partitioned with the ranges, so the numbered rows are not shuffled again.
        """
        lookups = other.filter(col(position_col) < self.n_rows)
        partitioned = with_range_id(
            lookups, position_col, self._offsets[1:]
        ).repartitionById(len(self), RANGE_COLUMN)
        return partitioned.join(
            self.numbered(position_col, keep_range=True), [position_col, RANGE_COLUMN]
        ).drop(RANGE_COLUMN)

    def _sample_cuts(
        self, row_sizes: DataFrame, n_boundaries: int, n_bytes: int
    ) -> list[str]:
        """Sample about ``n_boundaries`` keys, weighted by ``_bytes``, and return them as JSON in sort order.

        An oversized sample is downsampled at a fixed stride on the executors, for more even spacing than random sampling.
        """
        sample = row_sizes.filter(rand(0) * (n_bytes / n_boundaries) < col("_bytes"))
        stride = math.ceil(n_boundaries / _MAX_CANDIDATES)
        if stride > 1:
            sample = sample.orderBy(*self._order).withColumn(
                "_place", monotonically_increasing_id()
            )
            sample = sample.filter(col("_place") % stride == 0)
        boundaries = sample.select(
            to_json(struct(*self._keys), _BOUNDARY_FORMAT_OPTIONS).alias("cut")
        )
        # Sort by the parsed values so positions stay correct even if the JSON round trip is lossy.
        parsed = boundaries.withColumn(
            "keys",
            from_json(
                "cut", _key_type(row_sizes, self._keys), _BOUNDARY_FORMAT_OPTIONS
            ),
        )
        sorted_boundaries = parsed.select("cut", "keys.*").orderBy(*self._order)
        return [
            boundary
            for (boundary,) in sorted_boundaries.select("cut").take(
                2 * n_boundaries // stride
            )
        ]


def is_working_column(name: str) -> bool:
    """Return whether :class:`KeyRanges` would overwrite a column of this name with an internal column."""
    return (
        re.fullmatch(rf"{RANGE_COLUMN}|_cut|_key\d+", name, re.IGNORECASE) is not None
    )


def with_range_id(rows: DataFrame, key: str, boundaries: Sequence[int]) -> DataFrame:
    """Add ``RANGE_COLUMN``: the number of ascending ``boundaries`` less than or equal to the integer ``key``."""
    return _assign_ranges(
        rows, {key: False}, [json.dumps({key: boundary}) for boundary in boundaries]
    )


def _range_count(spark: SparkSession, n_rows: int, n_bytes: int) -> int:
    """Choose a range count that suits the row count and cluster parallelism while bounding each range's sort size."""
    parallelism = min(
        _MIN_RANGES + n_rows // _MIN_ROWS_PER_RANGE, get_shuffle_partitions(spark)
    )
    return max(parallelism, min(n_rows, estimate_partitions_for_bytes(spark, n_bytes)))


def _assign_ranges(
    rows: DataFrame, keys: dict[str, bool], boundaries: Sequence[str]
) -> DataFrame:
    """Add each row's range ID, the number of ``boundaries`` at or before it. ``keys`` maps columns to descending flags.

    Uses a binary search with one projection per level, so the plan size is logarithmic in the number of boundaries.
    """
    depth = len(boundaries).bit_length()
    padded = [*boundaries, *boundaries[-1:] * (2**depth - 1 - len(boundaries))]
    boundaries_schema = lit(ArrayType(_key_type(rows, keys)).json())
    child_idx = expr(f"2 * {RANGE_COLUMN} + if({_boundary_predicate(keys)}, 1, 0)")
    rows = rows.withColumn(RANGE_COLUMN, lit(0))
    for level in range(depth):
        stride = 2 ** (depth - level)
        json_pivots = padded[stride // 2 - 1 :: stride]
        pivots = from_json(
            lit(f"[{','.join(json_pivots)}]"),
            boundaries_schema,
            _BOUNDARY_FORMAT_OPTIONS,
        )
        if len(json_pivots) > _MAX_LITERAL_BOUNDARIES:
            # A scalar subquery result is sent to each task as one binary block; a literal is serialized per object.
            pivots = rows.sparkSession.sql("VALUES (0)").select(pivots).scalar()
        rows = rows.withColumn("_cut", get(pivots, RANGE_COLUMN)).withColumn(
            RANGE_COLUMN, child_idx
        )
    # A downstream join or filter on the range ID would otherwise inline each level, doubling the plan size per level.
    return rows.drop("_cut").withColumn(
        RANGE_COLUMN,
        prevent_inlining(expr(f"least({RANGE_COLUMN}, {len(boundaries)})")),
    )


def _boundary_predicate(keys: dict[str, bool]) -> str:
    """Build a SQL predicate for rows at or after ``_cut``, field by field because struct comparison is much slower."""
    condition = "true"
    for name, descending in reversed(keys.items()):
        high, low = (f"_cut.{name}", name) if descending else (name, f"_cut.{name}")
        sorts_after = f"{high} > {low} OR {low} IS NULL AND {high} IS NOT NULL"
        condition = f"({sorts_after} OR {high} <=> {low} AND {condition})"
    return condition


def _key_type(rows: DataFrame, keys: dict[str, bool]) -> StructType:
    return StructType([rows.schema[name] for name in keys])
