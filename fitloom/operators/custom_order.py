"""Sorting with a user-defined comparator, for orderings that cannot be expressed as a Column.

This is a sample sort. A sample of the keys is sorted with the comparator to choose *splitters*, tasks find each row's
range by binary search over the splitters, and a single shuffle partitions the rows by range for sorting. Ranges are
sized in bytes. If the limit on splitters leaves a range too large for memory, its task splits it into parts in the same
way, and Spark's own sort, which can spill to disk, orders the parts.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cmp_to_key
from itertools import groupby, zip_longest
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, isnotnull, lit, rand, struct

from fitloom.functions.runs import counts_to_offsets
from fitloom.functions.sizes import estimate_row_bytes
from fitloom.operators.key_ranges import key_value
from fitloom.workspace import materialize, get_shuffle_partitions

# Returns a negative value if the left key sorts first, a positive value if the right key does, and zero for a tie.
Comparator = Callable[[Any, Any], int]

# Target size of one in-memory sort. Rows take several times this much memory as Python objects.
_PART_BYTES = 16 << 20
_MIN_RANGE_BYTES = 256 << 10
_MAX_SAMPLE_BYTES = 32 << 20
_SAMPLES_PER_SPLITTER = 16
_TOKEN_PATTERN = re.compile(r"(?P<number>[0-9]+)|.", re.DOTALL)


def sort_with_comparator(
    df: DataFrame,
    key: Column | str,
    compare: Comparator,
    *input_order: Column | str,
    name: str = "sort_pos",
) -> DataFrame:
    """Stably sort by a computed ``key`` using ``compare``, breaking ties by the unique ``input_order``.

    ``compare`` receives two keys as Python values and must define a consistent ordering. Null keys sort first and are
    never passed to it. Rows are returned in sorted order, with their consecutive 0-based position in column ``name``.
    Tied keys cause no skew, however many there are, because the input order also distributes them across ranges.
    """
    if not input_order:
        raise ValueError("a stable sort needs the input order")
    fields = (
        key_value(field).alias(f"_{i}") for i, field in enumerate([key, *input_order])
    )
    rows = df.select(struct("*").alias("row"), struct(*fields).alias("entry"))
    rows = rows.withColumn("bytes", estimate_row_bytes(rows))
    splitters = _compute_splitters(rows, compare)
    broadcast_splitters = df.sparkSession.sparkContext.broadcast(splitters)

    @arrow_udf("int")
    def assign_range(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter_keys = _make_sort_keys(broadcast_splitters.value, compare)
        return (_bisect_each(splitter_keys, entries, compare) for entries in batches)

    # Materialize because the range assignments are used twice and the comparator is the expensive step.
    ranged_rows = materialize(rows.withColumn("range", assign_range("entry")))
    sizes = np.zeros((2, len(splitters) + 1), np.int64)
    for range_id, *size in (
        ranged_rows.groupBy("range").agg(count("*"), F.sum("bytes")).collect()
    ):
        sizes[:, range_id] = size
    offsets = counts_to_offsets(sizes[0])

    def sort_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_emitted = 0
        for part in _rebatch_by_part(batches):
            ranks = offsets[part["range"][0].as_py()] + n_emitted + np.arange(len(part))
            yield part.select(["row"]).take(
                _argsort(part["entry"], compare)
            ).append_column("place", pa.array(ranks))
            n_emitted += len(part)

    if sizes[1].max() > 2 * _PART_BYTES:
        partitioned = _partition_by_range(ranged_rows, len(splitters) + 1, compare)
    else:
        partitioned = ranged_rows.repartitionById(
            len(splitters) + 1, "range"
        ).withColumn("part", lit(0))
    sorted_rows = partitioned.mapInArrow(
        sort_range, ranged_rows.selectExpr("row", "0L AS place").schema
    )
    return sorted_rows.select(
        col("row").withField(name, col("place")).alias("row")
    ).select("row.*")


def natural_order(left: str, right: str) -> int:
    """Compare strings token by token in natural sort order, so that 9 sorts before 10.

    A run of ASCII digits is one token, compares as an integer of arbitrary length, and sorts before any other
    character. Other characters compare by code point. If all shared tokens match, the string with fewer sorts first.
    """
    for left_token, right_token in zip_longest(
        _pieces(left), _pieces(right), fillvalue=()
    ):
        if left_token != right_token:
            return -1 if left_token < right_token else 1
    return 0


def _pieces(text: str) -> Iterator[tuple]:
    for token in _TOKEN_PATTERN.finditer(text):
        if token["number"]:
            digits = token[0].lstrip("0")
            yield 0, len(digits), digits
        else:
            yield 1, token[0]


def _compute_splitters(rows: DataFrame, compare: Comparator) -> pa.Array:
    """Choose splitters from a bounded sample that divide the rows into ranges of roughly equal byte size."""
    # Rows are sampled in proportion to their byte size, so weight the entry sizes the same way.
    weighted = F.sum(
        col("bytes").cast("double") * estimate_row_bytes(rows.select("entry"))
    )
    n_bytes, entry_bytes = (
        value or 1
        for value in rows.agg(F.sum("bytes"), weighted / F.sum("bytes")).collect()[0]
    )
    parallelism = min(
        math.ceil(n_bytes / _MIN_RANGE_BYTES), get_shuffle_partitions(rows.sparkSession)
    )
    max_ranges = math.ceil(_MAX_SAMPLE_BYTES / (_SAMPLES_PER_SPLITTER * entry_bytes))
    n_ranges = min(max(parallelism, math.ceil(n_bytes / _PART_BYTES)), max_ranges)
    sample = (
        _sample(rows, n_bytes / n_ranges)
        .select("entry")
        .toArrow()["entry"]
        .combine_chunks()
    )
    return _select_splitters(sample, n_ranges, compare)


def _partition_by_range(
    ranged_rows: DataFrame, n_ranges: int, compare: Comparator
) -> DataFrame:
    """Shuffle each range into its own partition, sorted by ``part``.

    A sample of each range is sorted ahead of its rows and used to choose the splitters between parts.
    """

    def assign_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples, splitter_keys = [], None
        for batch in batches:
            rows = batch[batch["bytes"].null_count :]
            if splitter_keys is None:
                samples.append(batch["entry"][: len(batch) - len(rows)])
                if not len(rows):
                    continue
                sample = pa.concat_arrays(samples)
                splitter_keys = _make_sort_keys(
                    _select_splitters(
                        sample, len(sample) // _SAMPLES_PER_SPLITTER, compare
                    ),
                    compare,
                )
            yield rows.append_column(
                "part", _bisect_each(splitter_keys, rows["entry"], compare)
            )

    unioned = ranged_rows.unionByName(
        _sample(ranged_rows, _PART_BYTES).select("entry", "range"),
        allowMissingColumns=True,
    )
    sample_first = unioned.repartitionById(n_ranges, "range").sortWithinPartitions(
        isnotnull("bytes")
    )
    return sample_first.mapInArrow(
        assign_parts, unioned.withColumn("part", lit(0)).schema
    ).sortWithinPartitions("part")


def _sample(rows: DataFrame, bytes_per_splitter: float) -> DataFrame:
    return rows.filter(
        rand(0) * (bytes_per_splitter / _SAMPLES_PER_SPLITTER) < col("bytes")
    )


def _select_splitters(sample: pa.Array, n_parts: int, compare: Comparator) -> pa.Array:
    n_parts = max(1, min(n_parts, len(sample)))
    return sample.take(
        _argsort(sample, compare)[np.arange(1, n_parts) * len(sample) // n_parts]
    )


def _rebatch_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            part_ids, starts, lengths = np.unique(
                batch["part"].to_numpy(), return_index=True, return_counts=True
            )
            yield from zip(part_ids, map(batch.slice, starts, lengths))

    return (
        pa.concat_batches(list(map(itemgetter(1), group)))
        for _, group in groupby(iter_slices(), itemgetter(0))
    )


def _argsort(entries: pa.Array, compare: Comparator) -> np.ndarray:
    return np.array(
        sorted(range(len(entries)), key=_make_sort_keys(entries, compare).__getitem__),
        np.intp,
    )


def _bisect_each(
    splitter_keys: list, entries: pa.Array, compare: Comparator
) -> pa.Array:
    return pa.array(
        [bisect_right(splitter_keys, key) for key in _make_sort_keys(entries, compare)],
        pa.int32(),
    )


def _make_sort_keys(entries: pa.Array, compare: Comparator) -> list:
    """Build a Python sort key for each entry, which is a struct of the key followed by its input order fields."""

    def compare_entries(left: tuple, right: tuple) -> int:
        for i, (a, b) in enumerate(zip(left, right)):
            if a is None or b is None:
                result = (b is None) - (a is None)
            else:
                result = (a > b) - (a < b) if i else compare(a, b)
            if result:
                return result
        return 0

    return list(
        map(
            cmp_to_key(compare_entries),
            zip(*(field.to_pylist() for field in entries.flatten())),
        )
    )
