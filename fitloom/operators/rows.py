"""Applying a caller's function to every row.

``map_rows`` and ``flat_map_rows`` take functions that build Columns, which run in the JVM. ``map_records`` and
``flat_map_records`` take plain Python functions, for logic that no Column can express.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, count, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_RECORDS_PER_BATCH = 10_000


def map_rows(
    df: DataFrame,
    function: Callable[[DataFrame], Mapping[str, Column]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row for each input row: the ``keep`` columns, then the named values of ``function(row)``."""
    return df.select(
        *keep, *(value.alias(name) for name, value in function(df).items())
    )


def flat_map_rows(
    df: DataFrame,
    function: Callable[[DataFrame], Column],
    keep: Sequence[str] = (),
    name: str = "value",
) -> DataFrame:
    """One row for each element of the list ``function(row)``: the ``keep`` columns, its ``pos`` and its value.

    A null or empty list gives no rows.
    """
    return df.select(*keep, posexplode(function(df)).alias("pos", name))


def map_records(
    df: DataFrame, function: Callable[[dict], dict], schema: str
) -> DataFrame:
    """One row for each input row, by a Python function from a dict to a dict with the fields of ``schema``."""
    return flat_map_records(df, lambda record: [function(record)], schema)


def flat_map_records(
    df: DataFrame, function: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Any number of rows for each input row, by a Python function that may be a generator."""
    fields = StructType.fromDDL(schema)
    arrow_fields = to_arrow_schema(fields)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for record in batch.to_pylist()
            for result in function(record)
        )
        while records := list(islice(results, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(records, arrow_fields)

    return df.mapInArrow(apply, fields)


def count_rows(df: DataFrame) -> DataFrame:
    """One row with the 64-bit row count as ``n_rows``."""
    return df.agg(count("*").alias("n_rows"))


def explode_vectors(df: DataFrame, **vectors: str) -> DataFrame:
    """Spread equally long vectors over one row for each ``pos``; ``weight="weights"`` names a vector's elements.

    ``pos`` and the elements take the place of the first vector among the columns.
    """
    first = min(map(df.columns.index, vectors.values()))
    before = df.columns[:first]
    after = [name for name in df.columns[first:] if name not in vectors.values()]
    zipped = arrays_zip(*(col(column).alias(name) for name, column in vectors.items()))
    return df.select("*", posexplode(zipped).alias("pos", "_values")).select(
        *before, "pos", "_values.*", *after
    )
