"""Membership tests of file-backed rows against a key set of any size, without shuffling rows or broadcasting keys.

A *row range* (the ``stretch`` column) is up to about a million consecutive rows of one Parquet file. The keys are
indexed by the row ranges they occur in and written to the shared folder, so each task loads only the keys for the
ranges it reads. A range id is derived from the file path and row index, so it is stable across retries and file splits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, shiftright, xxhash64

from fitloom.sources.storage import HadoopStorage, arrow_location
from fitloom.workspace import materialize, create_scratch_folder

_ROW_RANGE_BITS = 20
_ENTRIES_PER_PART = 1 << 20


def ensure_file_backed(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged if it exposes Parquet file path and row index metadata; otherwise materialize it."""
    try:
        df.select(row_range_id(df))
    except AnalysisException:
        return materialize(df)
    return df


def row_range_id(df: DataFrame) -> Column:
    """Return the range id of each row. ``df`` must be file-backed (see :func:`ensure_file_backed`)."""
    metadata = df.metadataColumn("_metadata")
    return xxhash64(
        metadata["file_path"], shiftright(metadata["row_index"], _ROW_RANGE_BITS)
    )


def is_in_range_index(
    stretch: Column, key: Column, entries: DataFrame, n_entries: int
) -> Column:
    """Return whether a row's range id (``stretch``) and ``key``, a non-null ``bigint``, match a row of ``entries``.

    ``entries`` must have those two columns and list only keys that occur in each range, which bounds task memory.
    ``n_entries`` determines the number of index partitions and may be a rough estimate.
    """
    spark = entries.sparkSession
    n_partitions = 1 + n_entries // _ENTRIES_PER_PART
    folder = create_scratch_folder(spark)
    bucketed = entries.select(
        "stretch", "key", pmod("stretch", lit(n_partitions)).alias("part")
    )
    # Add a placeholder row to every partition, so a missing partition is an error rather than an empty key set.
    padded = bucketed.unionByName(
        spark.range(n_partitions).toDF("part"), allowMissingColumns=True
    )
    sorted_entries = padded.repartition("part").sortWithinPartitions("part", "stretch")
    sorted_entries.write.mode("append").partitionBy("part").parquet(folder)
    uri = HadoopStorage(spark).uri(folder)

    @arrow_udf("boolean")
    def look_up(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        read_keys_cached = lru_cache(maxsize=2)(_read_keys)
        for batch in batches:
            range_ids, keys = (column.to_numpy() for column in batch)
            found = np.zeros(len(keys), bool)
            for range_id in np.unique(range_ids).tolist():
                index_keys = read_keys_cached(
                    f"{uri}/part={range_id % n_partitions}", range_id
                )
                mask = range_ids == range_id
                found[mask] = np.searchsorted(
                    index_keys, keys[mask], "right"
                ) > np.searchsorted(index_keys, keys[mask])
            yield pa.array(found)

    return look_up(stretch, key)


def has_matching_id(docs: DataFrame, lookup_ids: DataFrame) -> Column:
    """Return whether each row's ``doc_id`` is in the materialized DataFrame ``lookup_ids``.

    ``docs`` must be file-backed (see :func:`ensure_file_backed`). Only ids are read and shuffled.
    """
    key = xxhash64(col("doc_id").cast("bigint"))
    doc_keys = docs.select(
        row_range_id(docs).alias("stretch"), key.alias("key")
    ).distinct()
    entries = doc_keys.join(lookup_ids.select(key.alias("key")).distinct(), "key")
    return is_in_range_index(row_range_id(docs), key, entries, lookup_ids.count())


def _read_keys(part: str, stretch: int) -> np.ndarray:
    file_system, path = arrow_location(part)
    filters = [("stretch", "=", stretch)]
    table = pq.read_table(
        path,
        columns=["key"],
        filters=filters,
        filesystem=file_system,
        partitioning=None,
    )
    return np.sort(table["key"].to_numpy())
