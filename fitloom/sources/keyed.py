"""A merge-on-read Parquet table whose upserts have low write amplification, regardless of key distribution.

Rows are range-partitioned into *buckets* by an integer key. An upsert only appends its rows as *changes*, and readers
select the latest rows for each key. A bucket is compacted once its changes reach half its size, so compaction cost is
also proportional to the changes. New IDs all fall into the last bucket, so inserting them reads no other buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from heapq import nlargest
from itertools import groupby, pairwise
from operator import attrgetter, or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, get, lit

from fitloom.functions.constants import typed_literal
from fitloom.operators.key_ranges import RANGE_COLUMN, with_range_id
from fitloom.operators.key_sets import KeySet
from fitloom.sources.small_tables import create_small_dataframe
from fitloom.sources.storage import HadoopStorage, literal_path
from fitloom.sources.versioned import SnapshotTable, VersionedTable

ROWS_PER_BUCKET = 1 << 17

_MIN_KEY = -(2**63)
# Tables that would exceed this count use larger buckets, keeping the bucket metadata small enough to fit in memory.
_MAX_BUCKETS = 1 << 16
_SAMPLES_PER_BUCKET = 32
# Merge change folders once this many are in the same size tier.
_FOLDERS_PER_MERGE = 8
# Limit the key ranges that a lookup pushes down to the scan, since every scanned row is tested against them.
_MAX_SCAN_RANGES = 32
_MANIFEST_SCHEMA = (
    "buckets array<struct<first_key: bigint, folder: string, n_rows: bigint, n_changes: bigint, changed_from: bigint>>,"
    "changes array<struct<folder: string, n_rows: bigint, newest: bigint>>"
)


class _BucketMetadata(NamedTuple):
    """The location of a bucket's base rows and the number of changes appended since version ``changed_from``."""

    first_key: int
    folder: str | None
    n_rows: int
    n_changes: int = 0
    changed_from: int | None = None

    def changed(self, n_changes: int, number: int) -> _BucketMetadata:
        if not n_changes:
            return self
        return self._replace(
            n_changes=self.n_changes + n_changes,
            changed_from=self.changed_from or number,
        )

    @property
    def is_due(self) -> bool:
        return self.n_changes >= max(self.n_rows / 2, ROWS_PER_BUCKET / 8)


class _ChangeSet(NamedTuple):
    """Metadata for a change folder. ``newest`` is the version of its most recent change."""

    folder: str
    n_rows: int
    newest: int

    @property
    def magnitude(self) -> int:
        return self.n_rows.bit_length() // (_FOLDERS_PER_MERGE.bit_length() - 1)


@dataclass(frozen=True)
class KeyedVersion:
    """One version of a :class:`KeyedTable`."""

    number: int
    _key: str
    _data: VersionedTable
    _buckets: list[_BucketMetadata]
    _changes: list[_ChangeSet]

    def __len__(self) -> int:
        return len(self._buckets)

    def read(self) -> DataFrame:
        """Read all current rows. Buckets without pending changes are scanned without a merge."""
        return self._current(self._buckets)

    def look_up(
        self, lookup_df: DataFrame, condition: Column | str = "true"
    ) -> DataFrame:
        """Return the current rows for the keys in ``lookup_df`` that satisfy ``condition``, merging only those keys.

        Only the matching buckets are read. Because they are sorted, Parquet skips the pages in the widest gaps between
        the requested keys of consecutive buckets. It also uses its statistics to skip data that fails ``condition``.
        """
        keys = lookup_df.select(self._key)
        key_col = col(self._key)
        bucket_stats = (
            self._routed(keys)
            .groupBy("bucket")
            .agg(count("*"), F.min(key_col), F.max(key_col))
            .collect()
        )
        if not bucket_stats:
            return self._settled([])
        bucket_ids, counts, min_keys, max_keys = zip(*bucket_stats)
        buckets = list(
            map({bucket.first_key: bucket for bucket in self._buckets}.get, bucket_ids)
        )
        # A change that fails the condition still supersedes older rows, so changes are filtered only after the merge.
        rows = self._settled(buckets).filter(condition).withColumn("_version", lit(-1))
        if changed_buckets := [bucket for bucket in buckets if bucket.n_changes]:
            rows = rows.unionByName(
                self._pending(changed_buckets, self._changes).drop("bucket")
            )
        matched = KeySet(keys, self._key, sum(counts)).matching(
            rows.filter(
                _build_key_range_filter(key_col, sorted(min_keys), sorted(max_keys))
            )
        )
        return self._newest(matched).filter(condition)

    def _current(self, buckets: Sequence[_BucketMetadata]) -> DataFrame:
        rows = self._settled([bucket for bucket in buckets if not bucket.n_changes])
        if changed_buckets := [bucket for bucket in buckets if bucket.n_changes]:
            changes = self._pending(changed_buckets, self._changes).drop("bucket")
            changed_keys = KeySet(
                changes, self._key, sum(bucket.n_changes for bucket in changed_buckets)
            )
            rows = rows.unionByName(
                changed_keys.others(self._settled(changed_buckets))
            ).unionByName(self._newest(changes))
        return rows

    def _settled(self, buckets: Sequence[_BucketMetadata]) -> DataFrame:
        """Read the base rows of ``buckets`` without applying pending changes."""
        paths = [
            f"{self._data.path}/{bucket.folder}/bucket={bucket.first_key}"
            for bucket in buckets
            if bucket.n_rows
        ]
        schema = self._data.schema_in(self._buckets[0].folder)[:-1]
        return self._data.spark.read.schema(schema).parquet(*map(literal_path, paths))

    def _pending(
        self, buckets: Sequence[_BucketMetadata], change_sets: Sequence[_ChangeSet]
    ) -> DataFrame:
        """Read the changes in ``change_sets`` that were appended to each of ``buckets`` since it was last written."""
        bucket_ids = [bucket.first_key for bucket in buckets]
        start_versions = [bucket.changed_from for bucket in buckets]
        min_version = min(start_versions)
        changes = self._data.read_folders(
            [entry.folder for entry in change_sets if entry.newest >= min_version]
        )
        # Safe to broadcast: this is a subset of the bucket list, whose size is bounded.
        bucket_versions = broadcast(
            create_small_dataframe(
                self._data.spark,
                zip(bucket_ids, start_versions),
                "_bucket bigint, _since bigint",
            )
        )
        is_pending = expr("bucket = _bucket AND _version >= _since")
        return changes.filter(
            col("bucket").between(min(bucket_ids), max(bucket_ids))
        ).join(bucket_versions, is_pending, "left_semi")

    def _newest(self, rows: DataFrame) -> DataFrame:
        with_max_version = rows.withColumn(
            "_newest", F.max("_version").over(Window.partitionBy(self._key))
        )
        return with_max_version.filter("_version = _newest").drop("_version", "_newest")

    def _routed(self, rows: DataFrame) -> DataFrame:
        return _with_bucket_columns(
            rows, self._key, [bucket.first_key for bucket in self._buckets]
        ).drop(RANGE_COLUMN)


class KeyedTable:
    """A versioned table with a non-null integer ``key`` and at most a few rows per key.

    Each version lists its files in a manifest and reuses the previous version's live files. Like
    :class:`SnapshotTable`, an instance deletes the files it wrote once no retained version references them.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._key = key
        self._data = VersionedTable(spark, f"{path}/data")
        self._manifests = SnapshotTable(spark, f"{path}/manifest")
        # Maps each data folder written by this instance to the last version that needs it.
        self._needed_until: dict[str, int] = {}

    def at(self, number: int | None = None) -> KeyedVersion:
        """Load version ``number``, defaulting to the latest."""
        number = (
            max(self._manifests.versions(), default=0) if number is None else number
        )
        ((buckets, changes),) = self._manifests.read_rows(number)
        manifest = [_BucketMetadata(**entry) for entry in buckets], [
            _ChangeSet(**entry) for entry in changes
        ]
        return KeyedVersion(number, self._key, self._data, *manifest)

    def create(
        self, rows: DataFrame, n_rows: int, number: int | None = None
    ) -> KeyedVersion:
        """Write a full snapshot of approximately ``n_rows`` rows as version ``number``, defaulting to the next."""
        number = (
            max(self._manifests.versions(), default=-1) + 1
            if number is None
            else number
        )
        buckets = self._write_buckets(
            rows, number, [_BucketMetadata(_MIN_KEY, None, n_rows)], n_rows
        )
        return self._commit(KeyedVersion(number, self._key, self._data, buckets, []))

    def update(self, previous: KeyedVersion, rows: DataFrame) -> KeyedVersion:
        """Upsert ``rows`` into ``previous``, replacing all existing rows for their keys, and return the new version."""
        return self._commit(
            self._with_few_folders(self._compacted(self._appended(previous, rows)))
        )

    def _appended(self, previous: KeyedVersion, rows: DataFrame) -> KeyedVersion:
        number = previous.number + 1
        changes = previous._routed(
            rows.withColumn("_version", lit(number).cast("bigint"))
        )
        folder, row_counts = self._write(changes, number)
        buckets = [
            bucket.changed(row_counts.get(bucket.first_key, 0), number)
            for bucket in previous._buckets
        ]
        new_change_sets = (
            [_ChangeSet(folder, sum(row_counts.values()), number)] if row_counts else []
        )
        return replace(
            previous,
            number=number,
            _buckets=buckets,
            _changes=previous._changes + new_change_sets,
        )

    def _compacted(self, version: KeyedVersion) -> KeyedVersion:
        """Compact buckets that have reached the change threshold and drop change sets that are no longer needed."""
        to_compact = [bucket for bucket in version._buckets if bucket.is_due]
        if not to_compact:
            return version
        n_rows = sum(bucket.n_rows + bucket.n_changes for bucket in version._buckets)
        buckets = self._write_buckets(
            version._current(to_compact), version.number, to_compact, n_rows
        )
        buckets += [bucket for bucket in version._buckets if not bucket.is_due]
        min_version = min(
            (bucket.changed_from for bucket in buckets if bucket.n_changes),
            default=version.number + 1,
        )
        change_sets = [
            entry for entry in version._changes if entry.newest >= min_version
        ]
        return replace(version, _buckets=sorted(buckets), _changes=change_sets)

    def _with_few_folders(self, version: KeyedVersion) -> KeyedVersion:
        """Merge change folders by size tier, so folder count and write amplification grow only logarithmically."""
        changed_buckets = [bucket for bucket in version._buckets if bucket.n_changes]
        change_sets = []
        get_tier = attrgetter("magnitude")
        for _, group in groupby(sorted(version._changes, key=get_tier), get_tier):
            tier = list(group)
            if len(tier) >= _FOLDERS_PER_MERGE:
                folder, row_counts = self._write(
                    version._pending(changed_buckets, tier), version.number
                )
                tier = [
                    _ChangeSet(
                        folder,
                        sum(row_counts.values()),
                        max(entry.newest for entry in tier),
                    )
                ]
            change_sets += tier
        return replace(version, _changes=change_sets)

    def _write_buckets(
        self,
        rows: DataFrame,
        number: int,
        buckets: Sequence[_BucketMetadata],
        n_table_rows: int,
    ) -> list[_BucketMetadata]:
        """Write all rows for ``buckets``, splitting oversized buckets at sampled keys."""
        target_size, lower_bounds = max(
            ROWS_PER_BUCKET, n_table_rows // _MAX_BUCKETS
        ), [bucket.first_key for bucket in buckets]
        if any(
            bucket.n_rows + bucket.n_changes > 1.5 * target_size for bucket in buckets
        ):
            sample = rows.select(self._key).sample(
                fraction=min(1.0, _SAMPLES_PER_BUCKET / target_size), seed=0
            )
            lower_bounds = _split(
                lower_bounds,
                np.sort(sample.toArrow()[0].to_numpy()),
                min(target_size, _SAMPLES_PER_BUCKET),
            )
        repartitioned = (
            _with_bucket_columns(rows, self._key, lower_bounds)
            .repartitionById(len(lower_bounds), RANGE_COLUMN)
            .drop(RANGE_COLUMN)
        )
        folder, row_counts = self._write(repartitioned, number, "bucket")
        return [
            _BucketMetadata(first_key, folder, row_counts.get(first_key, 0))
            for first_key in lower_bounds
        ]

    def _write(
        self, rows: DataFrame, number: int, *partition_by: str
    ) -> tuple[str, dict[int, int]]:
        """Write ``rows`` to a new folder and return its name and the row count per bucket."""
        folder = self._data.write(
            rows.sortWithinPartitions("bucket", self._key), number, partition_by
        )
        self._needed_until[folder] = number
        return folder, dict(
            self._data.read_folders([folder]).groupBy("bucket").count().collect()
        )

    def _commit(self, version: KeyedVersion) -> KeyedVersion:
        number = version.number
        live_folders = {
            entry.folder for entry in [*version._buckets, *version._changes]
        }
        self._manifests.write_rows(
            [(version._buckets, version._changes)], _MANIFEST_SCHEMA, number
        )
        self._needed_until |= dict.fromkeys(
            live_folders & self._needed_until.keys(), number
        )
        for folder in [
            name
            for name, last_version in self._needed_until.items()
            if last_version <= number - self._manifests.n_kept
        ]:
            HadoopStorage(self._data.spark).remove(f"{self._data.path}/{folder}")
            del self._needed_until[folder]
        return version


def _with_bucket_columns(
    rows: DataFrame, key: str, lower_bounds: list[int]
) -> DataFrame:
    """Add each row's ``bucket``, identified by its lower bound, and the index of that bound in ``lower_bounds``."""
    return with_range_id(rows, key, lower_bounds[1:]).withColumn(
        "bucket", get(typed_literal(lower_bounds, "array<bigint>"), RANGE_COLUMN)
    )


def _build_key_range_filter(
    key: Column, min_keys: list[int], max_keys: list[int]
) -> Column:
    """Build a predicate for sorted, disjoint key ranges, merging the closest ones to fit ``_MAX_SCAN_RANGES``."""
    gap_indices = nlargest(
        _MAX_SCAN_RANGES - 1,
        range(1, len(min_keys)),
        key=lambda i: min_keys[i] - max_keys[i - 1],
    )
    bounds = pairwise([0, *sorted(gap_indices), len(min_keys)])
    return reduce(
        or_,
        (key.between(min_keys[start], max_keys[stop - 1]) for start, stop in bounds),
    )


def _split(
    lower_bounds: list[int], sample: np.ndarray, samples_per_bucket: int
) -> list[int]:
    """Split key ranges evenly using a sorted key sample and return the existing and new lower bounds."""
    samples_by_range = np.split(sample, np.searchsorted(sample, lower_bounds[1:]))
    splits_by_range = (
        np.array_split(keys, max(1, round(len(keys) / samples_per_bucket)))
        for keys in samples_by_range
    )
    return sorted(
        {
            *lower_bounds,
            *(int(split[0]) for splits in splits_by_range for split in splits[1:]),
        }
    )
