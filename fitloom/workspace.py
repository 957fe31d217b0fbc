"""Cluster utilities for jobs: shared storage, materialization of intermediate results and partition sizing."""

from __future__ import annotations

import math
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fitloom.sources.storage import HadoopStorage

# Upper bound on tasks per shuffle. Beyond it, partitions grow instead and Spark spills sorts to disk.
MAX_TASKS = 200_000

_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_VALUES_PER_TASK = 1 << 20
_FEW_TASKS = 200
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

# Scratch folders created in each thread's active ``scratch_scope``, keyed by thread ID.
_scoped_folders: dict[int, list[str]] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fitloom-"))
    return sc.getCheckpointDir()


def generate_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for output that must outlive the application."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in the shared folder, deleted when the application or :func:`scratch_scope` exits."""
    folder = HadoopStorage(spark).make_scratch_folder(shared_folder(spark))
    _scoped_folders.get(threading.get_ident(), []).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders and tables this thread created in the block. Do not read them afterwards."""
    thread_id = threading.get_ident()
    outer_folders, _scoped_folders[thread_id] = _scoped_folders.get(thread_id), []
    try:
        yield
    finally:
        created_folders = _scoped_folders.pop(thread_id)
        if outer_folders is not None:
            _scoped_folders[thread_id] = outer_folders
        for folder in created_folders:
            HadoopStorage(spark).remove(folder)


def materialize(df: DataFrame, large_rows: bool = False) -> DataFrame:
    """Compute ``df`` once into a scratch Parquet table that survives executor loss.

    Unlike a checkpoint, the table keeps column pruning and size statistics. Set ``large_rows`` for rows of a
    megabyte or more, since Parquet otherwise buffers 100 rows before checking their size.
    """
    return _write_and_reload(create_scratch_folder(df.sparkSession), df, large_rows)


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Run :func:`materialize` and have Spark delete the upstream shuffle files when it finishes.

    By default they are only deleted after a later garbage collection, so all phases of a job may use disk at once.
    """
    with _temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df)


class RollingScratchTable:
    """A scratch table that is rewritten on each iteration, retaining only the latest version."""

    def __init__(self):
        self._folder: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize`. ``df`` may read the previous version, which is deleted after the write."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            df.sparkSession
        )
        materialized_df = _write_and_reload(self._folder, df)
        if previous_folder:
            HadoopStorage(df.sparkSession).remove(previous_folder)
        return materialized_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. If it is already cached, leave the cache unchanged."""
    storage_level = df.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def estimate_small_table_partitions(n_values: int) -> int | None:
    """Estimate a partition count for repeated scans of a small table, where more tasks would mostly add overhead.

    Return ``None`` for a large table, which should keep its partitioning because merging many partitions is slow.
    """
    n_partitions = 1 + n_values // _MIN_VALUES_PER_TASK
    return n_partitions if n_partitions <= _FEW_TASKS else None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use for a large shuffle."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_partitions_for_bytes(spark: SparkSession, n_bytes: int) -> int:
    """How many tasks it takes for none to get more than ``spark.sql.adaptive.advisoryPartitionSizeInBytes``."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    number, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", advisory_size.strip().lower()
    ).groups()
    partition_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    return min(max(1, math.ceil(n_bytes / partition_bytes)), MAX_TASKS)


def get_partition_count(df: DataFrame) -> int:
    """Return the planned partition count of ``df`` before AQE coalescing, without executing its shuffles."""
    # With AQE enabled, the shuffles would run here and again when the DataFrame is used.
    with _temporary_conf(df.sparkSession, _AQE_ENABLED_CONF, "false"):
        return df.select(lit(0)).rdd.getNumPartitions()


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config for the duration of the block."""
    previous_value = spark.conf.get(name, None)
    if previous_value == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def _write_and_reload(
    folder: str, df: DataFrame, large_rows: bool = False
) -> DataFrame:
    df.write.mode("append").options(
        **(_SMALL_ROW_GROUP_OPTIONS if large_rows else {})
    ).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
