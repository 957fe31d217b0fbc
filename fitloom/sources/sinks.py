"""Sinks that pass rows to a user-supplied writer with side effects, such as an export to an external system.

Writers run on the executors, in no particular order. Delivery is at-least-once: a retried task sends its rows to
the writer again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitloom.sources.storage import HadoopStorage, arrow_location, literal_path

PartitionWriter = Callable[[Iterator[pa.RecordBatch]], None]


def foreach_partition(df: DataFrame, writer: PartitionWriter) -> None:
    """Call ``writer`` once per partition with its rows as Arrow batches, so it can reuse a single connection."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer(batches)
        return iter(())

    df.mapInArrow(write_partition, "nothing boolean").write.format("noop").mode(
        "append"
    ).save()


def foreach_row(df: DataFrame, write_row: Callable[[dict], None]) -> None:
    """Call ``write_row`` with every row as a dict."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        for batch in batches:
            for row in batch.to_pylist():
                write_row(row)

    foreach_partition(df, write_partition)


class ParquetPartitionWriter:
    """Write each partition to its own Parquet file in a shared directory.

    Each file is written to a temporary path and renamed when complete. All attempts for a partition use the same
    final name, so task retries do not produce duplicate rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._uri = HadoopStorage(spark).uri(folder)
        self._run = uuid.uuid4().hex
        file_system, path = arrow_location(self._uri)
        file_system.create_dir(path)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> None:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        task_context = TaskContext.get()
        file_system, path = arrow_location(self._uri)
        file_name = f"part-{self._run}-{task_context.stageId()}-{task_context.partitionId()}.parquet"
        # Spark does not read files whose names start with an underscore.
        temp_path = f"{path}/_{task_context.taskAttemptId()}-{file_name}"
        with pq.ParquetWriter(
            temp_path, first_batch.schema, filesystem=file_system
        ) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
        file_system.move(temp_path, f"{path}/{file_name}")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all rows in the output directory."""
        return spark.read.schema(schema).parquet(literal_path(self._folder))
