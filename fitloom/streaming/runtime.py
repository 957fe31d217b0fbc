"""Shared streaming utilities: query startup, append and snapshot sinks, and message deduplication.

Every job takes a trigger interval, ``every``. A value such as ``"1 minute"`` keeps the query running; without one,
the query processes the available data and stops, and the next run resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fitloom.sources.versioned import SnapshotTable
from fitloom.workspace import scratch_scope

# Duplicates can arrive arbitrarily late, so deduplication state cannot expire and must be kept off-heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_messages(messages: DataFrame, key: str = "message_id") -> DataFrame:
    """Deduplicate messages by ``key``, however late the duplicates arrive. The state holds one key per message.

    Streaming deduplication has no partial aggregation step, so duplicates are first dropped within each Arrow batch.
    This prevents a heavily redelivered message from overloading the task that handles its key.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[key].to_numpy(zero_copy_only=False), return_index=True)[
                    1
                ]
            )

    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        [key]
    )


def append_to_table(
    df: DataFrame,
    folder: str,
    name: str,
    every: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to the Parquet table ``folder/name`` with exactly-once semantics."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", f"{folder}/{name}")
        .partitionBy(*partition_by)
    )
    return _start_query(df, writer, folder, every)


def publish_snapshots(
    agg_df: DataFrame, folder: str, name: str, every: str | None
) -> StreamingQuery:
    """Publish the complete result of a streaming aggregation as the table ``name`` after every micro-batch."""
    table = SnapshotTable(agg_df.sparkSession, f"{folder}/{name}")

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, version=batch_id)

    return _start_query(
        agg_df,
        agg_df.writeStream.outputMode("complete").foreachBatch(write_snapshot),
        folder,
        every,
    )


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with every micro-batch and its batch ID.

    The last batch is replayed after a crash, so ``process_batch`` must build on the previous batch's output, never
    on its own earlier attempt. Any scratch tables it creates are cleaned up when the micro-batch ends.
    """

    def process_in_scratch_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch, batch_id)

    return _start_query(
        df, df.writeStream.foreachBatch(process_in_scratch_scope), folder, every
    )


def _start_query(
    df: DataFrame, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config when it starts, so the defaults can be unset afterwards.
    conf = df.sparkSession.conf
    unset_keys = [key for key in _STATE_STORE_DEFAULTS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STATE_STORE_DEFAULTS[key])
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)
