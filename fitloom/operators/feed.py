"""Change data capture (CDC) feed of example inserts, updates and deletes, with at-least-once, unordered delivery.

A message has ``message_id``, ``example_id``, ``recorded_at``, ``withdrawn``, ``target`` and ``features``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import any_value, col, lit, max_by, struct, when


def version_key() -> Column:
    """Return the sort key for an example's versions: ``recorded_at`` (nulls first), then ``message_id``."""
    return struct("recorded_at", "message_id")


def compute_changes(current: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` version of each example changed by ``messages``; ``old`` is null for a new key.

    ``current`` has at most one row per example and may omit columns that are not used to order versions. Duplicate and
    stale messages are ignored. Partial aggregation reduces each task's messages to one per example before the shuffle.
    """
    record = struct(*messages.columns)
    combined = current.withColumn("_current", lit(True)).unionByName(
        messages, allowMissingColumns=True
    )
    old = any_value(when(col("_current"), record), ignoreNulls=True)
    new = max_by(record, version_key())
    versions = combined.groupBy("example_id").agg(old.alias("old"), new.alias("new"))
    return versions.filter(
        "old IS NULL OR NOT new.message_id <=> old.message_id"
    ).select("old", "new")


def as_initial_messages(examples: DataFrame) -> DataFrame:
    """Convert stored examples to initial snapshot messages that sort before all feed messages."""
    return examples.select(
        "example_id",
        lit(None).cast("bigint").alias("message_id"),
        lit(None).cast("timestamp").alias("recorded_at"),
        lit(False).alias("withdrawn"),
        "target",
        "features",
    )
