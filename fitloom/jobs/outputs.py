"""Helpers for a job's output directory, which holds one versioned table per result."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fitloom.sources.small_tables import create_small_dataframe
from fitloom.sources.versioned import SnapshotTable, VersionedTable

logger = logging.getLogger(__name__)


def publish_table(
    df: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Write the table ``name``, atomically replacing the version visible to readers."""
    SnapshotTable(df.sparkSession, f"{output}/{name}").write(
        df, partition_by=partition_by
    )
    logger.info("published %s/%s", output, name)


def read_output(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the latest published version of the table ``name``."""
    return VersionedTable(spark, f"{output}/{name}").read()


def publish_input_report(
    spark: SparkSession, output: str, n_rows: int, n_used: int, kind: str = "input"
) -> None:
    """Log the number of rows rejected by validation and publish the counts as the table ``<kind>_report``."""
    n_rejected = n_rows - n_used
    level = logging.WARNING if n_rejected else logging.INFO
    logger.log(level, "set aside %d of %d %s rows", n_rejected, n_rows, kind)
    report = create_small_dataframe(
        spark,
        [(n_rows, n_used, n_rejected)],
        "n_rows bigint, n_used bigint, n_set_aside bigint",
    )
    publish_table(report, output, f"{kind}_report")
