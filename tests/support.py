"""Shared test helpers for Spark session setup, DuckDB reference queries and approximate row comparison."""

from __future__ import annotations

import json
import math
import os
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fitloom.sources.small_tables import create_small_dataframe

NAN, INF = math.nan, math.inf
ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def create_local_session() -> SparkSession:
    """Create a local session that retries each failed task once, to mimic task retries on a cluster."""
    spark = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        # Use a large UTC offset to catch dates that are computed in the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order. Floats use a tolerance, but null, NaN and infinities must match exactly."""
    actual = sorted(map(tuple, actual), key=_order)
    expected = sorted(map(tuple, expected), key=_order)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def create_examples_df(spark: SparkSession, x, y) -> DataFrame:
    """Create a three-partition DataFrame of features and targets with zero-based IDs."""
    rows = zip(range(len(y)), np.asarray(y, dtype=float), np.asarray(x, dtype=float))
    return create_small_dataframe(
        spark, rows, "id bigint, target double, features array<double>"
    ).repartition(3)


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def inject_first_attempt_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task's first attempt fail after emitting its output."""

    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this attempt is lost")

    # mapInArrow does not support column names that contain a dot.
    renamed_df = df.toDF(*map(str, range(len(df.columns))))
    return renamed_df.mapInArrow(yield_then_fail_first_attempt, renamed_df.schema).toDF(
        *df.columns
    )


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of task input, output and shuffle metrics, populated on exit from a dedicated event log."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "work").read_text().splitlines())
    for task in (event["Task Metrics"] for event in events if "Task Metrics" in event):
        shuffle = task["Shuffle Write Metrics"]
        metrics.update(
            read=task["Input Metrics"]["Records Read"],
            written=task["Output Metrics"]["Records Written"],
        )
        metrics.update(
            shuffled=shuffle["Shuffle Records Written"],
            shuffled_bytes=shuffle["Shuffle Bytes Written"],
        )
        metrics["most_fetched"] = max(
            metrics["most_fetched"], task["Shuffle Read Metrics"]["Total Records Read"]
        )
    assert metrics["read"]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _order(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [f"{value:.5e}" for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and expected is not None:
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
