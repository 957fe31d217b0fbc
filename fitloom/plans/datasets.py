"""Queries that map, aggregate, group, sort and export datasets."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from fitloom.functions.dates import utc_day
from fitloom.functions.vectors import is_finite, norm
from fitloom.operators import folds, ordering, rows, summaries
from fitloom.operators.custom_order import natural_order, sort_with_comparator
from fitloom.operators.key_ranges import Descending
from fitloom.plans.tables import EXAMPLE_WIDTH, POINT_WIDTH, load, load_valid_points
from fitloom.sources.sinks import ParquetPartitionWriter, foreach_partition
from fitloom.workspace import generate_output_path

_EXAMPLE_LISTS = {"example_ids": "example_id", "targets": "target"}


def map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the width and L2 norm of each feature vector in ``wide_examples``."""

    def compute_metrics(row: DataFrame) -> dict[str, Column]:
        return {"width": array_size(row.features), "norm": norm("features")}

    return rows.map_rows(
        load(spark, data_dir, "wide_examples"), compute_metrics, keep=["wide_id"]
    )


def flat_map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each example's features into sparse form, with one row per finite, non-zero entry."""
    entries = rows.flat_map_rows(
        load(spark, data_dir, "examples"),
        lambda row: row.features,
        ["example_id"],
        "feature",
    )
    return entries.filter(is_finite("feature") & (col("feature") != 0))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in ``example_feed``, including duplicates."""
    return rows.count_rows(load(spark, data_dir, "example_feed"))


def reduce_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the finite values of ``target_series``: first, last, min, max, maximum drawdown and path length."""
    series = load(spark, data_dir, "target_series").filter(is_finite("target"))
    return summaries.series_summary(series, "target", "target_seq")


def aggregate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, variance and range of each feature over examples of the expected width."""
    examples = load(spark, data_dir, "examples").filter(
        array_size("features") == EXAMPLE_WIDTH
    )
    return summaries.feature_summary(examples, EXAMPLE_WIDTH)


def group_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect example IDs and targets by source and UTC day, preserving input order."""
    return folds.group_collect(
        load(spark, data_dir, "examples"),
        _source_and_day(),
        "example_id",
        _EXAMPLE_LISTS,
    )


def group_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the groups of ``group_collect`` into consecutive chunks of up to 100 examples to bound the row size."""
    examples = load(spark, data_dir, "examples")
    return folds.group_chunks(
        examples, _source_and_day(), "example_id", _EXAMPLE_LISTS, chunk_rows=100
    )


def vector_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise sum of the valid points for each source."""
    sums = folds.vector_sum(
        load_valid_points(spark, data_dir), "features", POINT_WIDTH, ["source_id"]
    )
    return rows.explode_vectors(sums, total="total").select(
        "source_id", "pos", "total", col("n_rows").alias("n_points")
    )


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row indices to the examples in input order."""
    return ordering.with_row_index(
        load(spark, data_dir, "examples").select("example_id"), "example_id"
    )


def sort_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable-sort the examples by their count of finite features above 0.5, in descending order."""
    n_high = array_size(
        F.filter("features", lambda value: (value > 0.5) & (value < math.inf))
    )
    keyed = load(spark, data_dir, "examples").select(
        "example_id", n_high.alias("sort_key")
    )
    return ordering.sort_by(
        keyed, "sort_key", input_order="example_id", descending=True
    )


def sort_with_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort ``point_lines`` in natural order (9 before 10), preserving input order for ties."""
    return sort_with_comparator(
        load(spark, data_dir, "point_lines"),
        "line_text",
        natural_order,
        "file_id",
        "line_no",
    )


def take_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 examples with the largest finite targets."""
    labelled = load(spark, data_dir, "examples").filter(is_finite("target"))
    top = ordering.take_first(labelled, 100, Descending("target"), "example_id")
    return top.select("sort_pos", "example_id", "source_id", "target")


def head_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first example and its feature width, or no rows if the table is empty."""
    examples = load(spark, data_dir, "examples").select(
        "example_id", "target", array_size("features").alias("width")
    )
    return ordering.head_row(examples, "example_id")


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ``feature_series`` and ``target_series`` by row position."""
    features = load(spark, data_dir, "feature_series")
    targets = load(spark, data_dir, "target_series")
    return ordering.zip_by_position(features, "feature_seq", targets, "target_seq")


def foreach_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all examples with a partition writer on the executors, then read the output back."""
    exported = load(spark, data_dir, "examples").select(
        "example_id", "source_id", "target", array_size("features").alias("width")
    )
    writer = ParquetPartitionWriter(spark, generate_output_path(spark, "export"))
    foreach_partition(exported, writer)
    return writer.read(spark, exported.schema)


def _source_and_day() -> dict[str, Column]:
    return {"source_id": col("source_id"), "recorded_day": utc_day("recorded_at")}
