"""Queries that draw reproducible, exact-size samples using the default seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators import sampling
from fitloom.operators.centers import cluster_members
from fitloom.operators.key_ranges import KeyRanges
from fitloom.operators.minibatch import MiniBatches, minibatch
from fitloom.plans.tables import (
    load,
    start_centers,
    load_training_examples,
    load_valid_points,
)
from fitloom.workspace import materialize


def sample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 500 examples without replacement. Raises an error if the input has fewer rows."""
    return sampling.sample_n(_load_targets(spark, data_dir), "example_id", 500)


def sample_exact_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 10% of the examples."""
    return sampling.sample_exact_fraction(
        _load_targets(spark, data_dir), "example_id", 0.1
    )


def sample_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample examples with replacement, drawing exactly 1.2 times the input row count."""
    sampled = sampling.sample_with_replacement(
        _load_targets(spark, data_dir), "example_id", fraction=1.2
    )
    return sampled.select("draw_no", "example_id", "target")


def minibatch_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mini-batch of 10% of the input blocks, or 10% of each block's rows with fewer than ten blocks."""
    return minibatch(load(spark, data_dir, "example_blocks"), "block_id", 0.1)


def minibatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mini-batch of 10% of the rows in each of five round-robin blocks (too few for block-level sampling)."""
    ranges = KeyRanges(load_training_examples(spark, data_dir), "example_id")
    batches = MiniBatches(ranges.numbered(), ranges.n_rows, n_blocks=5, fraction=0.1)
    return batches.select([1]).select("example_id", "block_no", "target")


def cluster_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a 10% stratified sample with at least one point per cluster, so small clusters stay represented."""
    members = cluster_members(
        load_valid_points(spark, data_dir), start_centers(spark, data_dir)
    )
    # The sampler reads its input twice; materializing the two ID columns is cheaper than recomputing the assignments.
    assignments = materialize(members.select("point_id", "cluster_id"))
    sampled = sampling.sample_by_group(assignments, ["cluster_id"], "point_id", 0.1)
    return sampled.withColumnRenamed("group_size", "cluster_size")


def _load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "examples").select("example_id", "source_id", "target")
