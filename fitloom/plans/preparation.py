"""Queries that generate, validate and reshape examples before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.jobs import validation
from fitloom.operators import blocks
from fitloom.plans.tables import EXAMPLE_WIDTH, load, load_training_examples
from fitloom.sources import synthetic
from fitloom.workspace import generate_output_path


def generate_linear_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ``3 + 10 x`` plus seeded noise, with the same row count as the ``examples`` table."""
    return synthetic.generate_linear_data(
        spark, load(spark, data_dir, "examples").count()
    )


def validate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the examples into valid and quarantine tables, and count rows by source and validation status."""
    examples = load(spark, data_dir, "examples")
    return validation.validate_examples(
        examples, EXAMPLE_WIDTH, generate_output_path(spark, "validation")
    )


def assemble_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid examples with an intercept term of 1.0 prepended to their features."""
    return load_training_examples(spark, data_dir).select(
        "example_id", "target", "features"
    )


def pack_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute the valid examples round-robin into blocks of ten or more rows."""
    return blocks.pack_blocks(
        load_training_examples(spark, data_dir), "example_id", block_size=10
    )


def unpack_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the input blocks into one row per example, skipping blocks whose two arrays differ in length."""
    return blocks.unpack_blocks(load(spark, data_dir, "example_blocks"))


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and feature dimensions of the input blocks, and count the malformed ones."""
    return blocks.dataset_shape(load(spark, data_dir, "example_blocks"))
