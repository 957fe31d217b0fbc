"""Input tables for the built-in queries. Each is a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.blocks import unpack_blocks
from fitloom.operators.centers import AnyCenters, load_centers
from fitloom.operators.validation import assemble_examples, filter_valid_vectors

SCHEMAS = {
    "examples": "example_id bigint, source_id bigint, recorded_at timestamp, target double, features array<double>",
    "example_feed": (
        "message_id bigint, example_id bigint, source_id bigint, recorded_at timestamp, arrived_at timestamp, "
        "withdrawn boolean, target double, features array<double>"
    ),
    "example_blocks": "block_id bigint, targets array<double>, features array<array<double>>",
    "wide_examples": "wide_id bigint, target double, features array<double>",
    "feature_series": "feature_seq bigint, feature double",
    "target_series": "target_seq bigint, target double",
    "points": "point_id bigint, source_id bigint, recorded_at timestamp, arrived_at timestamp, features array<double>",
    "point_lines": "file_id bigint, line_no bigint, line_text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "start_centers": "cluster_id bigint, center array<double>",
    "trial_weights": "model_id bigint, weights array<double>",
    "train_settings": "setting_id bigint, optimizer string, n_steps int, alpha double, momentum double",
}

EXAMPLE_WIDTH = 8
MODEL_WIDTH = EXAMPLE_WIDTH + 1
WIDE_EXAMPLE_WIDTH = 256
POINT_WIDTH = 16
EMBEDDING_WIDTH = 64


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a raw table, including invalid rows."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of ``examples`` and add the intercept term."""
    return assemble_examples(load(spark, data_dir, "examples"), EXAMPLE_WIDTH)


def load_block_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the valid examples from ``example_blocks`` and add the intercept term."""
    return assemble_examples(
        unpack_blocks(load(spark, data_dir, "example_blocks")), EXAMPLE_WIDTH
    )


def load_trial_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the linear models that have valid weight vectors."""
    return filter_valid_vectors(
        load(spark, data_dir, "trial_weights"), MODEL_WIDTH, "weights"
    )


def load_valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_vectors(load(spark, data_dir, "points"), POINT_WIDTH)


def load_valid_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_vectors(
        load(spark, data_dir, "start_centers"), POINT_WIDTH, "center"
    )


def start_centers(spark: SparkSession, data_dir: str) -> AnyCenters:
    """Load the valid input centers for initializing k-means."""
    return load_centers(load_valid_centers(spark, data_dir), POINT_WIDTH)


def load_embedding_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all embeddings as points, including invalid rows. Downstream operators cast the floats to double."""
    return load(spark, data_dir, "embeddings").withColumnRenamed(
        "embedding", "features"
    )
