"""Streaming jobs that score a feed of raw examples with ``width`` features against pre-validated models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull
from pyspark.sql.streaming import StreamingQuery

from fitloom.functions.dates import utc_day
from fitloom.operators.scoring import half_mean_square, score
from fitloom.operators.validation import (
    add_intercept,
    filter_valid_examples,
    filter_valid_vectors,
)
from fitloom.streaming.runtime import (
    append_to_table,
    publish_snapshots,
    deduplicate_messages,
)

_PREDICTIONS_SCHEMA = "model_id bigint, message_id bigint, example_id bigint, prediction double, residual double"


def score_feed(
    feed: DataFrame,
    models: DataFrame,
    width: int,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one prediction per model for each distinct, non-withdrawn message with valid features.

    Corrections are scored as separate messages, and predictions are never retracted. See :func:`read_predictions`.
    """
    valid_df = filter_valid_vectors(feed.filter(~col("withdrawn")), width)
    messages = deduplicate_messages(
        valid_df.select("message_id", "example_id", "target", "features")
    )
    scored_df = score(add_intercept(messages), models, width + 1)
    predictions = scored_df.select(
        "model_id", "message_id", "example_id", "prediction", "residual"
    )
    return append_to_table(predictions, folder, "predictions", every)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions written so far by :func:`score_feed`. ``residual`` is null unless the target was finite."""
    return spark.read.schema(_PREDICTIONS_SCHEMA).parquet(f"{folder}/predictions")


def monitor_daily_cost(
    feed: DataFrame,
    models: DataFrame,
    width: int,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``daily_cost`` table: ``n_messages``, ``cost`` and ``mean_residual`` by model and UTC day.

    There is no watermark, so a message counts toward its ``recorded_day`` however late it arrives.
    """
    valid_df = filter_valid_examples(
        feed.filter(~col("withdrawn") & isnotnull("recorded_at")), width
    )
    messages = valid_df.select(
        "message_id", utc_day("recorded_at").alias("recorded_day"), "target", "features"
    )
    scored_df = score(add_intercept(deduplicate_messages(messages)), models, width + 1)
    metrics_df = scored_df.groupBy("model_id", "recorded_day").agg(
        count("*").alias("n_messages"),
        half_mean_square(),
        avg("residual").alias("mean_residual"),
    )
    return publish_snapshots(metrics_df, folder, "daily_cost", every)
