"""A job that splits raw examples into valid and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fitloom.errors import InvalidInputError
from fitloom.jobs.outputs import publish_table, read_output
from fitloom.operators.ordering import head_row
from fitloom.operators.validation import (
    OK,
    example_validation_status,
    filter_valid_examples,
)


def validate_examples(
    examples: DataFrame, width: int, output: str, strict: bool = False
) -> DataFrame:
    """Publish valid rows to ``examples`` and invalid rows to ``quarantine``, with the failure reason in ``verdict``.

    Returns ``n_rows`` and ``first_example_id`` grouped by ``source_id`` and ``verdict``. With ``strict``, any invalid
    row raises ``InvalidInputError``: ``quarantine`` is still written for inspection, but ``examples`` is not.
    """
    spark = examples.sparkSession
    with_status = examples.withColumn("verdict", example_validation_status(width))
    publish_table(with_status.filter(col("verdict") != OK), output, "quarantine")
    quarantine = read_output(spark, output, "quarantine")
    if strict and (
        invalid_row := head_row(
            quarantine.select("example_id", "verdict"), "example_id"
        ).first()
    ):
        raise InvalidInputError(
            f"example {invalid_row.example_id} is unusable: {invalid_row.verdict}"
        )
    publish_table(filter_valid_examples(examples, width), output, "examples")

    # Count from the written tables to read just two id columns instead of rescanning all the features.
    written = (
        read_output(spark, output, "examples")
        .withColumn("verdict", lit(OK))
        .unionByName(quarantine)
    )
    return written.groupBy("source_id", "verdict").agg(
        count("*").alias("n_rows"), F.min("example_id").alias("first_example_id")
    )
