"""Row validation for numeric jobs. Invalid rows are rejected; vectors are never truncated or padded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, desc, expr, isnull, when

from fitloom.errors import EmptyInputError
from fitloom.functions.constants import prevent_inlining
from fitloom.functions.vectors import (
    all_finite,
    is_finite,
    is_vector,
    require_vector,
    with_intercept,
)

OK = "ok"


def example_validation_status(width: int) -> Column:
    """Return each example's first validation failure, or ``OK`` if it is valid."""
    return (
        when(isnull("features"), "no_features")
        .when(array_size("features") != width, "wrong_width")
        .when(~all_finite("features"), "bad_feature")
        .when(isnull("target"), "no_target")
        .when(~is_finite("target"), "bad_target")
        .otherwise(OK)
    )


def infer_width(df: DataFrame, column: str = "features") -> int:
    """Infer the vector width as the most frequent non-zero array length in ``column``."""
    width_counts = (
        df.groupBy(array_size(column).alias("width")).count().filter("width > 0")
    )
    most_common = width_counts.orderBy(desc("count"), "width").first()
    if most_common is None:
        raise EmptyInputError(f"no row has any {column}")
    return most_common.width


def filter_valid_vectors(
    df: DataFrame, width: int, column: str = "features"
) -> DataFrame:
    """Keep rows whose vector has exactly ``width`` values, all finite."""
    return df.filter(is_vector(column, width))


def filter_valid_examples(examples: DataFrame, width: int) -> DataFrame:
    """Keep examples with a finite target and exactly ``width`` features, all finite."""
    return filter_valid_vectors(examples.filter(is_finite("target")), width)


def filter_valid_blocks(blocks: DataFrame, width: int, min_rows: int = 1) -> DataFrame:
    """Remove invalid examples from each block.

    Drop blocks whose ``targets`` and ``features`` differ in length, or with fewer than ``min_rows`` valid examples.
    """
    valid_entries = expr(f"""
        filter(
            arrays_zip(targets, features),
            entry -> abs(entry.targets) < double('inf') AND array_size(entry.features) = {width}
                AND forall(entry.features, value -> abs(value) < double('inf'))
        )
    """)
    aligned = blocks.filter(array_size("targets") == array_size("features"))
    valid = aligned.withColumn("_kept", prevent_inlining(valid_entries)).filter(
        array_size("_kept") >= min_rows
    )
    return valid.withColumns(
        {"targets": col("_kept.targets"), "features": col("_kept.features")}
    ).drop("_kept")


def require_well_formed_examples(examples: DataFrame, width: int) -> DataFrame:
    """Add runtime checks that fail the query on a null target or a malformed feature vector."""
    target = expr(
        "coalesce(double(target), raise_error('expected a target in each row; validate the rows'))"
    )
    return examples.withColumn("target", target).withColumn(
        "features", require_vector("features", width)
    )


def add_intercept(df: DataFrame) -> DataFrame:
    """Prepend an intercept term of 1.0 to each feature vector, increasing its width by one."""
    return df.withColumn("features", with_intercept("features"))


def assemble_examples(examples: DataFrame, width: int) -> DataFrame:
    """Prepare raw examples with ``width`` features for training: drop invalid rows and prepend the intercept."""
    return add_intercept(filter_valid_examples(examples, width))
