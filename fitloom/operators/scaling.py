"""Training on standardized features, for inputs whose scales and offsets vary widely."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import zip_with

from fitloom.errors import EmptyInputError
from fitloom.functions.constants import typed_literal
from fitloom.operators.descent import UpdateRule, validate_measurement
from fitloom.operators.moments import Moments, empty_moments, total_moments
from fitloom.operators.validation import add_intercept
from fitloom.sources.small_tables import create_small_dataframe

_SCHEMA = (
    "input_means array<double>, input_stds array<double>, scaled_weights array<double>, slopes array<double>, "
    "n_examples bigint, intercept double, cost double"
)


def centered_moments(examples: DataFrame, width: int) -> tuple[np.ndarray, Moments]:
    """Return the feature and target means and the centered moments of validated examples with no intercept term."""
    first_row = examples.select("features").first()
    if first_row is None:
        return np.zeros(width + 1), empty_moments(width)
    # Subtract a reference row so that constant columns become exactly zero and the others keep their precision.
    shifted = zip_with(
        "features",
        typed_literal(first_row.features, "array<double>"),
        lambda value, offset: value - offset,
    )
    means, centered = total_moments(
        add_intercept(examples.withColumn("features", shifted)), width + 1
    ).centered()
    return means + np.append(first_row.features, 0), centered


def train_standardized(
    examples: DataFrame, width: int, rule: UpdateRule, steps: int
) -> DataFrame:
    """Center and scale validated examples with no intercept term, then train from zero-initialized weights.

    Returns a single row with ``input_means``, population ``input_stds``, ``scaled_weights``, the same model in the
    original units as ``slopes`` and ``intercept``, ``n_examples`` and ``cost``. Constant features get zero weight.
    The moments are standardized instead of the rows, so one pass is enough. Raises an error if the input is empty or
    the cost is not finite.
    """
    means, centered = centered_moments(examples, width)
    if not centered.n_rows:
        raise EmptyInputError("there is no usable example")
    input_means, target_mean = means[:-1], means[-1]

    stds = np.linalg.norm(centered.factor[:, :-1], axis=0) / np.sqrt(centered.n_rows)
    scales = np.divide(1, stds, out=np.zeros(width), where=stds > 0)
    standardized = Moments(centered.n_rows, centered.factor * np.append(scales, 1))
    weights = standardized.descend(rule, steps)
    metrics = validate_measurement(standardized.measure(weights))
    slopes = weights * scales
    row = (
        input_means,
        stds,
        weights,
        slopes,
        metrics.n_rows,
        target_mean - slopes @ input_means,
        metrics.cost,
    )
    return create_small_dataframe(examples.sparkSession, [row], _SCHEMA)
