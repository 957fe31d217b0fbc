"""Lasso regression: least squares with an L1 penalty, which produces sparse weights."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fitloom.errors import DivergedError, EmptyInputError
from fitloom.operators.key_ranges import SortKey
from fitloom.operators.moments import collect_moments, sum_moments
from fitloom.operators.ordering import with_row_index
from fitloom.sources.small_tables import create_small_dataframe

# Maximum violation of the optimality (KKT) conditions per weight, relative to the penalty.
_TOLERANCE = 1e-4
_MAX_SWEEPS = 100_000


def lasso_path(
    examples: DataFrame,
    width: int,
    order: SortKey,
    n_levels: int,
    holdout_interval: int,
) -> DataFrame:
    """Compute the lasso regularization path, holding out every ``holdout_interval``-th example for validation.

    The first feature must be the constant 1.0; its weight, the intercept, is not penalized. ``level`` 0 corresponds
    to the smallest ``penalty`` that keeps all other weights at zero, and each level halves it. Return one row per
    level, starting at 1, with ``weights``, ``holdout_cost`` and ``is_best``, which flags the first level with the
    lowest holdout cost. All levels share one pass over the examples.
    """
    if n_levels < 1 or holdout_interval < 2:
        raise ValueError(
            "the path needs at least one level, and may hold out at most every second example"
        )
    split_df = with_row_index(examples, order).withColumn(
        "held_out", col("row_idx") % holdout_interval == 0
    )
    moments_by_split = collect_moments(
        sum_moments(split_df, width, "held_out"), width, "held_out"
    )
    if False not in moments_by_split:
        raise EmptyInputError("there is no usable example left to train on")
    means, centered = moments_by_split[False].centered()
    covariances = centered.factor.T @ centered.factor / centered.n_rows

    coefficients, rows = np.zeros(width - 1), []
    for level in range(1, n_levels + 1):
        penalty = np.abs(covariances[:-1, -1]).max() / 2**level
        coefficients = _coordinate_descent(covariances, penalty, coefficients)
        weights = np.append(means[-1] - means[:-1] @ coefficients, coefficients)
        rows.append(
            (level, penalty, weights, moments_by_split[True].measure(weights).cost)
        )
    best_row = min(rows, key=lambda row: row[-1])
    schema = "level int, penalty double, weights array<double>, holdout_cost double, is_best boolean"
    return create_small_dataframe(
        examples.sparkSession, [(*row, row is best_row) for row in rows], schema
    )


def _coordinate_descent(
    covariances: np.ndarray, penalty: float, initial_weights: np.ndarray
) -> np.ndarray:
    """Minimize the lasso objective by coordinate descent with soft thresholding (Friedman et al., 2007)."""
    feature_cov = covariances[:-1, :-1]
    weights = initial_weights.copy()
    for _ in range(_MAX_SWEEPS):
        gradient = feature_cov @ weights - covariances[:-1, -1]
        violations = np.where(
            weights == 0,
            np.abs(gradient) - penalty,
            np.abs(gradient + penalty * np.sign(weights)),
        )
        if np.all(violations <= _TOLERANCE * penalty):
            return weights
        for pos in np.flatnonzero(violations > _TOLERANCE * penalty):
            variance = feature_cov[pos, pos]
            residual_cov = variance * weights[pos] - gradient[pos]
            new_weight = (
                residual_cov - min(max(residual_cov, -penalty), penalty)
            ) / variance
            gradient += feature_cov[pos] * (new_weight - weights[pos])
            weights[pos] = new_weight
    raise DivergedError(
        f"the fit under the penalty {penalty} does not settle; scale the features"
    )
