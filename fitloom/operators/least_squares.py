"""Ordinary least squares and influence diagnostics. The first feature must be the constant 1.0."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, isnull, lit, when

from fitloom.functions.constants import typed_literal, prevent_inlining
from fitloom.functions.matrices import to_matrix
from fitloom.functions.vectors import dot
from fitloom.operators.moments import (
    NOISE_TOLERANCE,
    Moments,
    collect_moments,
    combined,
    sum_moments,
    total_moments,
)
from fitloom.sources.small_tables import create_small_dataframe

# Above this leverage, the leave-one-out formula loses precision, so the model is refitted instead.
# Leverages sum to the feature count, so at most about that many examples can exceed the threshold.
_MAX_LEVERAGE = 0.9


class Solution(NamedTuple):
    """The minimum-norm least squares ``weights`` and the ``whitening`` matrix.

    ``whitening`` maps features to coordinates with unit second moments. Its column count is the rank of the features.
    """

    weights: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, moments: Moments) -> Solution:
        features = moments.factor[:, :-1]
        targets = moments.factor[:, -1]
        # Scale all features to the same magnitude so that the numerical rank is independent of units.
        scales = np.abs(features).max(axis=0, initial=0)
        scales[scales == 0] = 1
        u, sigma, vt = np.linalg.svd(features / scales)
        directions = vt.T / scales[:, None]
        rank = np.sum(sigma > NOISE_TOLERANCE * sigma.max(initial=0))
        whitening = directions[:, :rank] / sigma[:rank]
        weights = whitening @ (targets @ u[:, :rank])
        null_basis = np.linalg.qr(directions[:, rank:]).Q
        return cls(weights - null_basis @ (weights @ null_basis), whitening)

    @property
    def is_unique(self) -> bool:
        return self.whitening.shape[1] == len(self.weights)


def solve_least_squares(moments: Moments) -> np.ndarray:
    """Return the minimum-norm least squares weights for the examples summarized by ``moments``."""
    return Solution.of(moments).weights


def least_squares_fit(examples: DataFrame, width: int) -> DataFrame:
    """Return the minimum-norm least squares fit as a single row, or no rows for empty input.

    The columns are ``weights``, ``n_examples``, ``cost`` and ``r_squared``, which is null if all targets are equal.
    """
    schema = "weights array<double>, n_examples bigint, cost double, r_squared double"
    moments = total_moments(examples, width)
    if not moments.n_rows:
        return create_small_dataframe(examples.sparkSession, [], schema)
    weights = solve_least_squares(moments)
    cost = moments.measure(weights).cost
    baseline_cost = moments.centered()[1].measure(np.zeros(width - 1)).cost
    r_squared = 1 - cost / baseline_cost if baseline_cost else None
    return create_small_dataframe(
        examples.sparkSession, [(weights, moments.n_rows, cost, r_squared)], schema
    )


def influential_examples(
    examples: DataFrame, width: int, key: str, threshold_factor: float = 4.0
) -> DataFrame:
    """Return the examples whose ``influence`` (Cook's distance) exceeds ``threshold_factor`` divided by the row count.

    Each row includes its ``residual`` under the full fit and its leave-one-out residual, ``left_out_residual``.
    The leave-one-out fits are derived from the full fit using leverages, so this takes three passes and does not
    shuffle the examples. An example is omitted if either fit is not unique, and the result is empty if the fit is
    perfect. ``key`` must be a unique integer column.
    """
    moments = total_moments(examples, width)
    fit = Solution.of(moments)
    rss = 2 * moments.n_rows * moments.measure(fit.weights).cost
    if (
        moments.n_rows <= width
        or not fit.is_unique
        or rss**0.5 <= NOISE_TOLERANCE * np.linalg.norm(moments.factor[:, -1])
    ):
        null_double = lit(None).cast("double")
        return examples.withColumns(
            dict.fromkeys(["residual", "left_out_residual", "influence"], null_double)
        ).limit(0)

    @arrow_udf("double")
    def compute_leverage(features: pa.Array) -> pa.Array:
        return pa.array(
            np.square(to_matrix(features, width) @ fit.whitening).sum(axis=1)
        )

    leverage = col("_leverage")
    residual = col("residual")
    leverage_df = examples.withColumn(
        "_leverage", prevent_inlining(compute_leverage("features"))
    )
    refits_df = _leave_one_out_refits(
        leverage_df.withColumn("_alone", when(leverage > _MAX_LEVERAGE, col(key))),
        width,
        fit.weights,
    )
    scored_df = (
        leverage_df.join(broadcast(refits_df), col(key) == col("_alone"), "left")
        .withColumn("_weights", typed_literal(fit.weights.tolist(), "array<double>"))
        .withColumn("residual", dot("features", "_weights", width) - col("target"))
    )
    loo_residual = when(isnull("_alone"), residual / (1 - leverage)).otherwise(
        col("_left_out")
    )
    squared_shift = when(
        isnull("_alone"), leverage * loo_residual * loo_residual
    ).otherwise(col("_shift"))
    influence = squared_shift / float(width * rss / (moments.n_rows - width))
    influence_df = scored_df.withColumns(
        {"left_out_residual": loo_residual, "influence": influence}
    )
    return influence_df.filter(
        col("influence") > threshold_factor / moments.n_rows
    ).drop("_leverage", "_weights", *refits_df.columns)


def _leave_one_out_refits(
    examples: DataFrame, width: int, weights: np.ndarray
) -> DataFrame:
    """Run a leave-one-out refit for each example with a non-null ``_alone``.

    Return each such example's leave-one-out residual and the sum of squared changes in all predictions.
    """
    moments_by_key = collect_moments(
        sum_moments(examples, width, "_alone"), width, "_alone"
    )
    features = combined(list(moments_by_key.values())).factor[:, :-1]
    rows = []
    for excluded_key in moments_by_key.keys() - {None}:
        refit = Solution.of(
            combined(
                [
                    moments
                    for key, moments in moments_by_key.items()
                    if key != excluded_key
                ]
            )
        )
        # For a single example, the gradient with respect to the intercept equals the residual.
        loo_residual = moments_by_key[excluded_key].measure(refit.weights).gradient[0]
        squared_shift = np.square(features @ (refit.weights - weights)).sum()
        rows.append(
            (excluded_key, loo_residual, squared_shift)
            if refit.is_unique
            else (excluded_key, None, None)
        )
    return create_small_dataframe(
        examples.sparkSession, rows, "_alone bigint, _left_out double, _shift double"
    )
