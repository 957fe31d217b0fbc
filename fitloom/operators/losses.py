"""Loss functions evaluated with a single aggregation over the batch at each step."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, log1p

from fitloom.functions.constants import typed_literal, prevent_inlining
from fitloom.functions.vectors import UNROLLED_WIDTH, dot
from fitloom.operators.descent import Measurement
from fitloom.operators.folds import vector_sum

# Any function that evaluates weights on a DataFrame of examples, e.g. a ``RowLoss`` plus a regularization term.
# A ``BlockLoss`` takes blocks instead.
Loss = Callable[[DataFrame, np.ndarray], Measurement]


@dataclass(frozen=True, eq=False)
class RowLoss:
    """The loss of a linear model, defined by two expressions over the ``prediction`` and ``target`` columns.

    ``cost`` is the per-row loss and ``slope`` is its derivative with respect to the prediction, so a row's gradient is
    ``slope`` times its features.
    """

    cost: Column
    slope: Column

    def __call__(self, examples: DataFrame, weights: np.ndarray) -> Measurement:
        width = len(weights)
        scored_df = (
            examples.withColumn(
                "weights",
                prevent_inlining(typed_literal(weights.tolist(), "array<double>")),
            )
            .withColumn("prediction", dot("features", "weights", width))
            .withColumn("cost", self.cost)
            .withColumn("slope", self.slope)
        )
        if width <= UNROLLED_WIDTH:
            gradient_sql = ", ".join(
                f"sum(slope * get(features, {pos}))" for pos in range(width)
            )
            totals_df = scored_df.selectExpr(
                "count(*)", f"array(sum(cost), {gradient_sql})"
            )
        else:
            terms_df = scored_df.selectExpr(
                "array_prepend(transform(features, value -> slope * value), cost) AS terms"
            )
            totals_df = vector_sum(terms_df, "terms", 1 + width)
        ((n_rows, totals),) = totals_df.collect()
        totals = np.array(totals, dtype=np.float64)
        return Measurement(n_rows, totals[0] / max(1, n_rows), totals[1:])


def squared_loss() -> RowLoss:
    """Return the half squared error loss. Training has a faster path for it, unless the examples are extremely wide."""
    residual = col("prediction") - col("target")
    return RowLoss(cost=residual * residual / 2, slope=residual)


def huber_loss(threshold: float = 1.0) -> RowLoss:
    """Return the outlier-robust Huber loss: half the squared error up to ``threshold``, and linear beyond it."""
    residual = col("prediction") - col("target")
    clipped = greatest(lit(-threshold), least(lit(threshold), residual))
    return RowLoss(cost=clipped * (residual - clipped / 2), slope=clipped)


def logistic_loss() -> RowLoss:
    """Return the negative log-likelihood loss for binary (0 or 1) targets, in a form that avoids overflow."""
    logit = col("prediction")
    target = col("target")
    cost = greatest(logit, lit(0.0)) - logit * target + log1p(exp(-F.abs(logit)))
    return RowLoss(cost=cost, slope=1 / (1 + exp(-logit)) - target)
