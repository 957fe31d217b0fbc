"""Partially pooled linear regression with shared weights ``w`` and a per-group adjustment ``v``.

Pooling lets small groups borrow strength from the others. The fit minimizes the squared errors under ``w + v`` plus
``penalty`` times the sum of squared adjustments. For a fixed ``w``, a group's optimal ``v`` is a ridge regression
solution, and its remaining cost is again a sum of squares in ``w``: that of the group's moments, with each direction
of singular value ``s`` damped by ``sqrt(penalty / (penalty + s**2))``. So ``w`` is the ordinary least-squares fit to
the combined damped moments. The examples are scanned once, and per-group state is never collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fitloom.errors import EmptyInputError
from fitloom.functions.matrices import row_slices, to_vectors
from fitloom.operators.folds import aggregate_rows
from fitloom.operators.least_squares import Solution, solve_least_squares
from fitloom.operators.moments import (
    Moments,
    combined,
    empty_moments,
    packed_size,
    sum_moments,
)
from fitloom.workspace import materialize

_GROUPS_SCHEMA = (
    "adjustments array<double>, weights array<double>, n_examples bigint, cost double"
)


class PooledFit(NamedTuple):
    """Result of a pooled fit: the ``shared`` weights, the total example count and a DataFrame with one row per group.

    Each row holds the group's ``adjustments``, its ``weights`` (shared weights plus adjustments), its ``n_examples``
    and its ``cost`` (half mean squared error, excluding the penalty).
    """

    shared: np.ndarray
    n_examples: int
    groups: DataFrame


def fit_pooled(
    examples: DataFrame, width: int, group_col: str, penalty: float
) -> PooledFit:
    """Fit a partially pooled model to validated examples with ``width`` features, including the intercept.

    If the solution is not unique, the minimum-norm ``w`` is used. Supports any number and size of groups, and treats
    null as its own group. For each feature, the adjustments sum to zero. Raises ``EmptyInputError`` on empty input.
    """
    if not 0 < penalty < math.inf:
        raise ValueError(f"the penalty must be positive and finite, not {penalty}")
    moments_df = materialize(sum_moments(examples, width, group_col))
    damped, undamped = _sum_group_moments(moments_df, width, penalty)
    if not undamped.n_rows:
        raise EmptyInputError("there is no usable example")
    shared_weights = _solve_min_norm(damped, undamped)

    def fit_adjustments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, moments in _iter_moment_stacks(batches, width):
            u, singular_values, vt = np.linalg.svd(
                moments.factor[..., :-1], full_matrices=False
            )
            projected_residuals = np.einsum(
                "gr,grs->gs", moments.factor @ np.append(-shared_weights, 1), u
            )
            adjustments = np.einsum(
                "gs,gsw->gw",
                projected_residuals * singular_values / (penalty + singular_values**2),
                vt,
            )
            weights = shared_weights + adjustments
            columns = [
                to_vectors(adjustments),
                to_vectors(weights),
                moments.n_rows,
                moments.measure(weights).cost,
            ]
            yield pa.record_batch([chunk[group_col], *columns], schema.names)

    schema = StructType(
        [moments_df.schema[group_col], *StructType.fromDDL(_GROUPS_SCHEMA)]
    )
    return PooledFit(
        shared_weights, undamped.n_rows, moments_df.mapInArrow(fit_adjustments, schema)
    )


def _sum_group_moments(
    moments_df: DataFrame, width: int, penalty: float
) -> list[Moments]:
    """Return the damped and the undamped moments, each aggregated over all groups."""

    def accumulate(totals: list[Moments], batch: pa.RecordBatch) -> list[Moments]:
        for _, moments in _iter_moment_stacks([batch], width):
            u, singular_values, _ = np.linalg.svd(
                moments.factor[..., :-1], full_matrices=False
            )
            damped = np.sqrt(penalty / (penalty + singular_values**2))[..., None] * (
                u.mT @ moments.factor
            )
            n_rows = int(moments.n_rows.sum())
            totals = merge(
                totals,
                [
                    Moments(n_rows, factor.reshape(-1, width + 1))
                    for factor in (damped, moments.factor)
                ],
            )
        return totals

    def merge(left: list[Moments], right: list[Moments]) -> list[Moments]:
        return list(map(combined, zip(left, right)))

    def to_record_batch(totals: list[Moments]) -> pa.RecordBatch:
        return pa.record_batch(
            list(zip(*map(Moments.pack, totals))), ["n_rows", "factor"]
        )

    totals_df = aggregate_rows(
        moments_df,
        [empty_moments(width)] * 2,
        accumulate,
        merge,
        to_record_batch,
        "n_rows bigint, factor binary",
    )
    return [Moments.unpack(*row, width) for row in totals_df.collect()]


def _solve_min_norm(damped: Moments, undamped: Moments) -> np.ndarray:
    """Solve for the minimum-norm shared weights.

    Damping shrinks large groups but not their rounding errors, so the undamped moments determine which directions
    are identifiable.
    """
    basis = Solution.of(undamped).whitening
    features = undamped.factor[:, :-1]
    weights = (
        basis @ np.linalg.lstsq(damped.factor[:, :-1] @ basis, damped.factor[:, -1])[0]
    )
    return solve_least_squares(
        Moments(undamped.n_rows, np.column_stack([features, features @ weights]))
    )


def _iter_moment_stacks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, Moments]]:
    for batch in batches:
        for row_slice in row_slices(len(batch), 4 * packed_size(width)):
            yield batch[row_slice], Moments.unpack_each(batch[row_slice], width)
