"""Dimensionality reduction with principal component analysis (PCA).

A single pass reduces the points to the triangular factor of their centered moments, whose singular vectors are the
principal axes. The covariance matrix is never formed, which avoids precision loss with large offsets or low-variance
directions. Projection requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline, lit

from fitloom.functions.matrices import to_matrix, to_vectors
from fitloom.operators.scaling import centered_moments
from fitloom.sources.small_tables import create_small_dataframe

_SCHEMA = "mean array<double>, axes array<array<double>>, shares array<double>, n_points bigint"
# Relative tolerance within which values are considered equal up to rounding error.
_TIE_TOLERANCE = 1e-10


@dataclass(frozen=True, eq=False)
class Projection:
    """A fitted PCA model: the ``mean``, orthonormal ``axes`` as rows, and explained variance ratios in ``shares``."""

    mean: np.ndarray
    axes: np.ndarray
    shares: np.ndarray
    n_points: int

    @classmethod
    def fit(cls, points: DataFrame, width: int, min_share: float = 0.9) -> Projection:
        """Fit PCA to validated points, keeping the fewest leading axes that explain ``min_share`` of the variance.

        Each axis is oriented so that its largest-magnitude entry is positive, using the first such entry in a tie.
        The result has no axes if the input is empty or all points are identical.
        """
        if not 0 < min_share <= 1:
            raise ValueError(
                f"the share of the variance must be above 0 and at most 1, not {min_share}"
            )
        means, moments = centered_moments(
            points.select("features", lit(0.0).alias("target")), width
        )
        if not moments.factor.any():
            return cls(means[:-1], np.zeros((0, width)), np.zeros(0), moments.n_rows)
        _, singular_values, axes = np.linalg.svd(
            moments.factor[:, :-1], full_matrices=False
        )
        variances = np.square(singular_values / singular_values[0])
        variance_ratios = variances / variances.sum()
        n_axes = 1 + np.searchsorted(
            np.cumsum(variance_ratios), min_share * (1 - _TIE_TOLERANCE)
        )
        max_abs_idx = (
            np.abs(axes)
            >= (1 - _TIE_TOLERANCE) * np.abs(axes).max(axis=1, keepdims=True)
        ).argmax(axis=1, keepdims=True)
        oriented_axes = axes * np.sign(np.take_along_axis(axes, max_abs_idx, axis=1))
        return cls(
            means[:-1], oriented_axes[:n_axes], variance_ratios[:n_axes], moments.n_rows
        )

    @classmethod
    def read(cls, model_df: DataFrame) -> Projection:
        """Load a projection from a DataFrame produced by :meth:`table`."""
        ((mean, axes, variance_ratios, n_points),) = model_df.take(2)
        return cls(
            np.array(mean),
            np.reshape(axes, (len(axes), len(mean))),
            np.array(variance_ratios),
            n_points,
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with ``mean``, ``axes``, ``shares`` and ``n_points``."""
        return create_small_dataframe(
            spark, [(self.mean, list(self.axes), self.shares, self.n_points)], _SCHEMA
        )

    def apply(self, points: DataFrame) -> DataFrame:
        """Project validated points, adding their component ``scores`` and their reconstruction error as ``distance``.

        Identical points produce exactly the same values. Supports streaming DataFrames.
        """
        mean = self.mean
        axes = np.ascontiguousarray(self.axes)

        @arrow_udf("struct<scores: array<double>, distance: double>")
        def project(features: pa.Array) -> pa.Array:
            centered = to_matrix(features, len(mean)) - mean
            # Use einsum because matmul rounding would depend on a point's position in the batch.
            scores = np.einsum("pw,aw->pa", centered, axes)
            distances = np.linalg.norm(
                centered - np.einsum("pa,aw->pw", scores, axes), axis=1
            )
            return pa.StructArray.from_arrays(
                [to_vectors(scores), distances], ["scores", "distance"]
            )

        return points.drop("scores", "distance").select(
            "*", inline(array(project("features")))
        )
