"""Summary statistics for series and feature vectors, built on ``reduce_rows`` and ``aggregate_rows``."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct

from fitloom.operators.folds import aggregate_rows, reduce_rows
from fitloom.operators.key_ranges import SortKey


def series_summary(series: DataFrame, column: str, order: SortKey) -> DataFrame:
    """Summarize a series of finite numbers in a single row. An empty series raises an error.

    The output columns are ``first_<column>``, ``last_<column>``, ``low``, ``high``, ``max_fall`` (maximum drawdown)
    and ``path_length`` (the sum of absolute differences between consecutive values).
    """
    value, zero = col(column), lit(0.0)
    reduced = reduce_rows(
        series,
        _segment_summary(value, value, value, value, zero, zero),
        _merge_segment_summaries,
        order,
    )
    return reduced.select("value.*").withColumnsRenamed(
        {"first": f"first_{column}", "last": f"last_{column}"}
    )


def feature_summary(df: DataFrame, width: int) -> DataFrame:
    """Compute summary statistics for each feature, one row per ``pos``.

    Vectors must have length ``width`` but may contain any values. ``n_finite`` counts the finite values and ``n_bad``
    the rest. ``mean``, population ``variance``, ``low`` and ``high`` cover only finite values, and are null if there
    are none.
    """

    def accumulate(stats: _RunningStats, batch: pa.RecordBatch) -> _RunningStats:
        values = batch["features"].flatten().to_numpy(zero_copy_only=False)
        return stats.merge(_RunningStats.of(values.reshape(len(batch), width)))

    schema = "pos int, n_finite bigint, n_bad bigint, mean double, variance double, low double, high double"
    empty_stats = _RunningStats.of(np.empty((0, width)))
    return aggregate_rows(
        df.select("features"),
        empty_stats,
        accumulate,
        _RunningStats.merge,
        _RunningStats.rows,
        schema,
    )


def _segment_summary(*fields: Column) -> Column:
    names = ("first", "last", "low", "high", "max_fall", "path_length")
    return struct(*(field.alias(name) for name, field in zip(names, fields)))


def _merge_segment_summaries(left: Column, right: Column) -> Column:
    """Merge the summaries of two consecutive segments. Not commutative: ``left`` must precede ``right``."""
    return _segment_summary(
        left["first"],
        right["last"],
        least(left["low"], right["low"]),
        greatest(left["high"], right["high"]),
        greatest(left["max_fall"], right["max_fall"], left["high"] - right["low"]),
        left["path_length"]
        + F.abs(right["first"] - left["last"])
        + right["path_length"],
    )


class _RunningStats(NamedTuple):
    """Running statistics for each feature; ``squares`` is the sum of squared deviations from the mean."""

    n_finite: np.ndarray
    n_bad: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> _RunningStats:
        values = np.ascontiguousarray(matrix.T)
        finite = np.isfinite(values)
        n_finite = finite.sum(axis=1)
        mean = values.sum(axis=1, where=finite) / np.maximum(n_finite, 1)
        squares = np.square(values - mean[:, None]).sum(axis=1, where=finite)
        low = values.min(axis=1, where=finite, initial=np.inf)
        high = values.max(axis=1, where=finite, initial=-np.inf)
        return cls(n_finite, len(matrix) - n_finite, mean, squares, low, high)

    def merge(self, other: _RunningStats) -> _RunningStats:
        """Merge using the Chan-Golub-LeVeque pairwise update, which is numerically stable for large means."""
        n_finite = self.n_finite + other.n_finite
        weight = other.n_finite / np.maximum(n_finite, 1)
        delta = other.mean - self.mean
        return self._replace(
            n_finite=n_finite,
            n_bad=self.n_bad + other.n_bad,
            mean=self.mean + delta * weight,
            squares=self.squares
            + other.squares
            + self.n_finite * weight * delta * delta,
            low=np.minimum(self.low, other.low),
            high=np.maximum(self.high, other.high),
        )

    def rows(self) -> pa.RecordBatch:
        variance = self.squares / np.maximum(self.n_finite, 1)
        stats = {
            "mean": self.mean,
            "variance": variance,
            "low": self.low,
            "high": self.high,
        }
        return pa.record_batch(
            {
                "pos": np.arange(len(self.mean), dtype=np.int32),
                "n_finite": self.n_finite,
                "n_bad": self.n_bad,
                **{
                    name: pa.array(values, mask=self.n_finite == 0)
                    for name, values in stats.items()
                },
            }
        )
