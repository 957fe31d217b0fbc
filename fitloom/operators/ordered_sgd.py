"""A single, strictly ordered epoch of SGD with one update per example, computed in parallel.

With squared error loss, each update is a linear transformation of ``(weights, -1)``. Composition is associative, so
segments of updates can be composed on different executors and then combined in order, matching sequential SGD.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.functions.matrices import row_slices, to_matrix
from fitloom.operators.folds import reduce_values
from fitloom.operators.key_ranges import SortKey


class _UpdateSegment(NamedTuple):
    """A segment of consecutive updates, or a stack of segments.

    ``last`` maps the initial weights to the final weights, and ``total`` to the sum of the weights after each update.
    """

    n_updates: np.ndarray
    last: np.ndarray
    total: np.ndarray

    def then(self, other: _UpdateSegment) -> _UpdateSegment:
        return _UpdateSegment(
            self.n_updates + other.n_updates,
            other.last @ self.last,
            self.total + other.total @ self.last,
        )

    def at(self, index: int | slice) -> _UpdateSegment:
        return _UpdateSegment(*(field[index] for field in self))

    def halved(self) -> Iterator[_UpdateSegment]:
        """Reduce a stack to a few segments, preserving order, by repeated vectorized composition of adjacent pairs."""
        stack = self
        while n_segments := len(stack.n_updates):
            remainder = n_segments % 2
            if remainder:
                yield stack.at(0)
            stack = stack.at(slice(remainder, None, 2)).then(
                stack.at(slice(remainder + 1, None, 2))
            )


def ordered_sgd(
    examples: DataFrame, width: int, order: SortKey, rate: float
) -> DataFrame:
    """Run SGD from zero weights, using a learning rate of ``rate / sqrt(t)`` for the ``t``-th validated example.

    Return one row with the final ``weights``, the ``mean_weights`` over all updates, and ``n_examples``. Empty input
    raises an error.
    """

    def build_segments(batch: pa.RecordBatch) -> Iterator[_UpdateSegment]:
        for chunk in row_slices(len(batch), (width + 1) ** 2):
            values = np.column_stack(
                [
                    to_matrix(batch["features"][chunk], width),
                    batch["target"][chunk].to_numpy(),
                ]
            )
            scaled_values = (
                values
                * (rate / np.sqrt(batch["row_idx"][chunk].to_numpy() + 1))[:, None]
            )
            scaled_values[:, -1] = 0
            transforms = (
                np.eye(width + 1) - scaled_values[:, :, None] * values[:, None, :]
            )
            yield from _UpdateSegment(
                np.ones(len(transforms), np.int64), transforms, transforms
            ).halved()

    def finalize(segment: _UpdateSegment) -> pa.RecordBatch:
        weights = -segment.last[:-1, -1]
        mean_weights = -segment.total[:-1, -1] / segment.n_updates
        return pa.record_batch(
            {
                "weights": [weights],
                "mean_weights": [mean_weights],
                "n_examples": [segment.n_updates],
            }
        )

    schema = "weights array<double>, mean_weights array<double>, n_examples bigint"
    return reduce_values(
        examples, build_segments, _UpdateSegment.then, finalize, schema, order
    )
