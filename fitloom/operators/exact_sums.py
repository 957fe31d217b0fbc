"""Exact second moments that support removing examples with no residual rounding error.

Subtracting from a floating-point sum leaves the accumulated rounding error behind, so one extreme value would corrupt a
fit permanently. But every double is an integer multiple of a tiny power of two, so the sums of products ``Z'Z`` are
scaled integers too. Tasks split the values into digits small enough for their matrix products to be exact (Ozaki et
al., 2012) and sum those as arbitrary-precision integers. The result is independent of row order and partitioning.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Context, Decimal, localcontext
from itertools import combinations_with_replacement
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from fitloom.errors import InvalidInputError
from fitloom.functions.matrices import to_matrix
from fitloom.operators.folds import aggregate_rows
from fitloom.operators.moments import Moments
from fitloom.operators.validation import require_well_formed_examples

SUMS_SCHEMA = "n_rows bigint, products array<array<string>>"

_DIGIT_BITS = 20
# The sum of this many digit products fits exactly in the 53-bit significand of a double.
_MAX_CHUNK_ROWS = 1 << (53 - 2 * _DIGIT_BITS)
# Enough fractional digits to represent any double exactly.
_FRACTION_DIGITS = 54
# Decimal precision of the Cholesky factorization. A pivot that has lost half of these digits is treated as zero.
_PRECISION = 80


@dataclass(frozen=True, eq=False)
class ExactSums:
    """The example count and the Gram matrix of the features and target, stored as scaled integers."""

    n_rows: int
    products: np.ndarray

    @classmethod
    def unpack(cls, n_rows: int, products: list[list[str]]) -> ExactSums:
        """Deserialize the sums from a ``SUMS_SCHEMA`` row."""
        return cls(
            n_rows,
            np.array(
                [[int(hex_value, 16) for hex_value in row] for row in products], object
            ),
        )

    def pack(self) -> tuple[int, list[list[str]]]:
        """Serialize the sums to a ``SUMS_SCHEMA`` row."""
        return self.n_rows, [list(map(hex, row)) for row in self.products]

    def __add__(self, other: ExactSums) -> ExactSums:
        return ExactSums(self.n_rows + other.n_rows, self.products + other.products)

    def moments(self) -> Moments:
        """Compute the triangular Cholesky factor with enough precision to preserve the accuracy of the examples."""
        factor = np.zeros(self.products.shape)
        with localcontext(Context(prec=_PRECISION)):
            residual = self.products / Decimal(4 ** (_DIGIT_BITS * _FRACTION_DIGITS))
            for i, tolerance in enumerate(
                residual.diagonal() / 10 ** (_PRECISION // 2)
            ):
                if residual[i, i] > tolerance:
                    factor[i, i:] = row = residual[i, i:] / residual[i, i].sqrt()
                    residual[i:, i:] -= np.outer(row, row)
        return Moments(self.n_rows, factor)


def exact_sums(
    examples: DataFrame, width: int, is_removed: Column | bool = False
) -> ExactSums:
    """Compute the exact sums of validated examples in one pass. Rows where ``is_removed`` is true are subtracted."""

    def accumulate(acc: ExactSums, batch: pa.RecordBatch) -> ExactSums:
        chunks = (
            batch.slice(start, _MAX_CHUNK_ROWS)
            for start in range(0, len(batch), _MAX_CHUNK_ROWS)
        )
        return sum((_compute_chunk_sums(chunk, width) for chunk in chunks), acc)

    def finalize(acc: ExactSums) -> pa.RecordBatch:
        return pa.record_batch(
            [[value] for value in acc.pack()], ["n_rows", "products"]
        )

    sign = when(lit(is_removed), -1).otherwise(1).alias("sign")
    signed_examples = require_well_formed_examples(
        examples.select("target", "features", sign), width
    )
    zero_sums = ExactSums(0, np.zeros((width + 1, width + 1), object))
    (row,) = aggregate_rows(
        signed_examples, zero_sums, accumulate, add, finalize, SUMS_SCHEMA
    ).collect()
    return ExactSums.unpack(*row)


def _compute_chunk_sums(examples: pa.RecordBatch, width: int) -> ExactSums:
    rows = np.column_stack(
        [to_matrix(examples["features"], width), examples["target"].to_numpy()]
    )
    if not np.isfinite(rows).all():
        raise InvalidInputError("expected finite examples; validate the rows")
    signs = examples["sign"].to_numpy()
    sums_by_position = defaultdict(int)
    for (high, left), (low, right) in combinations_with_replacement(
        _iter_digits(rows), 2
    ):
        product = ((left.T * signs) @ right).astype(np.int64)
        sums_by_position[high + low + 2 * _FRACTION_DIGITS] += (
            product if high == low else product + product.T
        )
    products = sum(
        part.astype(object) << _DIGIT_BITS * position
        for position, part in sums_by_position.items()
    )
    return ExactSums(int(signs.sum()), products)


def _iter_digits(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each position where any value has a nonzero digit, with all signed digits there, most significant first."""
    while max_abs := np.abs(values).max():
        position = (int(np.frexp(max_abs)[1]) - 1) // _DIGIT_BITS
        digits = np.trunc(np.ldexp(values, -_DIGIT_BITS * position))
        values = values - np.ldexp(digits, _DIGIT_BITS * position)
        yield position, digits
