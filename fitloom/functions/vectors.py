"""Expressions over float or double vector columns. Arithmetic is always in double precision.

For vectors of up to ``UNROLLED_WIDTH`` elements, arithmetic is unrolled so that it stays in whole-stage code
generation. Wider vectors use higher-order functions, so query plans do not grow with the width.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    concat,
    expr,
    isnotnull,
    lit,
    sqrt,
    when,
)

UNROLLED_WIDTH = 72

_PRODUCT = "{a} * {b}"
_SQUARED_DIFFERENCE = "({a} - {b}) * ({a} - {b})"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(column: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. Never returns null."""
    return isnotnull(column) & (F.abs(column) < math.inf)


def all_finite(vector_col: str) -> Column:
    """Check that an array is non-null and contains no null, NaN or infinite values. Never returns null."""
    # array_contains returns null instead of false when there is no match and the array contains a null.
    has_non_finite = " OR ".join(
        f"array_contains({quoted(vector_col)}, float('{value}'))"
        for value in ("NaN", "inf", "-inf")
    )
    return expr(f"({has_non_finite}) IS FALSE")


def is_vector(vector_col: str, width: int) -> Column:
    """Check that an array has exactly ``width`` elements, all finite. Never returns null."""
    return (array_size(vector_col) == width) & all_finite(vector_col)


def require_vector(vector_col: str, width: int) -> Column:
    """Return the vector unchanged, failing the query if it is null, has the wrong width or contains a null.

    Sums would silently skip such rows, whereas NaN and infinite values propagate to the result.
    """
    name = quoted(vector_col)
    is_valid = f"array_size({name}) = {width} AND array_contains({name}, float('NaN')) IS NOT NULL"
    return expr(
        f"if({is_valid}, {name}, raise_error('expected {width} numbers in each vector; validate the rows'))"
    )


def with_intercept(vector_col: Column | str) -> Column:
    """Prepend a constant 1.0 to the vector for the model's intercept term."""
    return concat(array(lit(1.0)), vector_col)


def dot(left: str, right: str, width: int) -> Column:
    """Return the dot product of two vectors of the given width."""
    return expr(_sum_of_terms(_PRODUCT, quoted(left), quoted(right), width))


def squared_distance(left: str, right: str, width: int) -> Column:
    """Return the squared Euclidean distance between two vectors of the given width."""
    return expr(_sum_of_terms(_SQUARED_DIFFERENCE, quoted(left), quoted(right), width))


def squared_distance_to_each(
    vector_col: str, others_col: str, width: int, max_others: int
) -> Column:
    """Return the squared distance from a vector to each vector in an array. The result may be padded with nulls."""

    def build_distance_sql(other: str) -> str:
        return _sum_of_terms(_SQUARED_DIFFERENCE, quoted(vector_col), other, width)

    if max_others * width > UNROLLED_WIDTH:
        return expr(
            f"transform({quoted(others_col)}, _other -> {build_distance_sql('_other')})"
        )
    distances = (
        build_distance_sql(f"get({quoted(others_col)}, {i})") for i in range(max_others)
    )
    return expr(f"array({', '.join(distances)})")


def norm(vector_col: str) -> Column:
    """Return the L2 norm of a vector of any width, or null unless all its elements are finite."""
    sum_of_squares = aggregate(vector_col, lit(0.0), lambda acc, x: acc + x * x)
    return when(all_finite(vector_col), sqrt(sum_of_squares))


def _sum_of_terms(template: str, left: str, right: str, width: int) -> str:
    """Build SQL that applies ``template`` element-wise to two vectors and sums the results."""
    if 0 < width <= UNROLLED_WIDTH:
        return " + ".join(
            template.format(a=f"double(get({left}, {i}))", b=f"get({right}, {i})")
            for i in range(width)
        )
    terms = (
        f"zip_with({left}, {right}, (a, b) -> {template.format(a='double(a)', b='b')})"
    )
    return f"aggregate({terms}, 0D, (total, term) -> total + term)"
