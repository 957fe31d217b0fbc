"""Column expression for parsing comma-separated numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, rlike, split, when

from fitloom.functions.vectors import quoted

# Allow only ASCII digits, signs, exponent markers, decimal points, commas and padding characters up to U+0020.
_NUMERIC_LINE = r"^[0-9+\-eE.,\x00-\x20]*+\z"


def split_numbers(line_col: str) -> Column:
    """Parse a line into an array of doubles, ignoring trailing commas and padding around each field.

    Spark's cast also accepts hexadecimal, type suffixes and literals such as ``NaN``, so lines containing the
    characters those require return null. With only the allowed characters, the cast accepts exactly the decimal
    numbers: any other field becomes a null element, and an overflow becomes infinity.
    """
    fields = split(expr(f"trim(TRAILING ',' FROM {quoted(line_col)})"), ",")
    return when(rlike(line_col, lit(_NUMERIC_LINE)), fields.try_cast("array<double>"))
