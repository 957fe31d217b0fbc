"""Helpers for embedding literals in a query plan and preventing expression inlining."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit
from pyspark.sql.types import DataType


def typed_literal(values: list, data_type: str | DataType) -> Column:
    """Encode a list of numbers, lists or dicts as one literal; ``lit`` would build an expression per element."""
    return from_json(lit(json.dumps(values)), data_type)


def prevent_inlining(column: Column) -> Column:
    """Wrap ``column`` in a single-row generator so the optimizer does not inline it into downstream expressions.

    This avoids recomputing an expensive value in every filter that uses it. It also keeps constants that change
    between iterations out of the generated code, so the compiled code can be reused.
    """
    return explode(array(column))
