"""Build tables from small driver-side results, such as weights and centers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Uses Arrow so that reading it does not start a Python worker."""
    return spark.createDataFrame(
        create_arrow_table(rows, schema), parsed_schema(schema)
    )


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Create an Arrow table with the given DDL ``schema`` from rows of Python or NumPy values."""
    arrow_schema = to_arrow_schema(parsed_schema(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


@cache
def parsed_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)
