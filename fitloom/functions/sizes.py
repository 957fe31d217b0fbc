"""In-memory row size estimates, used to size tasks by bytes instead of row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from fitloom.functions.vectors import quoted

# Size of a numeric value, and the fixed overhead of any other value.
_FIELD_BYTES = 8


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's uncompressed size in bytes. Never returns null and does not read fixed-width columns."""
    sizes = (
        _estimate_value_bytes(col(quoted(field.name)), field.dataType)
        for field in df.schema
    )
    return lit(sum(sizes, _FIELD_BYTES)).cast("bigint")


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            _FIELD_BYTES,
        )
    if isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _estimate_value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        payload_bytes = _estimate_array_bytes(value, data_type.elementType)
    elif isinstance(data_type, (StringType, BinaryType, VariantType)):
        payload_bytes = octet_length(value.cast("string")).cast("bigint")
    else:
        return _FIELD_BYTES
    return _FIELD_BYTES + coalesce(payload_bytes, lit(0))


def _estimate_array_bytes(values: Column, element_type: DataType) -> Column:
    element_bytes = _estimate_value_bytes(values[0], element_type)
    if isinstance(element_bytes, int):
        return array_size(values).cast("bigint") * element_bytes
    return aggregate(
        values,
        lit(0).cast("bigint"),
        lambda acc, x: acc + _estimate_value_bytes(x, element_type),
    )
