"""In-memory row size estimation."""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_VALUE_SIZE_SQL = "8L"


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, including any dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate row size as eight bytes per value, including nested values, plus string and binary lengths."""
    return expr(
        " + ".join(_size_expr(quoted(field.name), field.dataType) for field in schema)
    )


def _size_expr(value_sql: str, dtype: DataType) -> str:
    if isinstance(dtype, StringType | BinaryType):
        return f"{_VALUE_SIZE_SQL} + coalesce(octet_length({value_sql}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            _size_expr(f"{value_sql}.{quoted(field.name)}", field.dataType)
            for field in dtype
        )
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _size_expr(f"map_entries({value_sql})", ArrayType(entry_type))
    if isinstance(dtype, ArrayType):
        item_size_sql = _size_expr("item", dtype.elementType)
        if item_size_sql == _VALUE_SIZE_SQL:
            return f"{_VALUE_SIZE_SQL} * (1 + coalesce(array_size({value_sql}), 0))"
        return f"{_VALUE_SIZE_SQL} + coalesce(aggregate({value_sql}, 0L, (total, item) -> total + {item_size_sql}), 0)"
    return _VALUE_SIZE_SQL
