"""Cast source values to destination column types."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, when
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
)

from rowtide.functions.columns import quoted

_INTEGER_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]

# Spark's built-in casts are lenient: they accept "2024" as a date and "1e3" or "1.239" as an amount.
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Spark reports char(n) and varchar(n) as strings and stores the declared type in this metadata key.
_DECLARED_TEXT_TYPE = "__CHAR_VARCHAR_TYPE_STRING"


def is_safe_cast(source_type: DataType, target_field: StructField) -> bool:
    """Return whether every ``source_type`` value fits the target field without validation."""
    target_type = target_field.dataType
    if isinstance(target_type, StringType):
        return declared_width(target_field) is None
    if source_type in _INTEGER_TYPES and target_type in _INTEGER_TYPES:
        return _INTEGER_TYPES.index(source_type) <= _INTEGER_TYPES.index(target_type)
    if isinstance(source_type, DecimalType) and isinstance(target_type, DecimalType):
        return (
            0
            <= target_type.scale - source_type.scale
            <= target_type.precision - source_type.precision
        )
    return source_type.simpleString() == target_type.simpleString()


def try_convert(
    col: Column, source_type: DataType, target_field: StructField
) -> Column:
    """Cast a column to the target field's type, returning null for values that do not fit.

    Ignoring leading and trailing spaces, date strings must be yyyy-mm-dd, and decimal strings
    must use plain notation within the target's precision and scale. Numeric casts must be
    lossless: values are never rounded or truncated.
    """
    target_type = target_field.dataType
    if is_safe_cast(source_type, target_field):
        return col.cast(target_type)
    if isinstance(target_type, StringType):
        text = col.cast("string")
        return when(length(text) <= declared_width(target_field), text)
    if isinstance(source_type, StringType) and (
        pattern := _format_pattern(target_type)
    ):
        return when(col.rlike(rf"\A *{pattern} *\z"), col.try_cast(target_type))
    converted = col.try_cast(target_type)
    if not (
        isinstance(source_type, NumericType) and isinstance(target_type, NumericType)
    ):
        return converted
    # Also round-trip through a string: a float such as 0.1 is inexact but still prints as "0.1".
    round_trips = (
        converted.try_cast(source_type),
        converted.cast("string").try_cast(source_type),
    )
    return when(col.isin(*round_trips), converted)


def declared_width(field: StructField) -> int | None:
    """Return the length of a ``char(n)`` or ``varchar(n)`` field, or None for other types."""
    match = re.fullmatch(
        r"(?:var)?char\((\d+)\)", field.metadata.get(_DECLARED_TEXT_TYPE, "")
    )
    return int(match[1]) if match else None


def as_varchar(df: DataFrame, col_name: str, width: int) -> DataFrame:
    """Tag a file-sourced column as ``varchar(width)``, as a database would. Bytes are unchanged."""
    cast_df = df.withColumn(col_name, F.col(quoted(col_name)).cast("string"))
    return cast_df.withMetadata(col_name, {_DECLARED_TEXT_TYPE: f"varchar({width})"})


def _format_pattern(dtype: DataType) -> str | None:
    if isinstance(dtype, DateType):
        return _DATE
    if isinstance(dtype, DecimalType):
        fraction = rf"(\.[0-9]{{1,{dtype.scale}}})?" if dtype.scale else ""
        return f"-?[0-9]{{1,{max(1, dtype.precision - dtype.scale)}}}{fraction}"
    return None
