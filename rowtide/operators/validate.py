"""Align rows to a target schema and reject those that cannot be converted."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from rowtide.functions.columns import any_of, get_field, quoted
from rowtide.functions.convert import is_safe_cast, declared_width, try_convert
from rowtide.functions.text import repair_encoding
from rowtide.store.folders import materialize

# A load fails when its rejected row count reaches this limit, so up to nine are tolerated.
REJECT_LIMIT = 10

_TEXT = StringType()


@dataclass(frozen=True)
class ValidationResult:
    """Rows split by whether they can be converted to the target schema.

    Attributes:
        accepted: Valid rows, converted to the target types.
        rejected: Invalid rows with their original values and a ``bad_<column>`` flag per
            fallible column.
        fallible: Columns whose conversion can fail. If empty, no rows are rejected.
    """

    accepted: DataFrame
    rejected: DataFrame
    fallible: tuple[str, ...]


def align_to_target(rows: DataFrame, target: StructType) -> DataFrame:
    """Match columns to the target schema by name, then reorder and cast them.

    A column missing from the target raises an error. Target-only columns are not added.
    """
    source_fields = {get_field(target, field.name).name: field for field in rows.schema}

    def align_column(field: StructField, target_field: StructField) -> Column:
        value = col(quoted(field.name))
        return (
            value
            if _has_same_name_and_type(field, target_field)
            else value.cast(target_field.dataType).alias(target_field.name)
        )

    return rows.select(
        *(
            align_column(source_fields[f.name], f)
            for f in target
            if f.name in source_fields
        )
    )


def check_rows(
    rows: DataFrame,
    target: StructType | None,
    text_widths: Mapping[str, int] | None = None,
    charset: str = "utf-8",
) -> ValidationResult:
    """Convert rows to the target types, rejecting any row with an unconvertible value.

    Encoding is repaired first in string columns, binary columns with a string target, and columns
    listed in ``text_widths``. Repaired text is truncated to the width in ``text_widths``, falling
    back to the column's declared width. Nulls are always valid. If ``target`` is None, the other
    columns keep their types.
    """
    widths = {get_field(rows.schema, c).name: w for c, w in (text_widths or {}).items()}
    target = target or StructType(
        [
            StructField(c.name, _TEXT if c.name in widths else c.dataType)
            for c in rows.schema
        ]
    )
    converted, invalid_flags = {}, {}
    for field in rows.schema:
        name, data_type, target_field = (
            field.name,
            field.dataType,
            get_field(target, field.name),
        )
        is_text = data_type in (_TEXT, BinaryType()) and target_field.dataType == _TEXT
        needs_repair = is_text or name in widths
        if (
            not needs_repair
            and _has_same_name_and_type(field, target_field)
            and is_safe_cast(data_type, target_field)
        ):
            continue
        value = col(quoted(name))
        if needs_repair:
            value = repair_encoding(
                value, charset, widths.get(name, declared_width(field))
            )
            data_type = _TEXT
        converted[name] = try_convert(value, data_type, target_field)
        if not is_safe_cast(data_type, target_field):
            invalid_flags[name] = value.isNotNull() & converted[name].isNull()

    is_invalid = any_of(invalid_flags.values())
    target_names = [get_field(target, name).name for name in rows.columns]
    return ValidationResult(
        accepted=rows.filter(~is_invalid).withColumns(converted).toDF(*target_names),
        rejected=rows.filter(is_invalid).withColumns(
            {f"bad_{name}": invalid_flags[name] for name in invalid_flags}
        ),
        fallible=tuple(invalid_flags),
    )


def count_batch_rejects(
    rejected_df: DataFrame, batch_column: str, limit: int = REJECT_LIMIT
) -> DataFrame:
    """Count rejected rows per batch and flag the batches that reach the limit."""
    counts_df = rejected_df.groupBy(batch_column).agg(count("*").alias("batch_rejects"))
    return counts_df.withColumn("batch_failed", col("batch_rejects") >= limit)


def reject_bad_rows(
    rows: DataFrame, target: StructType, batch_column: str, limit: int = REJECT_LIMIT
) -> DataFrame:
    """Return the rejected rows joined with their batch metrics from :func:`count_batch_rejects`."""
    rejected_df = check_rows(rows, target).rejected
    joined_df = rejected_df.join(
        materialize(count_batch_rejects(rejected_df, batch_column, limit)),
        batch_column,
        "left",
    )
    return joined_df.select(
        *map(quoted, rejected_df.columns), "batch_rejects", "batch_failed"
    )


def _has_same_name_and_type(field: StructField, target_field: StructField) -> bool:
    return (field.name, field.dataType) == (target_field.name, target_field.dataType)
