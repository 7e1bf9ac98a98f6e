"""Helpers for looking up, combining and comparing columns by name."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when
from pyspark.sql.types import StructField, StructType

from rowtide.errors import SchemaMismatchError


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def get_field(schema: StructType, name: str) -> StructField:
    """Look up a field case-insensitively, since identifier casing varies between databases."""
    for field in schema:
        if field.name.lower() == name.lower():
            return field
    raise SchemaMismatchError(f"no column {name} among {', '.join(schema.names)}")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else lit(False)


def is_true(condition: Column) -> Column:
    """Convert a nullable condition to a boolean flag, treating null as false."""
    return coalesce(condition, lit(False))


def differing_fields(left: Column, right: Column, field_names: Iterable[str]) -> Column:
    """Return the sorted, comma-separated names of the struct fields that differ (null-safe)."""
    diffs = (
        when(~left[name].eqNullSafe(right[name]), name) for name in sorted(field_names)
    )
    return concat_ws(",", *diffs)
