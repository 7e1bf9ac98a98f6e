"""Profile source tables to determine a run's bounds and settings.

Most functions take several tables at once, as a mapping from table spec to DataFrame, and return
one DataFrame with a ``table_name`` column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import NumericType, StringType

from rowtide.errors import DefinitionError
from rowtide.functions.columns import get_field, quoted
from rowtide.functions.times import TIME_TYPES, whole_seconds_between
from rowtide.operators.frames import Tables, table_name, union_all
from rowtide.operators.sketches import find_frequent_values, quantiles
from rowtide.session import run_concurrently
from rowtide.spec import TableSpec


def require_cursor_columns(df: DataFrame, table: TableSpec) -> None:
    """Raise if the key or update column has a type that an integer cursor cannot track."""
    allowed_types = {
        table.update_column: (NumericType, *TIME_TYPES),
        table.key: NumericType,
    }
    for column, types in allowed_types.items():
        if column and not isinstance(
            data_type := get_field(df.schema, column).dataType, types
        ):
            raise DefinitionError(
                f"{table.name}.{column} is {data_type.simpleString()}, not a cursor"
            )


def get_version_column(df: DataFrame, table: TableSpec) -> str | None:
    """Return the update column, or None if it is temporal (judged by data type, not by name)."""
    column = table.update_column
    is_temporal = column and isinstance(
        get_field(df.schema, column).dataType, TIME_TYPES
    )
    return None if is_temporal else column


def compute_high_water_marks(tables: Tables) -> DataFrame:
    """Return each table's ``key_column``, ``min_key``, ``max_key`` and ``max_version``.

    ``max_version`` is null when ``updates_are_times``, since the current time is the upper bound.
    """

    def compute_marks(table: TableSpec, df: DataFrame) -> DataFrame:
        require_cursor_columns(df, table)
        version = get_version_column(df, table)
        return df.agg(
            table_name(table),
            lit(table.key).alias("key_column"),
            F.min(quoted(table.key)).cast("long").alias("min_key"),
            F.max(quoted(table.key)).cast("long").alias("max_key"),
            F.max(quoted(version) if version else lit(None))
            .cast("long")
            .alias("max_version"),
            lit(version != table.update_column).alias("updates_are_times"),
        )

    return union_all(compute_marks(table, df) for table, df in tables.items())


def probe_schemas(tables: Tables) -> DataFrame:
    """List each table's columns as ``column_no`` and ``column_name``, with an ``is_empty`` flag.

    Reads at most one row per table.
    """
    spark = next(iter(tables.values())).sparkSession

    def probe_table(table: TableSpec, df: DataFrame) -> DataFrame:
        is_empty = lit(df.isEmpty()).alias("is_empty")
        names = posexplode(lit(df.columns))
        return spark.range(0, 1, 1, 1).select(table_name(table), names, is_empty)

    schemas = union_all(
        run_concurrently(
            spark, (partial(probe_table, *item) for item in tables.items())
        )
    )
    return schemas.selectExpr(
        "table_name", "pos + 1 AS column_no", "col AS column_name", "is_empty"
    )


def profile_text_widths(tables: Tables, byte_limit: int) -> DataFrame:
    """Profile nulls, maximum lengths, and multibyte and oversized values per string column.

    ``n_multibyte`` counts values with more bytes than characters, and ``n_too_wide`` those over
    ``byte_limit``. Each table is scanned once, regardless of how many string columns it has.
    """

    def build_column_stats(column: str) -> Column:
        name = quoted(column)
        return struct(
            lit(column).alias("column_name"),
            expr(f"count_if({name} IS NULL) AS n_null"),
            expr(f"max(length({name})) AS max_chars"),
            expr(f"max(octet_length({name})) AS max_bytes"),
            expr(f"count_if(octet_length({name}) > length({name})) AS n_multibyte"),
            expr(f"count_if(octet_length({name}) > {byte_limit:d}) AS n_too_wide"),
        )

    profiles = []
    for table, df in tables.items():
        if string_cols := [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]:
            stats = df.agg(
                array(*map(build_column_stats, string_cols)).alias("columns")
            )
            profiles.append(stats.select(table_name(table), inline("columns")))
    return union_all(profiles)


def balanced_key_splits(tables: Tables, num_slices: int) -> DataFrame:
    """Return the ``split_key`` values that divide each table into slices of similar row count."""
    ranks = [i / num_slices for i in range(1, num_slices)]

    def compute_splits(table: TableSpec, df: DataFrame) -> DataFrame:
        key_quantiles = quantiles(df, col(quoted(table.key)), ranks)
        return key_quantiles.select(table_name(table), posexplode("quantiles"))

    splits = union_all(compute_splits(table, df) for table, df in tables.items())
    return splits.selectExpr("table_name", "pos + 1 AS split_no", "col AS split_key")


def approx_update_age_percentiles(
    tables: Tables, created_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles of row age at the last update, as ``age_seconds``.

    Excludes rows that were never updated or whose update time precedes their creation time.
    """
    ranks = [percentile / 100 for percentile in percentiles]

    def compute_age_quantiles(table: TableSpec, df: DataFrame) -> DataFrame:
        created = col(quoted(created_col))
        updated = col(quoted(table.update_column))
        age_quantiles = quantiles(
            df.filter(updated >= created),
            whole_seconds_between(created, updated),
            ranks,
        )
        return age_quantiles.select(
            table_name(table), "n_rows", col("quantiles").alias("age_seconds")
        )

    return (
        union_all(compute_age_quantiles(table, df) for table, df in tables.items())
        .withColumn("pct", lit(list(percentiles)))
        .select("table_name", "n_rows", inline(arrays_zip("pct", "age_seconds")))
        .select("table_name", "pct", "n_rows", "age_seconds")
    )


def hot_foreign_keys(
    child: DataFrame, fks: Sequence[str], min_share: float
) -> DataFrame:
    """Find each ``parent_key`` with roughly ``min_share`` or more of a ``fk_column``'s ``n_refs``.

    No keys are shuffled. The threshold is lowered by 25%, well beyond the sketch's error for
    shares of 0.5% or more, so no value at ``min_share`` is missed.
    """
    threshold = 0.75 * min_share
    frequent_values = find_frequent_values(child, fks, most=math.ceil(1 / threshold))
    return frequent_values.filter(
        col("approx_rows") >= col("n_values") * threshold
    ).selectExpr(
        "column_name AS fk_column",
        "value AS parent_key",
        "n_values AS n_refs",
        "approx_rows",
    )
