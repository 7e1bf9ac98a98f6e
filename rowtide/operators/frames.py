"""Helpers for combining DataFrames from multiple tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from rowtide.spec import TableSpec

# Maps each source table's spec to its DataFrame.
Tables = Mapping[TableSpec, DataFrame]


def table_name(table: TableSpec) -> Column:
    """Return the table's name as a literal ``table_name`` column."""
    return lit(table.name).alias("table_name")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # A balanced union tree keeps the query plan shallow when there are hundreds of tables.
    middle = len(dfs) // 2
    left = union_all(dfs[:middle])
    right = union_all(dfs[middle:])
    return left.unionByName(right, allowMissingColumns=True)
