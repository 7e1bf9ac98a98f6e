"""Helpers for inspecting DataFrames in tests."""

from __future__ import annotations

import contextlib
import io
from collections import Counter

from pyspark.sql import DataFrame


def row_multiset(df: DataFrame) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(tuple(row) for row in df.collect())


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values into a sorted list."""
    return sorted(row[0] for row in df.select(column).collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run the query and count the rows written by shuffles whose schema includes ``column``."""

    def count_records_written(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_records_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        child_total = sum(
            count_records_written(node.children().apply(i))
            for i in range(node.children().size())
        )
        if node.nodeName() != "Exchange" or column not in node.schema().fieldNames():
            return child_total
        return child_total + node.metrics().apply("shuffleRecordsWritten").value()

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())
