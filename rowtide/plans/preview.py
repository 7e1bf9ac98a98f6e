"""Preview the next run without writing to any destination or to the state store."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rowtide.operators.frames import table_name, union_all
from rowtide.plans.extraction import extract
from rowtide.session import create_local_df
from rowtide.sources.tables import Source
from rowtide.windows import TableWindows


def preview_windows(
    spark: SparkSession, run_windows: Iterable[TableWindows]
) -> DataFrame:
    """Return the ``(lo, hi]`` window of every key, update, sweep and edge cursor for a dry run."""
    rows = [
        (windows.table.name, cursor, window.lo, window.hi)
        for windows in run_windows
        for cursor, window in windows.by_cursor().items()
    ]
    return create_local_df(
        spark, rows, "table_name string, cursor_name string, lo bigint, hi bigint"
    )


def count_extract_rows(
    source: Source, run_windows: Iterable[TableWindows]
) -> DataFrame:
    """Return the ``n_rows`` to be extracted per table, reading only the columns needed to filter."""
    count_dfs = [
        extract(source, windows).agg(
            table_name(windows.table), count("*").alias("n_rows")
        )
        for windows in run_windows
    ]
    return union_all(
        count_dfs
        or [create_local_df(source.spark, [], "table_name string, n_rows bigint")]
    )
