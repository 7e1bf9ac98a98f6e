"""High-water mark computation that avoids a full key scan on every run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rowtide.functions.columns import any_of, quoted
from rowtide.operators.frames import Tables
from rowtide.operators.profile import compute_high_water_marks, get_version_column
from rowtide.spec import TableSpec
from rowtide.windows import MIN_CURSOR, ScanLowerBound, HighWaterMarks


def measure(
    tables: Tables, lower_bounds: Mapping[str, ScanLowerBound]
) -> dict[str, HighWaterMarks]:
    """Compute high-water marks in a single job that returns one row per table.

    A table with a lower bound is scanned only from that bound, which file statistics make cheap.
    If a mark falls below its bound, e.g. because the latest rows were deleted, the table is
    rescanned in full.
    """
    bounds_by_table = {
        table: _get_column_lower_bounds(df, table, lower_bounds[table.name])
        for table, df in tables.items()
        if table.name in lower_bounds
    }
    filtered_tables = {
        table: tables[table].filter(
            any_of(col(quoted(c)) >= v for c, v in column_bounds.items())
        )
        for table, column_bounds in bounds_by_table.items()
    }
    marks = _collect_high_water_marks({**tables, **filtered_tables})
    tables_to_rescan = {}
    for table, column_bounds in bounds_by_table.items():
        table_marks = marks[table.name] = replace(marks[table.name], min_key=None)
        marks_and_bounds = zip(
            (table_marks.max_key, table_marks.max_version), column_bounds.values()
        )
        if any(
            mark is None or mark < lower_bound for mark, lower_bound in marks_and_bounds
        ):
            tables_to_rescan[table] = tables[table]
    return marks | _collect_high_water_marks(tables_to_rescan)


def _get_column_lower_bounds(
    df: DataFrame, table: TableSpec, lower_bound: ScanLowerBound
) -> dict[str, int]:
    """Return lower bounds for the key column and the optional version column, in that order."""
    column_bounds = {table.key: lower_bound.key}
    if version_column := get_version_column(df, table):
        column_bounds.setdefault(
            version_column,
            MIN_CURSOR if lower_bound.update is None else lower_bound.update,
        )
    return column_bounds


def _collect_high_water_marks(tables: Tables) -> dict[str, HighWaterMarks]:
    return {
        row.table_name: HighWaterMarks(
            row.min_key, row.max_key, row.max_version, row.updates_are_times
        )
        for row in (compute_high_water_marks(tables).collect() if tables else ())
    }
