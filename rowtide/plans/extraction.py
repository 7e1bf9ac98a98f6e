"""Resolve the extraction windows of a run and select the rows within them."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from rowtide.errors import DefinitionError
from rowtide.functions.times import to_millis
from rowtide.session import run_concurrently
from rowtide.sources.custom import (
    fetch_custom_high_water_marks,
    extract_with_custom_query,
)
from rowtide.sources.tables import Source
from rowtide.spec import Definitions, TableSpec
from rowtide.store.state import read_checkpoints
from rowtide.windows import (
    ChildWindow,
    ScanLowerBound,
    HighWaterMarks,
    TableWindows,
    build_child_windows,
    get_scan_lower_bounds,
    build_table_windows,
    build_run_windows,
)

log = logging.getLogger(__name__)


def resolve_windows(
    definitions: Definitions, source: Source, history: DataFrame, as_of: datetime
) -> dict[str, TableWindows]:
    """Resolve the windows of all tables up front, before any extraction starts.

    Rows that arrive later fall outside these windows and are picked up by the next run.
    """
    checkpoints = read_checkpoints(history, definitions)
    marks = _fetch_high_water_marks(
        definitions, source, get_scan_lower_bounds(definitions, checkpoints)
    )
    return build_run_windows(definitions, marks, checkpoints, to_millis(as_of))


def resolve_edge_windows(
    definitions: Definitions, source: Source, history: DataFrame
) -> dict[str, tuple[ChildWindow, ...]]:
    """Return the edge windows by parent table, fetching high-water marks for child tables only."""
    children = dict.fromkeys(definitions[edge.child] for edge in definitions.edges)
    checkpoints = read_checkpoints(history, definitions)
    marks = _fetch_high_water_marks(
        children, source, get_scan_lower_bounds(definitions, checkpoints)
    )
    parents = dict.fromkeys(edge.parent for edge in definitions.edges)
    return {
        name: build_child_windows(definitions, name, marks, checkpoints)
        for name in parents
    }


def fix_whole_table(
    table: TableSpec, source: Source, history: DataFrame, as_of: datetime
) -> TableWindows:
    """Resolve a table's own windows from its full key range, so later runs can be derived from them."""
    if table.is_incomplete:
        raise DefinitionError(f"{table.name} has only one of query and key_query")
    fetch_marks = partial(_fetch_high_water_marks, [table], source, {})
    fetch_checkpoints = partial(read_checkpoints, history, Definitions([table]))
    marks, checkpoints = run_concurrently(
        source.spark, [fetch_marks, fetch_checkpoints]
    )
    return build_table_windows(
        table, marks[table.name], checkpoints[table.name], to_millis(as_of)
    )


def fix_sweep(
    table: TableSpec, source: Source, history: DataFrame, as_of: datetime
) -> TableWindows:
    """Resolve a table's windows for the next key range of its sweep.

    The update window is frozen during a sweep, so only the tail of the key range is scanned for
    high-water marks.
    """
    checkpoint = read_checkpoints(history, Definitions([table]))[table.name]
    missing_cursors = {
        table.sweep_cursor,
        table.update_column,
        table.frozen_cursor,
    } - checkpoint.cursors.keys()
    if table.is_custom or table.is_incomplete or missing_cursors:
        return fix_whole_table(table, source, history, as_of)
    sweep_position = checkpoint.cursors[table.sweep_cursor]
    lower_bound = ScanLowerBound(
        max(sweep_position, checkpoint.cursors.get(table.key, sweep_position)), None
    )
    marks = source.marks(
        [replace(table, update_column=None)], {table.name: lower_bound}
    )
    return build_table_windows(table, marks[table.name], checkpoint, to_millis(as_of))


def extract(source: Source, windows: TableWindows) -> DataFrame:
    """Return a table's changed rows within the given windows."""
    if windows.table.is_custom:
        return extract_with_custom_query(source, windows)
    return source.changes(windows)


def _fetch_high_water_marks(
    tables: Iterable[TableSpec], source: Source, known: Mapping[str, ScanLowerBound]
) -> dict[str, HighWaterMarks]:
    standard_tables, marks = [], {}
    for table in tables:
        if table.is_incomplete:
            log.warning(
                "skipping %s: it has only one of query and key_query", table.name
            )
        elif table.is_custom:
            marks[table.name] = fetch_custom_high_water_marks(source, table)
        else:
            standard_tables.append(table)
    return marks | source.marks(standard_tables, known)
