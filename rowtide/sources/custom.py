"""Incremental extraction using user-defined SQL.

The first row of the key query provides the new upper bounds, in columns named after the key and
the optional version column. Each window is passed to the extract query as two named parameters.
For ``db2.invoice`` with key ``invoice_id`` they are ``:prev_db2_invoice_invoice_id`` (exclusive)
and ``:db2_invoice_invoice_id`` (inclusive). Timestamps are passed as wall-clock times in the
table's time zone. The result must include the key column.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from rowtide.functions.columns import get_field
from rowtide.functions.times import EPOCH, to_millis
from rowtide.functions.zones import wall_clock_window
from rowtide.sources.tables import Parameters, Source
from rowtide.spec import TableSpec
from rowtide.windows import MIN_CURSOR, HighWaterMarks, TableWindows, Window


def fetch_custom_high_water_marks(source: Source, table: TableSpec) -> HighWaterMarks:
    """Run the table's key query and return its high-water marks."""
    bounds_df = source.query(table.key_query, {})
    key_column = get_field(bounds_df.schema, table.key).name
    first_row = bounds_df.first()
    if first_row is None or first_row[key_column] is None:
        return HighWaterMarks()
    # The minimum key and the update column's type are only available from the table itself.
    source_marks = (
        source.marks([table])[table.name]
        if table.cap or table.update_column
        else HighWaterMarks()
    )
    upper_bounds = {name.lower(): value for name, value in first_row.asDict().items()}
    version = source_marks.max_version
    if table.update_column and not source_marks.updates_are_times:
        version = upper_bounds.get(table.update_column.lower(), version)
    return HighWaterMarks(
        min_key=(
            int(first_row[key_column])
            if table.cap and source_marks.is_empty
            else source_marks.min_key
        ),
        max_key=int(first_row[key_column]),
        max_version=None if version is None else int(version),
        updates_are_times=source_marks.updates_are_times,
    )


def extract_with_custom_query(source: Source, windows: TableWindows) -> DataFrame:
    """Run the table's extract query for the given windows."""
    return source.query(windows.table.query, parameters(windows))


def parameters(windows: TableWindows) -> Parameters:
    """Return each window's bounds as named parameters. A missing bound sorts below all values."""
    table = windows.table
    windows_by_cursor = windows.by_cursor()
    if windows.updates:
        windows_by_cursor[table.frozen_cursor] = windows.updates
    params = {}
    for cursor, window in windows_by_cursor.items():
        is_timestamp = windows.marks.updates_are_times and window is windows.updates
        lo, hi = (
            _to_timestamp_bounds(window, table.time_zone)
            if is_timestamp
            else _to_numeric_bounds(window)
        )
        name = f"{table.name}_{cursor}".replace(".", "_")
        params |= {f"prev_{name}": lo, name: hi}
    return params


def _to_numeric_bounds(window: Window) -> list[int | Decimal]:
    lower_sentinel = Decimal(MIN_CURSOR - 1)
    return [
        lower_sentinel if n is None or n < MIN_CURSOR else n
        for n in (window.lo, window.hi)
    ]


def _to_timestamp_bounds(window: Window, time_zone: str) -> list[datetime]:
    min_millis = to_millis(datetime.min)
    max_millis = to_millis(datetime.max)
    lo, hi = (
        min_millis if cursor is None else cursor for cursor in (window.lo, window.hi)
    )
    local_bounds = wall_clock_window(lo, max(lo, hi), time_zone)
    clamped = (
        max(min_millis * 1000, min(micros, max_millis * 1000))
        for micros in local_bounds
    )
    return [EPOCH + timedelta(microseconds=micros) for micros in clamped]
