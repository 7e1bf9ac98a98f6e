"""Change detection: new keys, newer update values and parents of new child rows.

New and updated rows are read in one scan with both window predicates pushed down. A second scan
finds the remaining parents of new child rows, so each row is returned once even if several
detectors match it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from rowtide.functions.bounds import in_window
from rowtide.functions.columns import any_of, is_true, quoted
from rowtide.operators.related import NewChildren, Reader, find_related_changes
from rowtide.spec import TableSpec
from rowtide.windows import TableWindows


def new_rows(df: DataFrame, windows: TableWindows) -> DataFrame:
    """Return rows with keys above the saved key cursor, up to the run's upper bound."""
    return df.filter(in_window(df, windows.table.key, windows.keys))


def get_updated_rows(df: DataFrame, windows: TableWindows) -> DataFrame:
    """Return rows whose update timestamp or version falls in the update window."""
    return df.filter(is_updated(df, windows))


def is_updated(df: DataFrame, windows: TableWindows) -> Column:
    """Return a predicate for updated rows that were already loaded or are in this sweep range."""
    in_update_window = in_window(
        df, windows.table.update_column, windows.updates, windows.table.time_zone
    )
    return in_window(df, windows.table.key, windows.searched) & in_update_window


def build_local_detectors(df: DataFrame, windows: TableWindows) -> dict[str, Column]:
    """Build the change predicates that depend only on this table, keyed by flag name."""
    detectors = {"is_new": in_window(df, windows.table.key, windows.keys)}
    if windows.updates:
        detectors["is_swept" if windows.sweep else "is_updated"] = is_updated(
            df, windows
        )
    return detectors


def flag_changes(df: DataFrame, windows: TableWindows, reader: Reader) -> DataFrame:
    """Return all rows, with one boolean flag per detector indicating whether it matched."""
    children = NewChildren(windows.children, reader)
    detectors = build_local_detectors(df, windows) | children.conditions
    return _with_flags(children.marked(df), df.columns, detectors)


def build_change_set(df: DataFrame, windows: TableWindows, reader: Reader) -> DataFrame:
    """Return the deduplicated changed rows, with one boolean flag per detector."""
    children = NewChildren(windows.children, reader)
    detectors = build_local_detectors(df, windows)
    matched, unmatched = _split_by_detectors(df, detectors)
    changed = children.marked(matched).unionByName(children.touched(unmatched))
    flagged = _with_flags(changed, df.columns, detectors | children.conditions)
    return deduplicate_changes(flagged, windows.table)


def get_changed_rows(df: DataFrame, windows: TableWindows, reader: Reader) -> DataFrame:
    """Return the deduplicated changed rows, with only the source table's columns."""
    changed, unmatched = _split_by_detectors(df, build_local_detectors(df, windows))
    if children := windows.without_idle_edges().children:
        changed = changed.union(find_related_changes(unmatched, children, reader))
    return deduplicate_changes(changed, windows.table)


def deduplicate_changes(changed: DataFrame, table: TableSpec) -> DataFrame:
    """Drop exact duplicate rows. Skipped for tables with a unique key, to avoid a shuffle."""
    return changed if table.unique_key else changed.distinct()


def _split_by_detectors(
    df: DataFrame, detectors: dict[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that match any detector and those that match none."""
    matches_any = any_of(detectors.values())
    return df.filter(matches_any), df.filter(~is_true(matches_any))


def _with_flags(
    df: DataFrame, columns: list[str], detectors: dict[str, Column]
) -> DataFrame:
    flags = (is_true(condition).alias(name) for name, condition in detectors.items())
    return df.select(*map(quoted, columns), *flags)
