"""Compute a run's incremental read windows from saved cursors and source high-water marks.

A cursor is a saved high-water mark. A window is the range from one cursor to the next, with
an exclusive lower bound and an inclusive upper bound, so successive windows never overlap. Keys
and versions are used as is, and timestamps are expressed in epoch milliseconds.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from rowtide.spec import Definitions, Edge, TableSpec

MIN_CURSOR = -(2**63)
MAX_CURSOR = 2**63 - 1


@dataclass(frozen=True)
class Window:
    """The range ``(lo, hi]``. Unbounded below if ``lo`` is None, and empty if ``hi`` is None."""

    lo: int | None
    hi: int | None

    @property
    def is_empty(self) -> bool:
        """Whether the range contains no values."""
        return self.hi is None or (self.lo is not None and self.lo >= self.hi)


@dataclass(frozen=True)
class HighWaterMarks:
    """A source table's key range and maximum version at the start of a run.

    ``min_key`` is None if only the tail of the table was scanned; see :class:`ScanLowerBound`.
    """

    min_key: int | None = None
    max_key: int | None = None
    max_version: int | None = None
    updates_are_times: bool = False

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows with a non-null key."""
        return self.max_key is None

    @property
    def start(self) -> int | None:
        """The exclusive lower bound just before the minimum key."""
        return None if self.min_key is None else self.min_key - 1

    def cap_for(self, num_runs: int) -> int | None:
        """Return the smallest cap that covers all keys in ``num_runs`` runs."""
        return None if self.is_empty else -((self.start - self.max_key) // num_runs)


@dataclass(frozen=True)
class ScanLowerBound:
    """A table's key and update cursors from its previous run.

    The new high-water marks are almost always at or above these values, so a source can scan
    that range first and skip all older files.
    """

    key: int
    update: int | None


@dataclass(frozen=True)
class Checkpoint:
    """A table's current cursors and their latest save time, in epoch milliseconds."""

    cursors: Mapping[str, int] = field(default_factory=dict)
    saved_at: int | None = None


@dataclass(frozen=True)
class ChildWindow:
    """The key range of a child table that a parent reads through one or more edges."""

    child: TableSpec
    marks: HighWaterMarks
    edges: tuple[Edge, ...]
    keys: Window


@dataclass(frozen=True)
class TableWindows:
    """All read windows for one table in one run.

    Attributes:
        as_of: The run time, in epoch milliseconds.
        keys: The key range that identifies new rows.
        updates: The range of the update column that identifies updated rows.
        sweep: The key range scanned for updates when the table has a cap. Without a cap, all
            previously loaded rows are scanned.
        restarted: Whether the sweep passed the maximum key and restarted from the beginning.
    """

    table: TableSpec
    marks: HighWaterMarks
    checkpoint: Checkpoint
    as_of: int
    keys: Window
    updates: Window | None = None
    sweep: Window | None = None
    restarted: bool = False
    children: tuple[ChildWindow, ...] = ()

    @property
    def newest_update(self) -> int | None:
        """A new update window's upper bound. Timestamps use the run time, as rows may be misdated."""
        return self.as_of if self.marks.updates_are_times else self.marks.max_version

    @property
    def searched(self) -> Window:
        """The key range scanned for updates."""
        return self.sweep or Window(None, self.keys.lo)

    @property
    def is_full_load(self) -> bool:
        """Whether every row is treated as new."""
        return self.keys.lo is None and not self.keys.is_empty

    @property
    def is_scattered(self) -> bool:
        """Whether the run reads sparse rows across the table rather than one contiguous key range."""
        return not self.is_full_load and bool(self.updates or self.children)

    @property
    def save_time(self) -> int:
        """The next cursors' timestamp. It must be after the last checkpoint for them to take effect."""
        last_saved_at = self.checkpoint.saved_at
        return (
            self.as_of
            if last_saved_at is None or last_saved_at < self.as_of
            else last_saved_at + 1000
        )

    def by_cursor(self) -> dict[str, Window]:
        """Return the windows, keyed by the name of the cursor that holds each lower bound."""
        windows = {self.table.key: self.keys}
        if self.updates:
            windows[self.table.update_column] = self.updates
        if self.sweep:
            windows[self.table.sweep_cursor] = self.sweep
        return windows | {
            child.child.edge_cursor: child.keys for child in self.children
        }

    def next_cursors(self) -> dict[str, int]:
        """Return the cursors to save after loading these windows. An empty table has none."""
        if self.marks.is_empty:
            return {}
        cursors = {} if self.keys.hi is None else {self.table.key: self.keys.hi}
        if self.sweep:
            cursors[self.table.sweep_cursor] = self.sweep.hi
            cursors[self.table.update_column] = self.updates.lo
            cursors[self.table.frozen_cursor] = self.updates.hi
        elif self.updates and self.newest_update is not None:
            cursors[self.table.update_column] = self.updates.hi
            cursors[self.table.frozen_cursor] = self.updates.hi
        return cursors | get_edge_cursors(self.children)

    def following(self, as_of: int) -> TableWindows:
        """Return the next run's windows, excluding children, assuming unchanged high-water marks.

        The sweep may restart in that run, so the marks must include ``min_key``.
        """
        next_checkpoint = Checkpoint(
            {**self.checkpoint.cursors, **self.next_cursors()}, self.save_time
        )
        return build_table_windows(self.table, self.marks, next_checkpoint, as_of)

    def without_idle_edges(self) -> TableWindows:
        """Return an equivalent, cheaper copy by pruning edges that cannot contribute rows."""
        active_children = tuple(
            child for child in self.children if not child.keys.is_empty
        )
        return replace(self, children=() if self.is_full_load else active_children)


def get_scan_lower_bounds(
    definitions: Definitions, checkpoints: Mapping[str, Checkpoint]
) -> dict[str, ScanLowerBound]:
    """Return scan lower bounds for tables whose next windows cannot start at the minimum key."""
    unread_children = {
        edge.child
        for edge in definitions.edges
        if definitions[edge.child].edge_cursor not in checkpoints[edge.parent].cursors
    }
    lower_bounds = {}
    for table in definitions:
        cursors = checkpoints[table.name].cursors
        if table.key not in cursors or table.name in unread_children:
            continue
        if (
            table.is_swept
            and cursors.get(table.sweep_cursor, math.inf) > cursors[table.key]
        ):
            continue
        lower_bounds[table.name] = ScanLowerBound(
            cursors[table.key], cursors.get(table.update_column)
        )
    return lower_bounds


def build_run_windows(
    definitions: Definitions,
    marks: Mapping[str, HighWaterMarks],
    checkpoints: Mapping[str, Checkpoint],
    as_of: int,
) -> dict[str, TableWindows]:
    """Build the windows for all tables with high-water marks and for the edges between them."""
    return {
        table.name: replace(
            build_table_windows(
                table, marks[table.name], checkpoints[table.name], as_of
            ),
            children=build_child_windows(definitions, table.name, marks, checkpoints),
        )
        for table in definitions
        if table.name in marks
    }


def build_child_windows(
    definitions: Definitions,
    parent: str,
    marks: Mapping[str, HighWaterMarks],
    checkpoints: Mapping[str, Checkpoint],
) -> tuple[ChildWindow, ...]:
    """Build a parent's window for each of its child tables that has high-water marks.

    The parent has its own cursor for each child and never reads past the child's key window.
    """
    windows = []
    for name, edges in definitions.edges_from(parent).items():
        if name in marks:
            child = definitions[name]
            child_marks = marks[name]
            child_keys = _build_key_window(
                child,
                child_marks,
                checkpoints[name].cursors.get(child.key),
                child_marks.max_key,
            )
            upper_bound = (
                None
                if child_marks.is_empty
                else min(child_keys.hi, child_marks.max_key)
            )
            cursor = checkpoints[parent].cursors.get(child.edge_cursor)
            windows.append(
                ChildWindow(
                    child,
                    child_marks,
                    edges,
                    _build_key_window(child, child_marks, cursor, upper_bound),
                )
            )
    return tuple(windows)


def get_edge_cursors(children: Iterable[ChildWindow]) -> dict[str, int]:
    """Return the window upper bound for each non-empty child table, keyed by edge cursor name."""
    return {c.child.edge_cursor: c.keys.hi for c in children if not c.marks.is_empty}


def build_table_windows(
    table: TableSpec, marks: HighWaterMarks, checkpoint: Checkpoint, as_of: int
) -> TableWindows:
    """Build the key, update and sweep windows for one table."""
    key_window = _build_key_window(
        table, marks, checkpoint.cursors.get(table.key), marks.max_key
    )
    windows = TableWindows(table, marks, checkpoint, as_of, key_window)
    if not table.update_column:
        return windows
    if table.is_swept:
        return _with_sweep(windows)
    lo = checkpoint.cursors.get(table.update_column)
    hi = windows.newest_update
    return replace(windows, updates=Window(lo, lo if hi is None else hi))


def _build_key_window(
    table: TableSpec, marks: HighWaterMarks, cursor: int | None, upper_bound: int | None
) -> Window:
    """Build a window from ``cursor`` to ``upper_bound``, limited by the cap and never moving back."""
    lo = marks.start if cursor is None and table.cap else cursor
    if upper_bound is None:
        return Window(lo, lo)
    if lo is None:
        return Window(None, upper_bound)
    return Window(
        lo, max(lo, min(upper_bound, lo + table.cap) if table.cap else upper_bound)
    )


def _with_sweep(windows: TableWindows) -> TableWindows:
    """Add a sweep window of ``cap`` keys per run, freezing the update window for a full pass.

    The first sweep has an empty update window because the concurrent backfill reads current rows.
    """
    table = windows.table
    marks = windows.marks
    cursors = windows.checkpoint.cursors
    latest_update = (
        MIN_CURSOR if windows.newest_update is None else windows.newest_update
    )
    sweep_start = cursors.get(table.sweep_cursor, marks.start)
    updates = Window(
        cursors.get(table.update_column, latest_update),
        cursors.get(table.frozen_cursor, latest_update),
    )
    restarted = not marks.is_empty and sweep_start > marks.max_key
    if restarted:
        sweep_start = marks.start
        updates = Window(updates.hi, latest_update)
    sweep_end = (
        None if sweep_start is None else min(sweep_start + table.cap, MAX_CURSOR)
    )
    return replace(
        windows,
        updates=updates,
        sweep=Window(sweep_start, sweep_end),
        restarted=restarted,
    )
