"""Incremental sync: resolve all windows, then extract, load, audit and checkpoint each table."""

from __future__ import annotations

import hashlib
import logging
from collections import Counter
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from rowtide.errors import DefinitionError, TooManyRejectsError
from rowtide.operators.validate import REJECT_LIMIT, check_rows
from rowtide.plans.extraction import extract, resolve_windows
from rowtide.session import run_concurrently
from rowtide.sinks.base import Sink
from rowtide.sources.tables import Source
from rowtide.spec import Definitions
from rowtide.store.folders import staged
from rowtide.store.state import State, read_checkpoints
from rowtide.windows import Checkpoint, TableWindows

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Load:
    """Result of loading one table in one run."""

    windows: TableWindows
    rows_loaded: int = 0
    rows_rejected: int = 0


@dataclass(frozen=True)
class Sync:
    """Replicates changed rows from a source to a sink, resuming from a state store.

    A table's cursors are committed together as the last step. A run that fails before then loses
    no data: the next run rereads the same windows, or wider ones.

    Attributes:
        audit: Whether to record the key of every loaded row.
        keep_current: Whether to refresh the table of current cursors after each run.
        reject_limit: Number of unconvertible rows at which a table's load fails.
        charset: Fallback encoding for text that is not valid UTF-8.
        parallelism: Maximum number of tables loaded concurrently.
    """

    definitions: Definitions
    source: Source
    sink: Sink
    state: State
    audit: bool = True
    keep_current: bool = True
    reject_limit: int = REJECT_LIMIT
    charset: str = "utf-8"
    parallelism: int = 4

    def __post_init__(self) -> None:
        route_counts = Counter(
            self.sink.naming.route(table.name) for table in self.definitions
        )
        if duplicates := [
            name for name, n_tables in route_counts.items() if n_tables > 1
        ]:
            raise DefinitionError(
                f"several tables are routed to {', '.join(duplicates)}"
            )

    def checkpoints(self) -> dict[str, Checkpoint]:
        """Return the saved cursors for each table."""
        return read_checkpoints(self.state.cursor_rows(), self.definitions)

    def windows(
        self, as_of: datetime, only: str | None = None
    ) -> dict[str, TableWindows]:
        """Return the windows for a run at ``as_of``, keyed by table name."""
        scope = self.definitions.scoped(only) if only else self.definitions
        return resolve_windows(scope, self.source, self.state.cursor_rows(), as_of)

    def run(
        self, as_of: datetime | None = None, only: str | None = None
    ) -> dict[str, Load]:
        """Sync all tables, or the table named by ``only`` and its direct children.

        Updates are included up to ``as_of``, which defaults to the current time. Set it slightly
        earlier if source transactions can commit later than the timestamps they write.
        """
        windows_by_table = self.windows(as_of or datetime.now(UTC), only)
        load_tasks = (
            partial(self.load, windows) for windows in windows_by_table.values()
        )
        try:
            return dict(
                zip(
                    windows_by_table,
                    run_concurrently(self.source.spark, load_tasks, self.parallelism),
                )
            )
        finally:
            self.finish()

    def finish(self) -> None:
        """Refresh the current cursors, if enabled, after a run or a series of :meth:`load` calls."""
        if self.keep_current:
            self.state.refresh_current()

    def load(self, windows: TableWindows) -> Load:
        """Load, audit and checkpoint one table. Empty tables are skipped."""
        table = windows.table
        if windows.marks.is_empty:
            log.info("%s is empty", table.name)
            return Load(windows)
        load_id = self._load_id(windows)
        with ExitStack() as exit_stack:
            accepted_df, rows_rejected = self._accepted_rows(
                windows, load_id, exit_stack
            )
            loaded_df = self.sink.load(table, accepted_df, load_id)
            commit = partial(
                self.state.commit, windows, loaded_df if self.audit else None, load_id
            )
            rows_loaded, _ = run_concurrently(
                self.source.spark, [loaded_df.count, commit]
            )
        log.info(
            "%s: %d rows loaded, %d rejected", table.name, rows_loaded, rows_rejected
        )
        return Load(windows, rows_loaded, rows_rejected)

    def _accepted_rows(
        self, windows: TableWindows, load_id: str, exit_stack: ExitStack
    ) -> tuple[DataFrame, int]:
        """Return the changed rows converted to the target types, and the rejected row count.

        The source is read once: directly into the sink if possible, otherwise into a staged copy.
        """
        table = windows.table
        df = extract(self.source, windows)
        if windows.is_scattered or table.is_custom:
            # Rebalance to avoid one small file per scan task, or a single task writing all rows.
            df = df.hint("rebalance")
        target_schema = self.sink.schema(table)
        validation = check_rows(df, target_schema, table.text_widths, self.charset)
        if validation.fallible or self.sink.needs_stable_rows:
            df = exit_stack.enter_context(staged(df))
            validation = check_rows(df, target_schema, table.text_widths, self.charset)
        if not validation.fallible or validation.rejected.isEmpty():
            return validation.accepted, 0
        rows_rejected = self.state.record_rejects(
            table, validation, windows.as_of, load_id
        )
        if rows_rejected >= self.reject_limit:
            raise TooManyRejectsError(
                f"{rows_rejected} rows of {table.name} do not fit the destination"
            )
        return validation.accepted, rows_rejected

    def _load_id(self, windows: TableWindows) -> str:
        """Derive the load ID from the starting checkpoint, so retries reuse the same ID."""
        origin = f"{self.state.origin}\n{windows.table.name}"
        digest = hashlib.sha256(origin.encode()).hexdigest()[:12]
        return f"after-{windows.checkpoint.saved_at or 0:013d}-{digest}"
