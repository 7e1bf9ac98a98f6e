"""Sync state persisted between runs: cursors, audit rows and rejected rows."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    floor,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from rowtide.functions.columns import quoted
from rowtide.functions.times import EPOCH, from_millis, seconds_between, timestamp
from rowtide.operators import cursors
from rowtide.operators.validate import ValidationResult
from rowtide.session import create_local_df
from rowtide.spec import Definitions, TableSpec
from rowtide.store.table import StoredTable
from rowtide.windows import Checkpoint, TableWindows

# Cursor values by table and cursor name.
Cursors = Mapping[str, Mapping[str, int]]

_CURSOR_SCHEMA = "table_name string, cursor_name string, cursor_value bigint"
HISTORY_SCHEMA = f"{_CURSOR_SCHEMA}, date_created timestamp_ntz"
CURRENT_SCHEMA = (
    f"{_CURSOR_SCHEMA}, first_saved_at timestamp_ntz, last_saved_at timestamp_ntz"
)
AUDIT_SCHEMA = (
    "audit_id bigint, table_name string, col_name string, key_value bigint,"
    " date_created timestamp_ntz"
)
REJECTS_SCHEMA = (
    "table_name string, key_value bigint, bad_columns array<string>, raw_json string,"
    " date_created timestamp_ntz"
)


def read_checkpoints(
    history: DataFrame, definitions: Definitions
) -> dict[str, Checkpoint]:
    """Return the latest cursors for each defined table, regardless of their age.

    Only cursors named in the definitions are collected to the driver: a few per table.
    """
    cursor_names = {
        table.name: definitions.cursor_names(table.name) for table in definitions
    }
    saved_at = floor(seconds_between(timestamp(EPOCH), col("last_saved_at")) * 1000)
    current_df = cursors.get_current_cursors(
        cursors.filter_cursors_by_name(history, cursor_names)
    )
    values: dict[str, dict[str, int]] = {table: {} for table in cursor_names}
    save_times: dict[str, list[int]] = {table: [] for table in cursor_names}
    for row in current_df.select(
        *cursors.CURSOR_KEY_COLUMNS, "cursor_value", saved_at.cast("long")
    ).collect():
        table, name, value, save_time = row
        values[table][name] = value
        save_times[table].append(save_time)
    return {
        table: Checkpoint(values[table], max(save_times[table], default=None))
        for table in cursor_names
    }


def build_audit_rows(table: TableSpec, loaded_df: DataFrame, at: int) -> DataFrame:
    """Build one audit row per loaded row, timestamped with ``at`` (epoch milliseconds)."""
    return loaded_df.select(
        lit(table.name).alias("table_name"),
        lit(table.key).alias("col_name"),
        col(quoted(table.key)).cast("long").alias("key_value"),
        from_millis(lit(at)).alias("date_created"),
    )


class State(ABC):
    """Interface for backends that store a sync's cursors.

    The ``at`` parameter is always the timestamp of the new rows in epoch milliseconds.
    """

    rejects: StoredTable | None = None

    @property
    @abstractmethod
    def origin(self) -> str:
        """Identifier that distinguishes loads from different states at the same checkpoint."""

    @abstractmethod
    def cursor_rows(self) -> DataFrame:
        """Return history rows that include at least the latest row for every cursor."""

    @abstractmethod
    def save(self, cursors_by_table: Cursors, at: int) -> object:
        """Append cursors to the history atomically."""

    @abstractmethod
    def commit(
        self, windows: TableWindows, loaded_df: DataFrame | None, load_id: str
    ) -> None:
        """Audit a load's rows, if given, and save its cursors. Auditing is idempotent on retry."""

    def refresh_current(self) -> None:
        """Update the current cursors from the history, unless saving already does so."""

    def record_rejects(
        self, table: TableSpec, validation: ValidationResult, at: int, load_id: str
    ) -> int:
        """Store a load's rejected rows, replacing any earlier attempt's, and return their count."""
        if self.rejects is None:
            return validation.rejected.count()
        raw_columns = validation.rejected.columns[: -len(validation.fallible)]
        bad_columns = (
            when(col(quoted(f"bad_{name}")), name) for name in validation.fallible
        )
        rejects_df = validation.rejected.select(
            lit(table.name).alias("table_name"),
            col(quoted(table.key)).try_cast("long").alias("key_value"),
            array_compact(array(*bad_columns)).alias("bad_columns"),
            to_json(struct(*map(quoted, raw_columns))).alias("raw_json"),
            from_millis(lit(at)).alias("date_created"),
        )
        return self.rejects.append(rejects_df, load_id, table.name).count()


class StateStore(State):
    """State backed by Parquet tables under one folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    @cached_property
    def history(self) -> StoredTable:
        """The history of all saved cursor values."""
        return self._table("history", HISTORY_SCHEMA)

    @cached_property
    def current(self) -> StoredTable:
        """One row per cursor, so runs avoid a full history scan; see :meth:`refresh_current`."""
        return self._table("current", CURRENT_SCHEMA)

    @cached_property
    def audit(self) -> StoredTable:
        """One audit row per loaded row. Rows from the same load share a timestamp.

        Only rows imported from a database have an ``audit_id``. Table, key and timestamp identify
        a row, and assigning sequential IDs would make parallel loads block each other.
        """
        return self._table("audit", AUDIT_SCHEMA)

    @cached_property
    def rejects(self) -> StoredTable:
        """Rows that could not be loaded into a destination, with their raw values as JSON."""
        return self._table("rejects", REJECTS_SCHEMA)

    @property
    def origin(self) -> str:
        """Path and history base version, so rerunning a checkpoint after a rewind is a new load."""
        return f"{self.path}\n{self.history.version().base}"

    def cursor_rows(self) -> DataFrame:
        """Return the current cursors plus newer history rows, falling back to the full history."""
        if (new_history_df := self._unseen_history()) is None:
            return self.history.read()
        current_df = self.current.read().withColumnRenamed(
            "last_saved_at", "date_created"
        )
        return current_df.drop("first_saved_at").unionByName(new_history_df)

    def save(self, cursors_by_table: Cursors, at: int) -> DataFrame:
        """Append cursors to the history atomically and return the new rows."""
        rows = [
            (table, *cursor)
            for table, values in cursors_by_table.items()
            for cursor in values.items()
        ]
        cursors_df = create_local_df(self.spark, rows, _CURSOR_SCHEMA).coalesce(1)
        return self.history.append(
            cursors_df.withColumn("date_created", from_millis(lit(at)))
        )

    def commit(
        self, windows: TableWindows, loaded_df: DataFrame | None, load_id: str
    ) -> None:
        """Write audit rows before saving cursors, so no cursor advances past unaudited rows."""
        if loaded_df is not None:
            self.record_audit(windows.table, loaded_df, windows.as_of, load_id)
        self.save({windows.table.name: windows.next_cursors()}, windows.save_time)

    def record_audit(
        self,
        table: TableSpec,
        loaded_df: DataFrame,
        at: int,
        load_id: str | None = None,
    ) -> DataFrame:
        """Write and return a load's audit rows, replacing an earlier attempt with the same ID."""
        return self.audit.append(
            build_audit_rows(table, loaded_df, at), load_id, table.name
        )

    def refresh_current(self) -> None:
        """Update the current cursors from the history.

        The table records which history version it reflects. Only rows appended since that
        version are merged, so the next refresh catches up after a missed one.
        """
        latest_version = str(self.history.version().number)
        if latest_version in ("0", self.current.version().load_id):
            return
        if (new_history_df := self._unseen_history()) is None:
            self.current.rewrite(
                lambda _: cursors.get_current_cursors(self.history.read()),
                latest_version,
            )
        else:
            self._fold_into_current(new_history_df, latest_version)

    def prune(self, cutoff: datetime) -> DataFrame:
        """Delete history up to ``cutoff``, except each cursor's latest row, and return the rest."""
        has_current = self.current.version().number > 0
        if has_current:
            self.refresh_current()
        retained_df = self.history.rewrite(
            lambda history: cursors.prune_history(history, cutoff)
        )
        if has_current:
            # Merge instead of rebuilding to preserve first_saved_at values from pruned rows.
            self._fold_into_current(retained_df, str(self.history.version().base))
        return retained_df

    def rewind(self, restore_point: datetime) -> DataFrame:
        """Roll the cursors back to the restore point and return a report of what was reverted."""
        report_df = cursors.build_rewind_report(self.history.read(), restore_point)
        self.history.rewrite(
            lambda history: cursors.get_history_as_of(history, restore_point)
        )
        if self.current.version().number:
            self.refresh_current()
        return report_df

    def _unseen_history(self) -> DataFrame | None:
        """Return history not yet merged into the current cursors, or None if they need a rebuild."""
        merged_version = self.current.version().load_id
        return (
            self.history.appended_since(int(merged_version)) if merged_version else None
        )

    def _fold_into_current(self, history: DataFrame, version: str) -> None:
        candidates_df = cursors.to_current_cursor_schema(history)
        self.current.fold(
            candidates_df, cursors.CURSOR_KEY_COLUMNS, cursors.combine_current, version
        )

    def _table(self, name: str, schema: str) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.path}/{name}", StructType.fromDDL(schema)
        )
