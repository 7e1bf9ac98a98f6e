"""Loads that do not use cursors: precomputed change sets, untyped extracts and replica repairs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from rowtide.operators.replica import build_repaired_replica, find_surplus_keys
from rowtide.operators.validate import (
    REJECT_LIMIT,
    align_to_target,
    count_batch_rejects,
    check_rows,
)
from rowtide.session import run_concurrently
from rowtide.sinks.base import Sink
from rowtide.spec import TableSpec
from rowtide.store.table import StoredTable


@dataclass(frozen=True)
class ExtractTargets:
    """Target tables and text settings for loading untyped extracts.

    Attributes:
        typed: Table for valid rows. Its schema is used for validation, so it must already be set.
        quarantine: Table for rejected rows, with their raw values.
        text_widths: Maximum byte length per text column after encoding repair.
        charset: Fallback encoding for text that is not valid UTF-8.
    """

    typed: StoredTable
    quarantine: StoredTable
    text_widths: Mapping[str, int] | None = None
    charset: str = "utf-8"

    def split(self, raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the accepted rows for the typed table and the rejected rows for quarantine."""
        validation = check_rows(
            raw_df, self.typed.read().schema, self.text_widths, self.charset
        )
        return validation.accepted, validation.rejected


def load_table(
    sink: Sink, table: TableSpec, rows: DataFrame, load_id: str
) -> DataFrame:
    """Align rows to the target schema and load them. ``rows`` must be stable across reads."""
    target_schema = sink.schema(table)
    return sink.load(
        table, align_to_target(rows, target_schema) if target_schema else rows, load_id
    )


def routed_load(
    change_sets: Mapping[TableSpec, DataFrame], sink: Sink, load_id: str
) -> None:
    """Load each change set into the destination determined by the sink's naming rule."""
    load_tasks = [
        partial(load_table, sink, *change_set, load_id)
        for change_set in change_sets.items()
    ]
    if load_tasks:
        run_concurrently(next(iter(change_sets.values())).sparkSession, load_tasks)


def load_extracts(
    raw_df: DataFrame,
    batch_column: str,
    targets: ExtractTargets,
    failed_batches: StoredTable,
    limit: int = REJECT_LIMIT,
) -> DataFrame:
    """Load multiple extracts at once, one batch per extract, and return the loaded rows.

    A batch that reaches the reject limit is skipped entirely and recorded in ``failed_batches``.
    """
    accepted_df, rejected_df = targets.split(raw_df)
    counts_df = count_batch_rejects(
        targets.quarantine.append(rejected_df), batch_column, limit
    )
    failed_df = failed_batches.append(
        counts_df.filter("batch_failed").drop("batch_failed")
    )
    return targets.typed.append(accepted_df.join(failed_df, batch_column, "left_anti"))


def repair_replica(
    source_df: DataFrame, replica: StoredTable, key: str, deleted_keys: StoredTable
) -> DataFrame:
    """Reconcile a replica with its source and return its rows with their outcome.

    Keys missing from the source are recorded first, so every deletion has an audit trail.
    """
    deleted_keys.append(
        find_surplus_keys(source_df, replica.read(), key), str(replica.version().number)
    )
    return replica.rewrite(
        lambda replica_df: build_repaired_replica(source_df, replica_df, key)
    )
