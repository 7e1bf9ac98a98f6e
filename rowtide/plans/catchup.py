"""Initial backfill and update sweeps for capped tables, processed in bounded runs.

Every run checkpoints its position in the state store, so processing can stop after any run and
be resumed by another process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from rowtide.errors import DefinitionError
from rowtide.functions.bounds import in_window
from rowtide.operators.detect import is_updated
from rowtide.plans.extraction import fix_sweep, fix_whole_table
from rowtide.plans.sync import Load, Sync
from rowtide.session import create_local_df
from rowtide.windows import MIN_CURSOR, TableWindows, Window

_SWEEP_RUNS_SCHEMA = (
    "run_no int, restarted boolean, key_lo bigint, key_hi bigint, update_lo bigint,"
    " update_hi bigint, n_rows bigint"
)


def run_capped_backfill(sync: Sync, table_name: str, as_of: datetime) -> Iterator[Load]:
    """Backfill a table in capped runs up to its current maximum key, yielding each load."""
    windows = fix_whole_table(
        sync.definitions[table_name], sync.source, sync.state.cursor_rows(), as_of
    )
    while not windows.keys.is_empty:
        load = sync.load(windows)
        windows = windows.following(windows.as_of)
        if windows.keys.is_empty:
            sync.finish()
        yield load


def start_sweep(sync: Sync, table_name: str, as_of: datetime) -> None:
    """Reset the sweep cursor and freeze a window from the update cursor to the latest update."""
    windows = _resolve_sweep_windows(fix_whole_table, sync, table_name, as_of)
    if windows.marks.is_empty:
        return
    table = windows.table
    latest_update = windows.newest_update
    lo = windows.checkpoint.cursors.get(table.update_column, MIN_CURSOR)
    cursors = {
        table.sweep_cursor: windows.marks.start,
        table.update_column: lo,
        table.frozen_cursor: lo if latest_update is None else latest_update,
    }
    sync.state.save({table_name: cursors}, windows.save_time)
    sync.finish()


def sweep_updates(sync: Sync, table_name: str, as_of: datetime) -> Load | None:
    """Load updated rows in the current sweep's next key range. Return None once it is complete.

    Does not detect inserts or advance the key cursor.
    """
    windows = _resolve_sweep_windows(fix_sweep, sync, table_name, as_of)
    if (
        windows.marks.is_empty
        or windows.restarted
        or windows.sweep.lo == windows.marks.max_key
    ):
        return None
    load = sync.load(replace(windows, keys=Window(None, None)))
    sync.finish()
    return load


def preview_sweep_runs(
    df: DataFrame, first_run: TableWindows, interval: timedelta, runs: int
) -> DataFrame:
    """Return the key range, update window and ``n_rows`` of each upcoming sweep run.

    All runs are counted in a single scan. The result is empty if the table has no rows or no sweep.
    """
    if first_run.sweep is None or first_run.marks.is_empty:
        return create_local_df(df.sparkSession, [], _SWEEP_RUNS_SCHEMA)
    planned_runs = [first_run]
    while len(planned_runs) < runs:
        planned_runs.append(
            planned_runs[-1].following(
                planned_runs[-1].as_of + interval // timedelta(milliseconds=1)
            )
        )
    combined_window = Window(
        min(run.updates.lo for run in planned_runs),
        max(run.updates.hi for run in planned_runs),
    )
    updated_df = df.filter(
        in_window(
            df,
            first_run.table.update_column,
            combined_window,
            first_run.table.time_zone,
        )
    )
    counts = updated_df.agg(
        *(count_if(is_updated(df, run)) for run in planned_runs)
    ).first()
    report = [
        (
            run_no,
            run.restarted,
            run.sweep.lo,
            run.sweep.hi,
            run.updates.lo,
            run.updates.hi,
            n_rows,
        )
        for run_no, (run, n_rows) in enumerate(zip(planned_runs, counts), start=1)
    ]
    return create_local_df(df.sparkSession, report, _SWEEP_RUNS_SCHEMA)


def _resolve_sweep_windows(
    resolver: Callable[..., TableWindows], sync: Sync, table_name: str, as_of: datetime
) -> TableWindows:
    windows = resolver(
        sync.definitions[table_name], sync.source, sync.state.cursor_rows(), as_of
    )
    if windows.sweep is None:
        raise DefinitionError(
            f"{table_name} needs a cap and an update column to be swept"
        )
    return windows
