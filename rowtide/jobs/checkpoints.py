"""Jobs that read and maintain the checkpoint history shared by all sites."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from rowtide.functions.bounds import in_window
from rowtide.functions.times import to_millis
from rowtide.jobs.billing import (
    INVOICE,
    LOOK_BACK,
    PAYMENT,
    PERSON,
    PERSON_NAME,
    RUN_TIME,
    TABLES,
    Billing,
    build_definitions,
)
from rowtide.operators import cursors
from rowtide.operators.frames import union_all
from rowtide.plans import catchup
from rowtide.plans.extraction import resolve_edge_windows, fix_whole_table
from rowtide.windows import ChildWindow, get_edge_cursors

RESTORE_POINT = datetime(2025, 1, 25)


def latest_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each cursor of the defined tables, within the lookback period."""
    read = Billing(spark, data_dir).read
    return cursors.get_latest_checkpoints(
        read("keylog"), read("table_defs"), RUN_TIME - LOOK_BACK
    )


def last_run_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last checkpoint time of each defined table, within the lookback period."""
    read = Billing(spark, data_dir).read
    return cursors.get_last_run_per_table(
        read("keylog"), read("table_defs"), RUN_TIME - LOOK_BACK
    )


def typed_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each history row with its cursor kind and convert time cursors to timestamps.

    Cursors are stored as plain integers. The table definitions determine which are timestamps.
    """
    read = Billing(spark, data_dir).read
    return cursors.typed_cursors(read("keylog"), read("table_defs"))


def check_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tables, across all sites, would be skipped, rejected or fully loaded.

    Run this after editing table definitions to catch errors before the nightly run.
    """
    read = Billing(spark, data_dir).read
    return cursors.check_definitions(
        read("table_defs"), read("table_links"), read("keylog")
    )


def checkpoint_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the cursors of an uncapped run to the history and return the appended rows.

    Cursors are saved even if no rows were loaded, to distinguish an idle table from a failed sync.
    """
    billing = Billing(spark, data_dir)
    next_cursors = {
        name: windows.next_cursors()
        for name, windows in billing.windows(*TABLES).items()
    }
    return billing.state.save(next_cursors, to_millis(RUN_TIME))


def checkpoint_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current cursor table and return each cursor's value and first checkpoint time."""
    state = Billing(spark, data_dir).state
    state.refresh_current()
    current_df = state.current.read()
    return current_df.selectExpr(
        *cursors.CURSOR_KEY_COLUMNS, "cursor_value", "first_saved_at AS date_created"
    )


def checkpoint_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the history to the lookback period plus current values and return the retained rows.

    Every run reads the history and appends to it, so it grows without bound unless pruned.
    """
    return Billing(spark, data_dir).state.prune(RUN_TIME - LOOK_BACK)


def checkpoint_rewind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back all cursors to the restore point and return those saved after it.

    Use this after restoring a destination from a backup, so later runs reload the missing rows.
    """
    return Billing(spark, data_dir).state.rewind(RESTORE_POINT)


def edge_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each parent-child edge cursor and return the key windows with child row counts.

    A parent keeps its own cursor for each child, since the two may be synced at different times.
    """
    billing = Billing(spark, data_dir)
    definitions = build_definitions(
        PERSON, PERSON_NAME, INVOICE, billing.capped(PAYMENT)
    )
    edge_windows = resolve_edge_windows(definitions, billing, billing.read("keylog"))
    billing.state.save(
        {p: get_edge_cursors(w) for p, w in edge_windows.items()}, to_millis(RUN_TIME)
    )

    def summarize_window(parent: str, window: ChildWindow) -> DataFrame:
        child_df = billing.read(window.child.name)
        key_window = window.keys
        return child_df.filter(in_window(child_df, window.child.key, key_window)).agg(
            lit(parent).alias("parent_table"),
            lit(window.child.name).alias("child_table"),
            lit(window.marks.start if key_window.lo is None else key_window.lo)
            .cast("long")
            .alias("lo"),
            lit(key_window.hi).cast("long").alias("hi"),
            count("*").alias("n_children"),
        )

    return union_all(
        summarize_window(parent, window)
        for parent in edge_windows
        for window in edge_windows[parent]
    )


def sweep_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the payment sweep over the next 24 hourly runs, with the row count of each run.

    This shows when the sweep restarts, and therefore how long recent updates wait to be captured.
    """
    billing = Billing(spark, data_dir)
    initial_windows = fix_whole_table(
        billing.capped(PAYMENT), billing, billing.read("keylog"), RUN_TIME
    )
    return catchup.preview_sweep_runs(
        billing.read(PAYMENT.name), initial_windows, timedelta(hours=1), runs=24
    )
