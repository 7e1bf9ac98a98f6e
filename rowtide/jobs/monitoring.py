"""Jobs that monitor syncs across all sites using the audit log and checkpoint history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.billing import LOOK_BACK, RUN_TIME, TABLES, Billing
from rowtide.operators import audit, coverage, cursors, health, rhythm

MOST_RELOADED_LIMIT = 20

# A table with fewer checkpoints has too little history to establish a baseline.
MIN_CHECKPOINTS = 10


def audit_run_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's row count, key range and number of keys loaded for the first time."""
    return audit.summarize_load_volumes(Billing(spark, data_dir).read("auditlog"))


def audit_most_reloaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequently loaded keys of each table.

    These are usually parents with frequent child inserts, which an edge reloads in every run.
    """
    return audit.find_most_reloaded_keys(
        Billing(spark, data_dir).read("auditlog"), MOST_RELOADED_LIMIT
    )


def approx_keys_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded row counts and approximate distinct key counts, per table and day and overall.

    The difference between the two estimates the number of reloads.
    """
    return audit.approx_keys_loaded(Billing(spark, data_dir).read("auditlog"))


def audit_window_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each checkpointed key window with the audit log, counting unaudited source rows.

    The cursor has already passed these rows, so no later run will capture them as new.
    """
    billing = Billing(spark, data_dir)
    source_dfs = billing.frames(*TABLES)
    return coverage.reconcile_windows(
        source_dfs, billing.read("keylog"), billing.read("auditlog")
    )


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from row creation to the first covering checkpoint, per table and day."""
    billing = Billing(spark, data_dir)
    return coverage.compute_load_latency(
        billing.frames(*TABLES), "date_created", billing.read("keylog")
    )


def cursor_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checkpoints that moved a key, update or edge cursor backwards.

    A regression makes later runs reload rows, causing duplicates in an append-mode destination.
    """
    return health.find_cursor_regressions(Billing(spark, data_dir).read("keylog"))


def sync_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past and ongoing gaps in a table's syncs that exceed the lookback period."""
    read = Billing(spark, data_dir).read
    return health.find_sync_outages(
        read("keylog"), read("table_defs"), RUN_TIME, LOOK_BACK
    )


def sweep_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capped table's sweeps, with the time from the start of one to the next.

    The cycle time is how long an update can go undetected. Raise the cap to shorten it.
    """
    return health.compute_sweep_cycle_times(Billing(spark, data_dir).read("keylog"))


def edge_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each parent's edge cursor lags or leads the child table's key cursor.

    While a parent lags, its destination does not reflect child rows that are already loaded.
    """
    read = Billing(spark, data_dir).read
    return cursors.compute_edge_lag(
        read("keylog"), read("table_defs"), read("table_links")
    )


def forecast_key_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each table's latest key cursor advance, with the actual value and a naive baseline.

    A table capped below its typical advance never catches up, so use the forecast to size the cap.
    """
    read = Billing(spark, data_dir).read
    return rhythm.forecast_last_advance(
        read("keylog"), read("table_defs"), MIN_CHECKPOINTS
    )


def unusual_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous runs that suggest a bulk change, a stalled source or a missed schedule.

    Tables with insufficient history are reported as such, so they are not mistaken for healthy.
    """
    read = Billing(spark, data_dir).read
    return rhythm.unusual_runs(read("keylog"), read("table_defs"), MIN_CHECKPOINTS)
