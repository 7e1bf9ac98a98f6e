"""Streaming aggregations of a sync's cursor history and audit log, for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from rowtide.functions.times import hour_start
from rowtide.operators.cursors import (
    CURSOR_KEY_COLUMNS,
    to_current_cursor_schema,
    combine_current,
)
from rowtide.store.table import StoredTable
from rowtide.streaming.batches import for_each_batch

_HOURLY_KEY_COLUMNS = ["table_name", "hour_start"]


def stream_checkpoint_current(
    history_df: DataFrame, current_table: StoredTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain the latest row per cursor. A late-arriving row never overwrites a newer value."""

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        current_table.fold(
            to_current_cursor_schema(batch_df), CURSOR_KEY_COLUMNS, combine_current
        )

    return for_each_batch(history_df, checkpoint, merge_batch)


def stream_load_rates(
    audit_df: DataFrame, rates_table: StoredTable, checkpoint: str
) -> DataStreamWriter:
    """Maintain ``n_rows``, ``min_key`` and ``max_key`` per table and clock hour.

    Each batch is merged into the stored aggregates, so late-arriving rows are always counted.
    The table records the load ID of its last batch, which makes replays idempotent.
    """

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        if rates_table.version().load_id != load_id:
            rates_table.fold(
                batch_df, _HOURLY_KEY_COLUMNS, _aggregate_hourly_totals, load_id
            )

    row_metrics_df = audit_df.select(
        "table_name",
        hour_start(col("date_created")).alias("hour_start"),
        lit(1).cast("long").alias("n_rows"),
        col("key_value").alias("min_key"),
        col("key_value").alias("max_key"),
    )
    return for_each_batch(row_metrics_df, checkpoint, merge_batch)


def _aggregate_hourly_totals(figures: DataFrame) -> DataFrame:
    return figures.groupBy(*_HOURLY_KEY_COLUMNS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("min_key").alias("min_key"),
        F.max("max_key").alias("max_key"),
    )
