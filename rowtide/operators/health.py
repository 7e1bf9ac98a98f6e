"""Sync health checks based on the sequence of checkpoints in the cursor history."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    isnull,
    lead,
    max_by,
    zeroifnull,
)

from rowtide.functions.times import seconds_between, timestamp, whole_seconds_between
from rowtide.operators.cursors import CURSOR_KEY_COLUMNS, filter_key_cursors
from rowtide.operators.ordered import (
    OrderedGroups,
    aggregate_preceding,
    next_row,
    previous_row,
)
from rowtide.spec import SWEEP_PREFIX


def build_cursor_timelines(history: DataFrame) -> tuple[OrderedGroups, DataFrame]:
    """Return the per-cursor time ordering and the checkpoints to annotate, one per timestamp."""
    timelines = OrderedGroups.cut_hot(history, CURSOR_KEY_COLUMNS, ["date_created"])
    by_timestamp = timelines.gathered(history).groupBy(
        *CURSOR_KEY_COLUMNS, "date_created"
    )
    return timelines, by_timestamp.agg(F.max("cursor_value").alias("cursor_value"))


def find_cursor_regressions(history: DataFrame) -> DataFrame:
    """Return checkpoints that moved a cursor backwards, causing later runs to resend rows.

    Sweep cursors reset by design and are excluded.
    """
    history = history.filter(~col("cursor_name").startswith(SWEEP_PREFIX))
    timelines, checkpoints = build_cursor_timelines(history)
    with_previous = timelines.annotate(
        checkpoints, previous=previous_row("date_created", "cursor_value")
    )
    return with_previous.filter("cursor_value < previous.cursor_value").selectExpr(
        *CURSOR_KEY_COLUMNS,
        "date_created AS saved_at",
        "cursor_value",
        "previous.date_created AS previous_at",
        "previous.cursor_value AS previous_value",
    )


def find_sync_outages(
    history: DataFrame, tables: DataFrame, now: datetime, max_gap: timedelta
) -> DataFrame:
    """Return gaps over ``max_gap`` between each defined table's checkpoints, or after its last one.

    Such a gap cannot fit inside a time bucket of length ``max_gap``, so only each bucket's first
    and last checkpoints matter. This leaves a few rows per week regardless of run frequency.
    """
    max_gap_seconds = max_gap.total_seconds()
    saved_at = col("date_created")
    bucket = floor(
        whole_seconds_between(saved_at, timestamp(now)) / math.floor(max_gap_seconds)
    )
    buckets = (
        history.filter(saved_at <= timestamp(now))
        .groupBy(*CURSOR_KEY_COLUMNS, bucket.alias("period"))
        .agg(F.min(saved_at).alias("first_at"), F.max(saved_at).alias("last_at"))
    )
    next_saved_at = lead("first_at").over(
        Window.partitionBy(*CURSOR_KEY_COLUMNS).orderBy("first_at")
    )
    with_next = filter_key_cursors(buckets, tables).withColumn(
        "following", next_saved_at
    )
    start = col("last_at")
    end = coalesce("following", timestamp(now))
    return with_next.filter(seconds_between(start, end) > max_gap_seconds).select(
        "table_name",
        start.alias("gap_start"),
        end.alias("gap_end"),
        whole_seconds_between(start, end).alias("gap_seconds"),
        isnull("following").alias("is_ongoing"),
    )


def compute_sweep_cycle_times(history: DataFrame) -> DataFrame:
    """Return one row per sweep pass, with the time from its start to the start of the next pass.

    This cycle time is how long an update to a row-limited table can go undetected. A new pass
    starts whenever the cursor value does not increase.
    """
    history = history.filter(col("cursor_name").startswith(SWEEP_PREFIX))
    timelines, checkpoints = build_cursor_timelines(history)
    runs = timelines.annotate(
        checkpoints, following=next_row("date_created", "cursor_value")
    )
    is_pass_end = expr("CAST(following.cursor_value <= cursor_value AS BIGINT)")
    numbered_runs = timelines.annotate(
        runs, passes_done=aggregate_preceding(F.sum, is_pass_end)
    )
    sweep_no = (zeroifnull("passes_done") + 1).cast("int").alias("sweep_no")
    next_start = max_by("following.date_created", "date_created")
    return numbered_runs.groupBy(*CURSOR_KEY_COLUMNS, sweep_no).agg(
        F.min("date_created").alias("first_run_at"),
        F.max("date_created").alias("last_run_at"),
        count("*").alias("n_runs"),
        F.max("cursor_value").alias("last_position"),
        whole_seconds_between(F.min("date_created"), next_start).alias("cycle_seconds"),
    )
