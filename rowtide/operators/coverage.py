"""Check how completely key cursors have covered the source rows.

Each check is logically a range join of rows against larger keys, checkpoints or windows. All are
implemented as running aggregates in key order instead of pairwise joins, so their cost stays
linear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, expr, lit, try_divide

from rowtide.functions.columns import any_of, quoted
from rowtide.functions.times import seconds_between, whole_seconds_between
from rowtide.operators.cursors import filter_cursors_by_name
from rowtide.operators.frames import Tables, table_name, union_all
from rowtide.operators.health import build_cursor_timelines
from rowtide.operators.ordered import (
    OrderedGroups,
    aggregate_preceding,
    aggregate_following,
    previous_row,
)
from rowtide.operators.ranges import least_ahead
from rowtide.spec import TableSpec
from rowtide.store.folders import materialize


def find_late_key_commits(tables: Tables, created_column: str) -> DataFrame:
    """Return rows committed after a row with a larger key, which a key cursor can miss permanently.

    ``overtaken_at`` is the earliest commit time of any larger key, and ``delay_seconds`` is how
    much later the row itself was committed.
    """
    commits = _get_commits(tables, created_column)
    in_key_order = OrderedGroups.cut_all(commits, ["table_name"], ["key_value"])
    committed_at = col("date_created")
    overtaken_at = col("overtaken_at")
    return (
        in_key_order.annotate(
            commits, overtaken_at=aggregate_following(F.min, committed_at)
        )
        .filter(committed_at > overtaken_at)
        .withColumn("delay_seconds", whole_seconds_between(overtaken_at, committed_at))
    )


def compute_load_latency(
    tables: Tables, created_column: str, history: DataFrame
) -> DataFrame:
    """Compute the latency from row creation to key cursor coverage, per table and creation date.

    ``n_pending`` counts rows not yet covered, and ``n_passed`` counts rows whose key was covered
    before they were created. The wait statistics include only the remaining ``n_covered`` rows.
    """
    checkpoints = (
        _get_key_cursor_history(tables, history)
        .groupBy("table_name", col("cursor_value").alias("key_value"))
        .agg(F.min("date_created").alias("covered_at"))
    )
    latencies = least_ahead(_get_commits(tables, created_column), checkpoints).select(
        "table_name",
        col("date_created").cast("date").alias("created_on"),
        seconds_between(col("date_created"), col("covered_at")).alias("wait"),
    )
    latency = expr("IF(wait >= 0, wait, NULL)")
    return latencies.groupBy("table_name", "created_on").agg(
        expr("count_if(wait IS NULL) AS n_pending"),
        expr("count_if(wait < 0) AS n_passed"),
        count(latency).alias("n_covered"),
        try_divide(F.sum(latency).cast("double"), count(latency)).alias(
            "mean_wait_seconds"
        ),
        F.max(latency).cast("double").alias("max_wait_seconds"),
    )


def reconcile_windows(
    tables: Tables, history: DataFrame, audit: DataFrame
) -> DataFrame:
    """Reconcile source and audit log for each key window ``(lo, hi]`` saved since auditing began.

    Of a window's ``n_source`` rows, ``n_unaudited`` have no audit record. ``n_vanished`` counts
    keys in the window that were loaded but are no longer in the source.
    """
    windows = materialize(
        _get_audited_windows(_get_key_cursor_history(tables, history), audit)
    )
    key_presence = _get_key_presence(tables, audit, windows)

    # Count keys between adjacent bounds. A window's count is then the running total at hi
    # minus the running total at lo, regardless of how many windows overlap.
    bounds = windows.selectExpr("*", "stack(2, lo, -1, hi, 1) AS (bound, sign)")
    distinct_bounds = bounds.selectExpr(
        "table_name", "bound AS key_value", "bound"
    ).distinct()
    keys_by_interval = least_ahead(key_presence, distinct_bounds).groupBy(
        "table_name", "bound"
    )
    interval_counts = keys_by_interval.agg(
        expr("count_if(in_source) AS n_source"),
        expr("count_if(only_there) AS n_unaudited"),
        expr("count_if(NOT in_source) AS n_vanished"),
    )
    count_columns = interval_counts.columns[2:]
    # Count rows have a null saved_at, so they sort before the windows that end at their bound.
    running_totals = OrderedGroups.cut_hot(
        bounds, ["table_name"], ["bound", "saved_at"]
    ).annotate(
        union_all([interval_counts, bounds]),
        **{name: aggregate_preceding(F.sum, col(name)) for name in count_columns},
    )
    return (
        running_totals.filter("saved_at IS NOT NULL")
        .groupBy(*windows.columns)
        .agg(
            *(
                expr(f"sum(sign * zeroifnull({name})) AS {name}")
                for name in count_columns
            )
        )
    )


def _get_audited_windows(key_history: DataFrame, audit: DataFrame) -> DataFrame:
    timelines, checkpoints = build_cursor_timelines(key_history)
    with_previous = timelines.annotate(
        checkpoints, previous=previous_row("cursor_value")
    )
    windows = with_previous.selectExpr(
        "table_name",
        "date_created AS saved_at",
        "previous.cursor_value AS lo",
        "cursor_value AS hi",
    )
    audit_start = audit.agg(F.min("date_created")).scalar()
    return windows.filter("lo < hi").filter(col("saved_at") >= audit_start)


def _get_key_presence(
    tables: Tables, audit: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return each source or audited key in the windows' range, with presence flags.

    ``in_source`` marks keys in the source; ``only_there`` marks those missing from the audit log.
    """
    table = col("table_name")
    key = col("key_value")
    key_ranges = windows.groupBy("table_name").agg(F.min("lo"), F.max("hi")).collect()
    in_range = any_of(
        (table == name) & (key > lo) & (key <= hi) for name, lo, hi in key_ranges
    )
    source_keys = [
        _select_keys(spec, df, lit(True).alias("in_source"))
        for spec, df in tables.items()
    ]
    audited_keys = audit.select(table, key, lit(False).alias("in_source"))
    return (
        union_all([*source_keys, audited_keys])
        .filter(in_range)
        .groupBy(table, key)
        .agg(
            bool_or("in_source").alias("in_source"),
            bool_and("in_source").alias("only_there"),
        )
    )


def _get_key_cursor_history(tables: Tables, history: DataFrame) -> DataFrame:
    return filter_cursors_by_name(
        history, {table.name: [table.key] for table in tables}
    )


def _get_commits(tables: Tables, created_column: str) -> DataFrame:
    committed_at = col(quoted(created_column)).alias("date_created")
    commits = union_all(
        _select_keys(table, df, committed_at) for table, df in tables.items()
    )
    return commits.filter("date_created IS NOT NULL")


def _select_keys(table: TableSpec, rows: DataFrame, extra_column: Column) -> DataFrame:
    key = col(quoted(table.key)).cast("long").alias("key_value")
    return rows.select(table_name(table), key, extra_column)
