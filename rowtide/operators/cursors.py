"""Query, prune and report on the cursor history.

The history has ``table_name``, ``cursor_name``, ``cursor_value`` and ``date_created``. A cursor's
current value is its latest value rather than its maximum, because sweeps restart and users rewind
cursors. For rows with the same timestamp, the larger value is used.

A ``tables`` argument has one row per table definition, with ``table_name``, ``pk``,
``update_column``, ``update_type``, ``max_record_pull``, ``custom_query`` and ``key_query``.
``links`` holds the parent-child edges, with ``parent_table`` and ``target_table``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from rowtide.functions.times import from_millis, timestamp, to_millis
from rowtide.spec import FROZEN_SUFFIX, SWEEP_PREFIX
from rowtide.store.folders import materialize

CURSOR_KEY_COLUMNS = ["table_name", "cursor_name"]


def filter_cursors_by_name(
    history: DataFrame, cursors_by_table: dict[str, list[str]]
) -> DataFrame:
    """Filter the history to the cursors listed for each table, using predicate pushdown."""
    table_col = col("table_name")
    cursor_col = col("cursor_name")
    pairs = [
        (table, cursor)
        for table, cursors in cursors_by_table.items()
        for cursor in cursors
    ]
    prefiltered = history.filter(
        table_col.isin(list(cursors_by_table))
        & cursor_col.isin({cursor for _, cursor in pairs})
    )
    return prefiltered.filter(
        concat_ws("\n", table_col, cursor_col).isin(["\n".join(p) for p in pairs])
    )


def filter_key_cursors(history: DataFrame, tables: DataFrame) -> DataFrame:
    """Filter the history to the key cursors of the defined tables."""
    return history.join(
        tables.selectExpr("table_name", "pk AS cursor_name"),
        CURSOR_KEY_COLUMNS,
        "left_semi",
    )


def get_current_cursors(history: DataFrame) -> DataFrame:
    """Return each cursor's current ``cursor_value``, ``first_saved_at`` and ``last_saved_at``."""
    return combine_current(to_current_cursor_schema(history))


def to_current_cursor_schema(history: DataFrame) -> DataFrame:
    """Project each history row to the current-cursor schema without aggregating."""
    return history.selectExpr(
        *CURSOR_KEY_COLUMNS,
        "cursor_value",
        "date_created AS first_saved_at",
        "date_created AS last_saved_at",
    )


def combine_current(candidates: DataFrame) -> DataFrame:
    """Merge candidates into one current row per cursor, regardless of order or duplicates."""
    return candidates.groupBy(*CURSOR_KEY_COLUMNS).agg(
        _latest_value("last_saved_at").alias("cursor_value"),
        F.min("first_saved_at").alias("first_saved_at"),
        F.max("last_saved_at").alias("last_saved_at"),
    )


def get_latest_checkpoints(
    history: DataFrame, tables: DataFrame, since: datetime
) -> DataFrame:
    """Return the latest history row of each cursor saved after ``since``, for defined tables."""
    latest = _get_current_rows(history.filter(_saved_after(since)))
    return latest.join(tables, "table_name", "left_semi")


def get_last_run_per_table(
    history: DataFrame, tables: DataFrame, since: datetime
) -> DataFrame:
    """Return ``last_run_at`` for each defined table that saved any cursor after ``since``."""
    recent = history.filter(_saved_after(since))
    last_runs = recent.groupBy("table_name").agg(
        F.max("date_created").alias("last_run_at")
    )
    return last_runs.join(tables, "table_name", "left_semi")


def prune_history(history: DataFrame, since: datetime) -> DataFrame:
    """Keep the distinct rows saved after ``since``, plus each cursor's current row of any age."""
    recent = history.filter(_saved_after(since)).distinct()
    return recent.unionByName(_get_current_rows(history).filter(~_saved_after(since)))


def get_history_as_of(history: DataFrame, restore_point: datetime) -> DataFrame:
    """Return the history as of the restore point."""
    return history.filter(~_saved_after(restore_point))


def build_rewind_report(history: DataFrame, restore_point: datetime) -> DataFrame:
    """Report how a rewind would affect each cursor saved after the restore point.

    Each row has the current value, the restored value and the number of checkpoints rolled back.
    A null ``restored_value`` means that the cursor restarts from the beginning.
    """
    # Rows up to the restore point are partially aggregated to one per cursor before the shuffle.
    undone_at = when(_saved_after(restore_point), col("date_created")).alias(
        "undone_at"
    )
    return (
        history.groupBy(*CURSOR_KEY_COLUMNS, undone_at)
        .agg(_latest_value("date_created").alias("value"))
        .groupBy(*CURSOR_KEY_COLUMNS)
        .agg(
            max_by("value", struct("undone_at")).alias("current_value"),
            expr("max(value) FILTER (WHERE undone_at IS NULL) AS restored_value"),
            count("undone_at").alias("n_undone"),
        )
        .filter("n_undone > 0")
    )


def typed_cursors(history: DataFrame, tables: DataFrame) -> DataFrame:
    """Add the cursor ``kind`` and, for time cursors, the decoded ``time_bound`` to each row.

    Kinds are ``key``, ``update``, ``sweep`` and ``other``. Time cursors are identified by their
    declared type, never by name alone. Values outside the years 1 to 9999 give a null bound.
    """
    name = col("cursor_name")
    key = col("pk")
    update = col("update_column")
    kind = (
        when(name == key, "key")
        .when((name == update) | (name == concat(update, lit(FROZEN_SUFFIX))), "update")
        .when(name == concat(lit(SWEEP_PREFIX), update, lit("_"), key), "sweep")
        .otherwise("other")
    )
    value = col("cursor_value")
    is_time_cursor = expr("kind = 'update' AND update_type = 'time'")
    in_datetime_range = value.between(to_millis(datetime.min), to_millis(datetime.max))
    return (
        history.join(tables, "table_name", "left")
        .withColumn("kind", kind)
        .withColumn(
            "time_bound", when(is_time_cursor & in_datetime_range, from_millis(value))
        )
        .select(*history.columns, "kind", "time_bound")
    )


def compute_edge_lag(
    history: DataFrame, tables: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute how far each parent's edge cursor lags behind the key cursor of its defined child."""
    edges = (
        links.select("parent_table", "target_table")
        .distinct()
        .join(tables.selectExpr("table_name AS target_table", "pk"), "target_table")
    )
    lookup_keys = edges.selectExpr(
        "parent_table",
        "target_table",
        "stack(2, true, parent_table, concat(target_table, '_', pk), false, target_table, pk)"
        " AS (is_edge, table_name, cursor_name)",
    )
    return (
        lookup_keys.join(
            materialize(get_current_cursors(history)), CURSOR_KEY_COLUMNS, "left"
        )
        .groupBy("parent_table", "target_table")
        .agg(
            expr("max(cursor_value) FILTER (WHERE is_edge) AS edge_cursor"),
            expr("max(cursor_value) FILTER (WHERE NOT is_edge) AS child_cursor"),
        )
        .withColumn("key_lag", try_subtract("child_cursor", "edge_cursor"))
    )


def check_definitions(
    tables: DataFrame, links: DataFrame, history: DataFrame
) -> DataFrame:
    """Validate each table definition and report how the next run would handle it.

    ``verdict`` is ``skipped`` if only one of ``custom_query`` and ``key_query`` is set; ``invalid``
    if the table has an edge to an undefined child, or both custom SQL and edges; and otherwise
    ``custom`` or ``standard``. ``full_load`` is true if the table has no key cursor yet.
    """
    defined_tables = tables.selectExpr(
        "table_name AS target_table", "true AS is_defined"
    )
    child_counts = (
        links.selectExpr("parent_table AS table_name", "target_table")
        .distinct()
        .join(defined_tables, "target_table", "left")
        .groupBy("table_name")
        .agg(count("*").alias("n_children"), count("is_defined").alias("n_defined"))
    )
    cursors = history.selectExpr(
        "table_name", "cursor_name AS pk", "true AS has_cursor"
    ).distinct()
    has_query, has_key_query = (
        expr(f"coalesce({column}, '') <> ''")
        for column in ("custom_query", "key_query")
    )
    n_children = col("n_children")
    verdict = (
        when(has_query != has_key_query, "skipped")
        .when(
            (col("n_defined") < n_children) | (has_query & (n_children > 0)), "invalid"
        )
        .when(has_query, "custom")
        .otherwise("standard")
    )
    return (
        tables.join(child_counts, "table_name", "left")
        .join(cursors, ["table_name", "pk"], "left")
        .select(
            "table_name",
            verdict.alias("verdict"),
            zeroifnull(n_children).alias("n_children"),
            isnull("has_cursor").alias("full_load"),
        )
    )


def _get_current_rows(history: DataFrame) -> DataFrame:
    return history.groupBy(*CURSOR_KEY_COLUMNS).agg(
        _latest_value("date_created").alias("cursor_value"),
        F.max("date_created").alias("date_created"),
    )


def _latest_value(timestamp_column: str) -> Column:
    return F.max(struct(timestamp_column, "cursor_value"))["cursor_value"]


def _saved_after(cutoff: datetime) -> Column:
    return col("date_created") > timestamp(cutoff)
