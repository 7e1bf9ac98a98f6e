"""Reconcile a replica with its source and repair drift.

Cursors miss deletes, late commits and updates that do not change the update column, so a
replica drifts. Rows are joined on a unique key and compared on the source's columns using
null-safe equality. Numbers are compared by value and strings must match exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from rowtide.functions.bounds import in_window
from rowtide.functions.columns import any_of, differing_fields, get_field, quoted
from rowtide.operators.detect import build_change_set, flag_changes
from rowtide.operators.merge import OUTCOME
from rowtide.operators.related import Reader
from rowtide.operators.validate import align_to_target
from rowtide.windows import TableWindows, Window

_DIGEST_BYTES = 64


def find_replica_drift(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """Return out-of-sync keys, with ``drift`` set to ``missing``, ``surplus`` or ``different``.

    For ``different`` rows, ``differing_columns`` lists the mismatched columns.
    """
    drift = (
        when(isnull("replica"), "missing")
        .when(isnull("source"), "surplus")
        .otherwise("different")
    )
    differing_columns = when(
        col("drift") == "different", _differing_columns(source, key)
    )
    return (
        _join_source_and_replica(source, replica, key, "full_outer")
        .withColumn("drift", drift)
        .select(key, "drift", differing_columns.alias("differing_columns"))
        .filter("differing_columns IS DISTINCT FROM ''")
    )


def compare_control_totals(
    source: DataFrame,
    replica: DataFrame,
    created_col: str,
    amount_col: str,
    modified_col: str,
) -> DataFrame:
    """Compare row count, sum and latest update per creation date, flagging ``totals_agree``.

    The sums are ``source_<amount_col>`` and ``replica_<amount_col>``. There is no join and only
    partial aggregates are shuffled, so this is cheap enough to run after every load.
    """

    def project_side(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            col(quoted(created_col)).cast("date").alias("created_on"),
            col(quoted(amount_col)).alias("amount"),
            col(quoted(modified_col)).alias("modified"),
            lit(side).alias("side"),
        )

    metrics = {
        "rows": "count(*) {}",
        amount_col: "coalesce(sum(amount) {}, 0)",
        "modified": "max(modified) {}",
    }
    totals = [
        expr(template.format(f"FILTER (WHERE side = '{side}')")).alias(
            f"{side}_{metric}"
        )
        for metric, template in metrics.items()
        for side in ("source", "replica")
    ]
    totals_agree = " AND ".join(
        f"source_{metric} <=> replica_{metric}" for metric in metrics
    )
    combined = project_side(source, "source").unionByName(
        project_side(replica, "replica")
    )
    return (
        combined.groupBy("created_on")
        .agg(*totals)
        .withColumn("totals_agree", expr(totals_agree))
    )


def find_missed_changes(
    source: DataFrame, replica: DataFrame, windows: TableWindows, read_table: Reader
) -> DataFrame:
    """Return the missing or stale replica keys that a run over ``windows`` would not load.

    ``cause`` is ``missed_insert`` if the row is absent, ``silent_update`` if the update column
    matches on both sides, ``future_stamp`` if it is past the window, else ``backdated_update``.
    """
    key = windows.table.key
    update_col = windows.table.update_column
    flagged = flag_changes(source, windows, read_table)
    flags = flagged.columns[len(source.columns) :]
    unflagged = flagged.filter(~any_of(map(col, flags))).drop(*flags)
    is_future = ~in_window(
        source, update_col, Window(None, windows.updates.hi), windows.table.time_zone
    )
    cause = (
        when(isnull("replica"), "missed_insert")
        .when(
            col("source")[update_col].eqNullSafe(col("replica")[update_col]),
            "silent_update",
        )
        .when(col("is_future"), "future_stamp")
        .otherwise("backdated_update")
    )
    joined = _join_source_and_replica(
        unflagged, replica, key, "left", [is_future.alias("is_future")]
    )
    is_stale = isnull("replica") | (_differing_columns(source, key) != "")
    return joined.filter(is_stale).select(key, cause.alias("cause"))


def count_redundant_reloads(
    source: DataFrame, replica: DataFrame, windows: TableWindows, read_table: Reader
) -> DataFrame:
    """Count change set rows absent, different or identical in the replica, per flag combination."""
    key = windows.table.key
    change_set = build_change_set(source, windows, read_table)
    flags = change_set.columns[len(source.columns) :]
    joined = _join_source_and_replica(
        change_set, replica, key, "left", flags, source.columns
    )
    differs = when(isnotnull("replica"), _differing_columns(source, key) != "").alias(
        "differs"
    )
    return (
        joined.select(*flags, differs)
        .groupBy(*flags)
        .agg(
            expr("count_if(differs IS NULL) AS n_absent"),
            expr("count_if(differs) AS n_different"),
            expr("count_if(NOT differs) AS n_identical"),
        )
    )


def build_repaired_replica(
    source: DataFrame, replica: DataFrame, key: str
) -> DataFrame:
    """Return the replica synchronized with the source, preserving replica-only columns.

    The result has the replica's columns and :data:`OUTCOME`: ``inserted``, ``updated`` or
    ``unchanged``. Rows that are not in the source are dropped.
    """
    source = align_to_target(source, replica.schema)
    shared_cols = [quoted(column) for column in source.columns]
    is_unchanged = " AND ".join(f"new.{name} <=> old.{name}" for name in shared_cols)
    outcome = (
        f"CASE WHEN old.{quoted(key)} IS NULL THEN 'inserted' "
        f"WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS {OUTCOME}"
    )
    condition = expr(f"new.{quoted(key)} = old.{quoted(key)}")
    columns = (
        f"new.{c}" if c in shared_cols else f"old.{c}"
        for c in map(quoted, replica.columns)
    )
    joined = source.alias("new").join(replica.alias("old"), condition, "left")
    return joined.selectExpr(*columns, outcome)


def find_surplus_keys(source: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """Return the replica keys that no longer exist in the source."""
    return replica.select(key).join(source.select(key), key, "left_anti")


def find_missing_parents(
    children: DataFrame,
    child_key: str,
    fks: Sequence[str],
    replica: DataFrame,
    source: DataFrame,
    key: str,
) -> DataFrame:
    """Return the parent keys referenced by loaded children but missing from the parent replica.

    Includes ``n_children``, ``first_child`` and whether the key is still ``in_source``.
    """
    referenced_key = explode(array_distinct(array(*fks))).alias(key)
    source_keys = source.select(key, lit(True).alias("in_source"))
    return (
        children.select(child_key, referenced_key)
        .filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("n_children"), F.min(child_key).alias("first_child"))
        .join(replica, key, "left_anti")
        .join(source_keys, key, "left")
        .fillna(False, "in_source")
    )


def _join_source_and_replica(
    source: DataFrame,
    replica: DataFrame,
    key: str,
    how: str,
    passthrough_cols: Sequence[Column | str] = (),
    compare_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Join on ``key``, returning the rows as ``source`` and ``replica`` structs (null if absent).

    Long strings are replaced by their SHA-256 digest to reduce shuffle size.
    """

    def hash_if_long(name: str) -> Column:
        value = quoted(name)
        if all(
            get_field(df.schema, name).dataType == StringType()
            for df in (source, replica)
        ):
            value = f"IF(octet_length({value}) < {_DIGEST_BYTES}, {value}, sha2({value}, 256))"
        return expr(f"{value} AS {quoted(name)}")

    row_struct = struct(*map(hash_if_long, compare_cols or source.columns))
    source_rows = source.select(key, row_struct.alias("source"), *passthrough_cols)
    return source_rows.join(replica.select(key, row_struct.alias("replica")), key, how)


def _differing_columns(source: DataFrame, key: str) -> Column:
    return differing_fields(col("source"), col("replica"), set(source.columns) - {key})
