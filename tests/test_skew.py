"""Test skewed joins where one key has half the rows and neither side can be broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from rowtide import Edge, TableSpec
from rowtide.operators.cursors import typed_cursors
from rowtide.operators.related import find_related_changes
from rowtide.operators.rhythm import unusual_runs
from rowtide.operators.transitive import compose_links
from rowtide.operators.validate import reject_bad_rows
from rowtide.store.folders import materialize
from rowtide.windows import ChildWindow, HighWaterMarks, Window
from tests.helpers import get_physical_plan

NUM_ROWS = 20_000

# Lower the thresholds so that Spark treats this small dataset as a large table.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def rows(spark):
    session = spark.newSession()
    for name, value in LARGE_TABLE_SETTINGS.items():
        session.conf.set(name, value)
    name = f"IF(id < {NUM_ROWS // 2}, 'hot', string(id DIV 20)) AS name"
    return session.range(0, NUM_ROWS, 1, 8).selectExpr("id", name)


def assert_hot_key_is_split(df):
    df.collect()
    assert "skew=true" in get_physical_plan(df)


def test_reject_bad_rows_uses_skew_join_for_oversized_batch(rows):
    raw_df = rows.selectExpr("*", "'junk' AS n")
    target_schema = StructType.fromDDL("id long, name string, n int")
    assert_hot_key_is_split(reject_bad_rows(raw_df, target_schema, "name"))


def test_related_changes_uses_skew_join_for_hot_parent_key(rows):
    edges = (Edge("p", "c", "name", "name"),)
    window = ChildWindow(
        TableSpec("c", "id"), HighWaterMarks(0, NUM_ROWS), edges, Window(None, NUM_ROWS)
    )
    assert_hot_key_is_split(find_related_changes(rows, [window], lambda _: rows))


def test_compose_links_uses_skew_join_for_high_degree_node(rows):
    links_df = rows.selectExpr(
        "id AS start", f"IF(name = 'hot', {NUM_ROWS // 2}, id + 1) AS end"
    )
    assert_hot_key_is_split(compose_links(materialize(links_df), links_df))


@pytest.mark.parametrize("report", [typed_cursors, lambda *dfs: unusual_runs(*dfs, 10)])
def test_history_reports_use_skew_join_for_hot_table(rows, report):
    history_df = rows.selectExpr(
        "name AS table_name",
        "'id' AS cursor_name",
        "id AS cursor_value",
        "TIMESTAMP_NTZ'2024-01-01' + INTERVAL 1 MINUTE * id AS date_created",
    )
    tables_df = materialize(history_df.select("table_name").distinct())
    definition_exprs = ["'id' AS pk", "'u' AS update_column", "'time' AS update_type"]
    assert_hot_key_is_split(
        report(history_df, tables_df.selectExpr("*", *definition_exprs))
    )


def test_bucketed_parent_is_not_shuffled_with_many_changed_keys(rows):
    rows.write.bucketBy(4, "id").saveAsTable("bucketed_parent")
    edges = (Edge("p", "c", "id", "id"),)
    window = ChildWindow(
        TableSpec("c", "id"), HighWaterMarks(0, 10**12), edges, Window(99, 10**12)
    )
    parents_df = find_related_changes(
        rows.sparkSession.table("bucketed_parent"), [window], lambda _: rows
    )
    assert "SortMergeJoin" in get_physical_plan(
        parents_df
    ) and "hashpartitioning(id" not in get_physical_plan(parents_df)
    assert parents_df.count() == NUM_ROWS - 100
