"""Tests for the persisted state and side effects of backfills, sweeps, extracts and repairs."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql.types import StructType

from rowtide import (
    AppendSink,
    Definitions,
    FrameSource,
    StateStore,
    StoredTable,
    Sync,
    TableSpec,
)
from rowtide.functions.times import to_millis
from rowtide.plans.catchup import run_capped_backfill, start_sweep, sweep_updates
from rowtide.plans.loads import ExtractTargets, load_extracts
from rowtide.session import create_local_df
from tests.helpers import row_multiset, values

T0 = datetime(2024, 1, 1)
DAY = timedelta(days=1)


def fresh_sync(spark, base_dir, table, source_df):
    """Create a Sync with only the state persisted under base_dir, simulating a restart."""
    source = FrameSource(spark, {table.name: source_df})
    state = StateStore(spark, base_dir / "state")
    return Sync(
        Definitions([table]), source, AppendSink(spark, base_dir), state, audit=False
    )


def test_interrupted_backfill_resumes_across_key_gap(spark, tmp_path):
    table = TableSpec("t", "id", cap=3)
    df = create_local_df(spark, [(0,), (1,), (2,), (7,)], "id long")
    assert (
        next(
            run_capped_backfill(fresh_sync(spark, tmp_path, table, df), "t", T0)
        ).rows_loaded
        == 3
    )
    sync = fresh_sync(spark, tmp_path, table, df)
    assert [load.rows_loaded for load in run_capped_backfill(sync, "t", T0)] == [0, 1]
    assert not list(run_capped_backfill(sync, "t", T0))
    assert row_multiset(sync.sink.destination_of(table).read()) == row_multiset(df)
    assert values(sync.state.current.read(), "cursor_value") == [7]


def test_resumed_sweep_keeps_original_window(spark, tmp_path):
    table = TableSpec("t", "id", "at", cap=2)
    timestamps = [T0, T0 - 2 * DAY, T0 + DAY, T0]
    df = create_local_df(
        spark, list(enumerate(timestamps)), "id long, at timestamp_ntz"
    )
    sync = fresh_sync(spark, tmp_path, table, df)
    sync.state.save({"t": {"at": to_millis(T0 - DAY)}}, to_millis(T0 - DAY))
    start_sweep(sync, "t", T0)
    for days in (1, 2, 3):
        load = sweep_updates(
            fresh_sync(spark, tmp_path, table, df), "t", T0 + days * DAY
        )
        assert (load is None) == (days == 3)
    assert values(sync.sink.destination_of(table).read(), "id") == [0, 3]
    assert "id" not in values(sync.state.history.read(), "cursor_name")


@pytest.mark.parametrize("update", ["id", "TIMESTAMP_NTZ'2020-01-01'"])
def test_sweep_batch_scans_only_its_key_range_and_table_tail(spark, tmp_path, update):
    table = TableSpec("t", "id", "u", cap=2)
    source_dir = tmp_path / "source"
    spark.range(8).selectExpr("id", f"{update} AS u").write.partitionBy("id").parquet(
        str(source_dir)
    )
    sync = fresh_sync(spark, tmp_path, table, spark.read.parquet(str(source_dir)))
    sync.state.save({"t": {"id": 7, "u": -1}}, 0)
    start_sweep(sync, "t", T0)
    # Corrupt this partition so that any attempt to read it fails.
    for file in source_dir.glob("id=4/*.parquet"):
        file.write_bytes(bytes(file.stat().st_size))
    assert [sweep_updates(sync, "t", T0).rows_loaded for _ in range(2)] == [2, 2]
    assert ("increment_u_id", 3) in row_multiset(
        sync.state.current.read()["cursor_name", "cursor_value"]
    )


def test_failed_extract_is_reported_and_raw_rejects_are_quarantined(spark, tmp_path):
    raw_rows = [(1, " 7 "), *[(1, "x")] * 9, (2, "8"), *[(2, "")] * 10]
    typed_table = StoredTable(
        spark, tmp_path / "typed", StructType.fromDDL("batch long, n decimal(3,0)")
    )
    targets = ExtractTargets(typed_table, StoredTable(spark, tmp_path / "quarantine"))
    failures_table = StoredTable(spark, tmp_path / "failed")
    load_extracts(
        create_local_df(spark, raw_rows, "batch long, n string"),
        "batch",
        targets,
        failures_table,
    )
    assert row_multiset(typed_table.read()) == {(1, 7): 1}
    assert row_multiset(failures_table.read()) == {(2, 10): 1}
    assert row_multiset(targets.quarantine.read()) == {
        (1, "x", True): 9,
        (2, "", True): 10,
    }
