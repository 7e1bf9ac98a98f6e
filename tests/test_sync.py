"""End-to-end sync tests: incremental loads, failure recovery, rejected rows and convergence."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark import TaskContext
from pyspark.sql.types import StructType

from rowtide import (
    AppendSink,
    CatalogSink,
    CatalogSource,
    Definitions,
    Edge,
    FileSink,
    FrameSource,
    MergeSink,
    Naming,
    Output,
    StateStore,
    Sync,
    TableSpec,
    incremental_sync,
)
from rowtide.errors import DefinitionError, MergeKeyError, TooManyRejectsError
from rowtide.functions.convert import as_varchar
from rowtide.session import create_local_df
from tests.helpers import row_multiset, values

T0 = datetime(2024, 1, 1)
HOUR = timedelta(hours=1)
ITEMS = TableSpec("db.items", "id")


class FailingCheckpointState(StateStore):
    def save(self, cursors_by_table, at):
        raise InterruptedError


@pytest.fixture
def tables():
    """Source DataFrames by table name. Tests may replace entries between runs."""
    return {}


@pytest.fixture
def sync(spark, tmp_path, tables):
    sink = AppendSink(spark, tmp_path)
    state = StateStore(spark, tmp_path / "state")
    return Sync(
        Definitions([ITEMS]),
        FrameSource(spark, tables),
        sink,
        state,
        keep_current=False,
    )


def cursors(sync):
    return sync.checkpoints()[ITEMS.name].cursors


def run_with_checkpoint_failure(sync, as_of):
    with pytest.raises(InterruptedError):
        replace(
            sync, state=FailingCheckpointState(sync.state.spark, sync.state.path)
        ).run(as_of)


def test_rerun_loads_no_rows_but_saves_checkpoint(spark, sync, tables):
    tables[ITEMS.name] = spark.range(-1, 2).selectExpr("id * 100 AS first_column", "id")
    sync = replace(sync, keep_current=True)
    assert [sync.run(T0)[ITEMS.name].rows_loaded for _ in range(2)] == [3, 0]
    assert values(sync.state.history.read(), "cursor_value") == [1, 1]
    assert values(sync.state.current.read(), "cursor_value") == [1]
    audit_df = sync.state.audit.read().drop("audit_id")
    assert row_multiset(audit_df) == {
        (ITEMS.name, "id", key, T0): 1 for key in (-1, 0, 1)
    }


def test_empty_table_writes_no_data_or_checkpoint(spark, sync, tables, tmp_path):
    tables[ITEMS.name] = spark.range(0)
    replace(sync, keep_current=True).run(T0)
    assert not list(tmp_path.iterdir())


def test_auditing_can_be_disabled(spark, sync, tables):
    tables[ITEMS.name] = spark.range(3)
    replace(sync, audit=False).run(T0)
    assert sync.state.audit.read().isEmpty()


@pytest.mark.parametrize("sink_type", [AppendSink, MergeSink, FileSink])
def test_restart_after_checkpoint_failure_loads_each_row_exactly_once(
    spark, sync, tables, tmp_path, sink_type
):
    sync = replace(sync, sink=sink_type(spark, tmp_path))
    tables[ITEMS.name] = spark.range(2)
    sync.run(T0)
    tables[ITEMS.name] = spark.range(4)
    run_with_checkpoint_failure(sync, T0 + HOUR)
    assert cursors(sync) == {"id": 1}

    tables[ITEMS.name] = spark.range(6)
    sync.run(T0 + 2 * HOUR)
    if sink_type is FileSink:
        loaded_df = sync.sink.read(ITEMS, "parquet", spark.range(0).schema)
    else:
        loaded_df = sync.sink.destination_of(ITEMS).read()
    assert (values(loaded_df, "id"), cursors(sync)) == (list(range(6)), {"id": 5})
    assert values(sync.state.audit.read(), "key_value") == list(range(6))


def test_parallel_tables_are_audited_once_after_checkpoint_failure(spark, sync, tables):
    specs = [TableSpec(name, "id") for name in "abc"]
    sync = replace(sync, definitions=Definitions(specs))
    for table in specs:
        tables[table.name] = spark.range(5).selectExpr(
            "id", "IF(id = 0, 'junk', '1') AS n"
        )
        sync.sink.destination_of(table).create(StructType.fromDDL("id long, n int"))
    run_with_checkpoint_failure(sync, T0)
    assert sync.state.audit.read().count() == 12
    sync.run(T0 + HOUR)
    for log, keys in [(sync.state.audit, range(1, 5)), (sync.state.rejects, [0])]:
        logged_rows = row_multiset(log.read().select("table_name", "key_value"))
        assert logged_rows == {(name, key): 1 for name in "abc" for key in keys}


@pytest.mark.parametrize("keep_current", [True, False])
def test_idle_runs_limit_state_file_count(
    spark, sync, tables, tmp_path, monkeypatch, keep_current
):
    monkeypatch.setattr("rowtide.store.table.MAX_SMALL_PARTS", 3)
    tables[ITEMS.name], sync = spark.range(3), replace(sync, keep_current=keep_current)
    for run in range(6):
        sync.run(T0 + run * HOUR)
        assert len(sync.state.cursor_rows().inputFiles()) <= (1 if keep_current else 2)
    assert sync.state.history.read().count() == 6
    for folder in (tmp_path / ITEMS.name, tmp_path / "state/audit"):
        assert (
            len(list(folder.glob("data/*")))
            == len(list(folder.glob("versions/*.json")))
            == 1
        )


@pytest.mark.parametrize(
    "night", [datetime(2024, 11, 3, 4, 30), datetime(2024, 3, 10, 5, 30)]
)
def test_local_timestamps_miss_no_updates_across_dst_transitions(
    spark, sync, tables, night
):
    zone = ZoneInfo("America/New_York")
    table = replace(ITEMS, update_column="at", time_zone=zone.key)
    sync = replace(sync, definitions=Definitions([table]), audit=False)
    utc_ts = [night + HOUR * step / 6 for step in range(1, 19)]
    local_ts = [
        ts.replace(tzinfo=UTC).astimezone(zone).replace(tzinfo=None) for ts in utc_ts
    ]
    for run in range(4):
        now = night + run * HOUR
        rows = [
            (key, run, local_ts[key] if ts <= now else None)
            for key, ts in enumerate(utc_ts)
        ]
        tables[table.name] = create_local_df(
            spark, rows, "id long, run long, at timestamp_ntz"
        )
        sync.run(now)
    loaded = set(
        row_multiset(
            sync.sink.destination_of(table).read().filter("run > 0").drop("at")
        )
    )
    expected = {(key, key // 6 + 1) for key in range(18)}
    assert expected <= loaded
    assert all(
        (local_ts[key].month, local_ts[key].hour) == (11, 1)
        for key, _ in loaded - expected
    )


def test_unknown_time_zone_raises():
    with pytest.raises(DefinitionError):
        replace(ITEMS, time_zone="Nowhere/Else")


@pytest.mark.parametrize("sink_type", [AppendSink, MergeSink])
def test_task_retries_do_not_duplicate_rows(spark, sync, tables, tmp_path, sink_type):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    tables[ITEMS.name] = spark.range(0, 50_000, 1, 2).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    sync = replace(sync, sink=sink_type(spark, tmp_path))
    assert sync.run(T0)[ITEMS.name].rows_loaded == 50_000
    assert values(sync.sink.destination_of(ITEMS).read(), "id") == list(range(50_000))
    assert values(sync.state.audit.read(), "key_value") == list(range(50_000))


def test_run_after_rewind_appends_to_previous_load(spark, sync, tables):
    for hour, row_count in enumerate([1, 2]):
        tables[ITEMS.name] = spark.range(row_count)
        sync.run(T0 + hour * HOUR)
    sync.state.rewind(T0)
    sync.run(T0 + 2 * HOUR)
    assert values(sync.sink.destination_of(ITEMS).read(), "id") == [0, 1, 1]


def test_nine_invalid_rows_are_quarantined_and_ten_fail_the_load(spark, sync, tables):
    destination = sync.sink.destination_of(ITEMS)
    destination.create(StructType.fromDDL("id long, n int"))
    source_df = spark.range(40).selectExpr(
        "id", "IF(id < 9 OR id >= 30, 'junk', string(id)) AS n"
    )

    tables[ITEMS.name] = source_df.filter("id < 20")
    result = sync.run(T0)[ITEMS.name]
    assert (result.rows_loaded, result.rows_rejected) == (11, 9)
    assert values(sync.state.audit.read(), "key_value") == list(range(9, 20))
    rejected_row = sync.state.rejects.read().filter("key_value = 0").first()
    assert (rejected_row.bad_columns, rejected_row.raw_json) == (
        ["n"],
        '{"id":0,"n":"junk"}',
    )

    tables[ITEMS.name] = source_df
    with pytest.raises(TooManyRejectsError):
        sync.run(T0 + HOUR)
    assert (values(destination.read(), "n"), cursors(sync)) == (
        list(range(9, 20)),
        {"id": 19},
    )


def test_text_encoding_is_repaired_during_load(spark, sync, tables):
    # Synthetic text that is deliberately invalid UTF-8.
    tables[ITEMS.name] = create_local_df(
        spark, [(1, b"caf\xe9 noir")], "id long, note binary"
    )
    table = replace(ITEMS, text_widths={"note": 6})
    replace(sync, definitions=Definitions([table]), charset="windows-1252").run(T0)
    assert values(sync.sink.destination_of(table).read(), "note") == ["café "]


def test_all_text_columns_are_repaired_and_truncated_to_declared_width(
    spark, sync, tables
):
    # Synthetic text; the first value is deliberately invalid UTF-8.
    df = create_local_df(
        spark, [(1, b"caf\xe9 noir"), (2, b"long but valid")], "id long, a binary"
    )
    tables[ITEMS.name] = as_varchar(df.selectExpr("*", "string(a) AS b"), "a", 5)
    replace(sync, charset="windows-1252").run(T0)
    expected = {(1, "café", "café noir"), (2, "long but valid", "long but valid")}
    assert set(row_multiset(sync.sink.destination_of(ITEMS).read())) == expected


def test_lossy_numeric_casts_are_rejected(spark, sync, tables):
    sync.sink.destination_of(ITEMS).create(
        StructType.fromDDL("id long, n int, x float")
    )
    tables[ITEMS.name] = spark.sql(
        "VALUES (1, 12.00, 0.1D), (2, 12.99, 0.5D), (3, NULL, 0.123456789012D) AS rows(id, n, x)"
    )
    sync.run(T0)
    assert values(sync.sink.destination_of(ITEMS).read(), "n") == [12]
    assert values(sync.state.rejects.read(), "bad_columns") == [["n"], ["x"]]


def test_merged_files_contain_only_table_columns(spark, sync, tables, tmp_path):
    sync = replace(sync, sink=MergeSink(spark, tmp_path), audit=False)
    for row_count in (1, 2):
        tables[ITEMS.name] = spark.range(row_count)
        sync.run(T0 + row_count * HOUR)
    assert spark.read.parquet(
        *sync.sink.destination_of(ITEMS).version().parts
    ).columns == ["id"]


def test_duplicate_merge_keys_raise_without_saving_cursor(
    spark, sync, tables, tmp_path
):
    tables[ITEMS.name] = create_local_df(
        spark, [(1, "a"), (1, "b")], "id long, v string"
    )
    with pytest.raises(MergeKeyError):
        replace(sync, sink=MergeSink(spark, tmp_path)).run(T0)
    assert cursors(sync) == {}


@pytest.mark.parametrize("role", ["key", "update_column"])
def test_string_cursor_column_raises(spark, sync, tables, role):
    table = replace(ITEMS, **{role: "text"})
    tables[ITEMS.name] = spark.range(11).selectExpr("id", "string(id) AS text")
    with pytest.raises(DefinitionError):
        replace(sync, definitions=Definitions([table])).run(T0)


def test_duplicate_destination_raises(spark, sync, tmp_path):
    definitions = Definitions([ITEMS, TableSpec("other.items", "id")])
    with pytest.raises(DefinitionError):
        replace(
            sync,
            definitions=definitions,
            sink=AppendSink(spark, tmp_path, Naming("strip")),
        )


def test_custom_query_gets_typed_bounds_and_is_skipped_without_key_query(
    spark, sync, tables
):
    table = TableSpec(
        ITEMS.name,
        "id",
        "at",
        key_query="SELECT max(id) AS ID FROM {db.items}",
        query="""SELECT * FROM {db.items} WHERE string(id) RLIKE '^[0-9]{1}$' AND (
                     id > :prev_db_items_id AND id <= :db_items_id
                     OR at > :prev_db_items_at AND at <= :db_items_at_next)""",
    )
    table_without_key_query = TableSpec("db.half", "id", query="SELECT 1")
    sync = replace(sync, definitions=Definitions([table, table_without_key_query]))
    rows = [(0, T0), (1, T0 + HOUR), (2, T0 + 2 * HOUR), (10, T0)]
    tables[ITEMS.name] = create_local_df(spark, rows, "id long, at timestamp_ntz")
    assert list(sync.run(T0)) == list(sync.run(T0 + HOUR)) == [ITEMS.name]
    assert values(sync.sink.destination_of(table).read(), "id") == [0, 1, 1, 2]


@pytest.mark.parametrize(
    ("method", "report"),
    [("dry_run", (ITEMS.name, "id", None, 2)), ("count", (ITEMS.name, 3))],
)
def test_previews_write_nothing(spark, sync, tables, tmp_path, method, report):
    tables[ITEMS.name] = spark.range(3)
    result_df = incremental_sync(
        sync.definitions, sync.source, Output(method), sync.state.path
    )
    assert row_multiset(result_df) == {report: 1}
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("method", "location"), [("telegram", "somewhere"), ("merge", None)]
)
def test_invalid_output_config_raises(method, location):
    with pytest.raises(DefinitionError):
        Output(method, location)


def test_catalog_to_catalog(spark, sync):
    for statement in (
        "CREATE SCHEMA db",
        "CREATE SCHEMA dw",
        "CREATE TABLE db.items AS SELECT int(id) AS id FROM range(2)",
        "CREATE TABLE dw.items (tier string, id long)",
    ):
        spark.sql(statement)
    sink = CatalogSink(spark, Naming("replace", "dw"))
    sync = replace(sync, source=CatalogSource(spark), sink=sink)
    sync.run(T0)
    spark.sql("INSERT INTO db.items VALUES (7)")
    sync.run(T0 + HOUR)
    assert row_multiset(spark.table("dw.items")) == {
        (None, 0): 1,
        (None, 1): 1,
        (None, 7): 1,
    }


@pytest.mark.parametrize("cap", [None, 5])
def test_merge_runs_converge_on_a_changing_source(spark, sync, tables, tmp_path, cap):
    """Cover parent inserts, versioned updates, and unversioned updates when a child is added."""
    parent = TableSpec("db.parent", "id", "version", cap)
    child = TableSpec("db.child", "cid", cap=cap)
    definitions = Definitions([parent, child], [Edge(parent.name, child.name)])
    sync = replace(
        sync, definitions=definitions, sink=MergeSink(spark, tmp_path), audit=False
    )
    rng, parents, children = random.Random(5), {}, []
    for run in range(8 if cap else 3):
        if run < 3:
            parents |= {key: (None, 0) for key in range(3 * run, 3 * run + 3)}
            updated_id, referenced_id = rng.sample(sorted(parents), 2)
            parents[updated_id] = (run + 1, parents[updated_id][1])
            parents[referenced_id] = (
                parents[referenced_id][0],
                parents[referenced_id][1] + 1,
            )
            children.append((7 * run, referenced_id))
        rows = [(key, *row) for key, row in parents.items()]
        tables[parent.name] = create_local_df(
            spark, rows, "id long, version long, n_children long"
        )
        tables[child.name] = create_local_df(spark, children, "cid long, id long")
        sync.run(T0 + run * HOUR)
    for table in (parent, child):
        assert row_multiset(sync.sink.destination_of(table).read()) == row_multiset(
            tables[table.name]
        )
