"""Test stored tables, scratch space and the state store."""

from __future__ import annotations

import shutil
from datetime import datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowtide import Definitions, StateStore, StoredTable, TableSpec
from rowtide.errors import ConcurrentWriteError, DefinitionError, SchemaMismatchError
from rowtide.functions.times import to_millis
from rowtide.operators import keys
from rowtide.operators.cursors import get_current_cursors
from rowtide.session import run_concurrently, create_local_df
from rowtide.store.folders import scratch_path, staged
from rowtide.store.state import read_checkpoints
from rowtide.store.table import FILE_BYTES
from tests.helpers import row_multiset, values


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.append(spark.range(4))
    with pytest.raises(Exception, match="lost"):
        table.rewrite(
            lambda df: df.selectExpr("IF(id = 3, raise_error('lost'), id) AS id")
        )
    assert values(StoredTable(spark, tmp_path).read(), "id") == [0, 1, 2, 3]


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.append(spark.range(2))
    snapshot_df = table.read()
    StoredTable(spark, tmp_path).rewrite(lambda df: df.selectExpr("id + 10 AS id"))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == ([0, 1], [10, 11])


def test_retry_replaces_only_latest_load(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    for load_id, key in [("a", 1), ("b", 2), ("b", 3), ("a", 4)]:
        table.append(spark.range(key, key + 1), load_id)
    assert values(table.read(), "id") == [1, 3, 4]


def test_concurrent_appends_all_commit(spark, tmp_path):
    dfs = [spark.range(n, n + 1) for n in range(6)]
    run_concurrently(
        spark, (partial(StoredTable(spark, tmp_path).append, df) for df in dfs)
    )
    assert values(StoredTable(spark, tmp_path).read(), "id") == list(range(6))


def test_conflicting_rewrite_fails_and_preserves_concurrent_append(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.append(spark.range(1))

    def simulate_concurrent_append(df):
        StoredTable(spark, tmp_path).append(spark.range(1, 2))
        return df

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(simulate_concurrent_append)
    assert values(table.read(), "id") == [0, 1]


@pytest.mark.parametrize("column", ["string(id) AS id", "id AS other"])
def test_append_rejects_mismatched_schema(spark, tmp_path, column):
    table = StoredTable(spark, tmp_path, spark.range(1).schema)
    with pytest.raises(SchemaMismatchError):
        table.append(spark.range(1).selectExpr(column))


def test_upsert_handles_special_characters_in_file_name(spark, tmp_path):
    existing_file = tmp_path / "100%25 a+b é.parquet"
    pq.write_table(pa.table({"id": [1, 2]}), existing_file)
    table = StoredTable(spark, tmp_path / "table", file_bytes=400).adopt(
        str(existing_file)
    )
    table.fold(spark.range(2, 4), ["id"], lambda df: df.distinct())
    assert values(table.read(), "id") == [1, 2, 3]


@pytest.mark.parametrize("file_bytes", [FILE_BYTES, 2000])
def test_merge_and_lookup_apply_only_to_given_keys_at_any_file_size(
    spark, tmp_path, file_bytes
):
    table = StoredTable(spark, tmp_path, file_bytes=file_bytes)
    table.append(
        spark.range(0, 400, 1, 1).selectExpr("nullif(string(id DIV 2), '0') AS key")
    )
    keys_df = create_local_df(spark, [("7",), (None,), ("absent",)], "key string")
    assert row_multiset(table.look_up(keys_df)) == {("7",): 2, (None,): 2}
    table.fold(keys_df, ["key"], lambda df: df.distinct())
    assert table.read().count() == 400 - 2 + 1


def test_writer_can_retry_after_other_writers_append(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    for key, writer_id in enumerate("abca"):
        table.append(spark.range(key, key + 1), "load", writer_id)
        table.compact()
    assert values(table.read(), "id") == [1, 2, 3]


def test_compaction_preserves_rows_and_keeps_latest_load_retryable(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    for key in range(5):
        table.append(spark.range(key, key + 1), f"load {key}")
    table.compact()
    StoredTable(spark, tmp_path).append(spark.range(4, 6), "load 4")
    assert (len(table.version().parts), values(table.read(), "id")) == (
        2,
        list(range(6)),
    )


def test_copied_table_reads_its_own_files(spark, tmp_path):
    StoredTable(spark, tmp_path / "first").append(spark.range(2))
    table_copy = StoredTable(
        spark, shutil.copytree(tmp_path / "first", tmp_path / "second")
    )
    assert all("/second/" in path for path in table_copy.read().inputFiles())
    assert (values(table_copy.read(), "id"), table_copy.unused_folders()) == (
        [0, 1],
        [],
    )


def test_superseded_directories_are_listed_but_not_removed(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.append(spark.range(1))
    (original_part,) = table.version().parts
    assert table.unused_folders() == []
    table.rewrite(lambda df: df)
    assert table.unused_folders() == [original_part]
    assert Path(urlparse(original_part).path).exists()


def test_adopt_preserves_partition_column(spark, tmp_path):
    df = spark.range(3).selectExpr("id", "int(id) AS day")
    df.write.partitionBy("day").parquet(f"{tmp_path}/in")
    table = StoredTable(spark, tmp_path / "table").adopt(f"{tmp_path}/in")
    table.append(spark.range(3, 4))
    assert set(row_multiset(table.read())) == {(0, 0), (1, 1), (2, 2), (3, None)}


def test_staged_files_are_removed_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        files = [Path(urlparse(path).path) for path in staged_df.inputFiles()]
        assert values(staged_df, "id") == [0, 1, 2]
    assert files and not any(file.exists() for file in files)


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_path(session, "rows").startswith("hdfs:///shared/rows-")
    with pytest.raises(DefinitionError):
        scratch_path(make_cluster_session({}), "rows")


def test_current_cursors_reflect_saves_and_rewinds(spark, tmp_path):
    state = StateStore(spark, tmp_path)
    definitions = Definitions([TableSpec("t", "id")])

    def assert_current_cursor(expected):
        assert row_multiset(state.current.read()) == row_multiset(
            get_current_cursors(state.history.read())
        )
        assert read_checkpoints(state.history.read(), definitions)["t"].cursors == {
            "id": expected
        }

    state.save({"t": {"id": 9}}, to_millis(datetime(2024, 1, 1)))
    state.refresh_current()
    state.save({"t": {"id": 10}, "other": {"id": 1}}, to_millis(datetime(2024, 1, 1)))
    state.save({"t": {"id": 4}}, to_millis(datetime(2024, 1, 3)))
    state.refresh_current()
    assert_current_cursor(4)
    state.rewind(datetime(2024, 1, 2))
    assert_current_cursor(10)


def test_reads_checkpoints_for_many_tables_in_one_call(spark, tmp_path):
    tables = [TableSpec(f"t{i}", f"id{i}") for i in range(1500)]
    state = StateStore(spark, tmp_path)
    state.save({table.name: {"id0": -1, table.key: 7} for table in tables}, 0)
    checkpoints = read_checkpoints(state.history.read(), Definitions(tables))
    assert all(checkpoints[table.name].cursors == {table.key: 7} for table in tables)


def test_pruning_preserves_current_values_and_first_save_times(spark, tmp_path):
    state = StateStore(spark, tmp_path)
    for day in (1, 2, 3):
        state.save({"t": {"id": day}}, to_millis(datetime(2024, 1, day)))
    state.refresh_current()
    assert values(state.prune(datetime(2024, 6, 1)), "cursor_value") == [3]
    state.refresh_current()
    (current_row,) = state.current.read().collect()
    assert tuple(current_row) == (
        "t",
        "id",
        3,
        datetime(2024, 1, 1),
        datetime(2024, 1, 3),
    )
