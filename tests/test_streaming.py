"""Test streaming queries when every micro-batch is replayed after a crash."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rowtide import AppendSink, StoredTable, TableSpec
from rowtide.plans.loads import ExtractTargets
from rowtide.session import create_local_df
from rowtide.store.state import HISTORY_SCHEMA
from rowtide.store.table import FILE_BYTES
from rowtide.streaming import loads, monitors
from rowtide.streaming.batches import read_file_stream
from tests.helpers import row_multiset, values


def dst_night_time(hour: int, minute: int = 0) -> datetime:
    """Return a time on the DST transition date, when the session time zone skips 02:00-03:00."""
    return datetime(2024, 3, 10, hour, minute)


@pytest.fixture
def play(spark, tmp_path, monkeypatch):
    """Feed batches to a stream writer, failing each one once just after it is processed."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    crashed_batch_ids = set()

    def foreach_batch_with_crash(writer, process_batch):
        def process_and_crash_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id not in crashed_batch_ids:
                crashed_batch_ids.add(batch_id)
                raise InterruptedError("crash")

        return original_foreach_batch(writer, process_and_crash_once)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)

    def feed_batches(schema, batches, build_writer):
        def run_query():
            stream_df = read_file_stream(
                spark, tmp_path / "inbox", schema, max_batch_bytes=2**20
            )
            query = (
                build_writer(stream_df, tmp_path / "progress")
                .trigger(availableNow=True)
                .start()
            )
            query.awaitTermination()

        for batch in batches:
            create_local_df(spark, batch, schema).write.parquet(
                f"{tmp_path}/inbox", "append"
            )
            with pytest.raises(StreamingQueryException, match="crash"):
                run_query()
            run_query()
        run_query()

    return feed_batches


@pytest.fixture(params=[FILE_BYTES, 300], ids=["small", "large"])
def table(spark, tmp_path, request):
    """Return a target table stored as either a single file or multiple files."""
    return StoredTable(spark, tmp_path / "table", file_bytes=request.param)


def test_append_writes_each_row_exactly_once(spark, tmp_path, play):
    spec = TableSpec("t", "id")
    sink = AppendSink(spark, tmp_path)
    play(
        "id long",
        [[(5,), (5,)], [(1,)]],
        lambda df, ckpt: loads.stream_append(df, spec, sink, ckpt),
    )
    assert values(sink.destination_of(spec).read(), "id") == [1, 5, 5]


def test_upsert_ignores_older_row_versions(play, table):
    batches = [
        [(1, 5, "a"), (2, None, "b"), (3, 1, "c")],
        [(1, 4, "old"), (2, 0, None), (3, None, "x")],
    ]
    schema = "id long, version long, v string"
    play(
        schema,
        batches,
        lambda df, ckpt: loads.stream_upsert(df, "id", ["version"], table, ckpt),
    )
    assert row_multiset(table.read()) == {
        (1, 5, "a"): 1,
        (2, 0, None): 1,
        (3, 1, "c"): 1,
    }


def test_upsert_of_contiguous_keys_rewrites_few_files(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "table", file_bytes=64_000)
    files = []
    for version, keys_df in enumerate(
        [spark.range(6000).repartition(3), spark.range(2980, 3020)]
    ):
        updates_df = keys_df.selectExpr("id", f"{version} AS version")
        updates_df.write.parquet(f"{tmp_path}/inbox", "append")
        stream_df = read_file_stream(spark, tmp_path / "inbox", updates_df.schema)
        writer = loads.stream_upsert(
            stream_df, "id", ["version"], table, tmp_path / "progress"
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        files.append(set(table.read().inputFiles()))
    assert len(files[0]) >= 5 and len(files[0] - files[1]) <= 2
    assert row_multiset(table.read().groupBy("version").count()) == {
        (0, 5960): 1,
        (1, 40): 1,
    }


def test_deduplicates_replayed_rows_and_keeps_distinct_versions(play, table):
    batches = [[(1, None), (1, None), (2, "a")], [(1, None), (1, ""), (2, "A")]]
    play(
        "id long, v string",
        batches,
        lambda df, ckpt: loads.stream_drop_replays(df, "id", table, ckpt),
    )
    assert row_multiset(table.read()) == dict.fromkeys(
        [(1, None), (1, ""), (2, "a"), (2, "A")], 1
    )


def test_related_changes_reloads_current_parent_state(spark, play, table):
    states = ["later", "later", "first", "first"]

    def read_parents():
        return spark.range(1, 4).selectExpr("id", f"'{states.pop()}' AS state")

    def build_writer(children_df, checkpoint_dir):
        return loads.stream_related_changes(
            children_df, "cid", ["a", "b"], read_parents, "id", table, checkpoint_dir
        )

    play(
        "cid long, a long, b long",
        [[(9, 1, 2), (8, 77, None)], [(3, None, 1)]],
        build_writer,
    )
    assert row_multiset(table.read()) == {(1, "later", 9): 1, (2, "first", 9): 1}


def test_each_row_is_loaded_or_quarantined_exactly_once(spark, tmp_path, play):
    typed_table = StoredTable(spark, tmp_path / "typed", StructType.fromDDL("n int"))
    targets = ExtractTargets(typed_table, StoredTable(spark, tmp_path / "quarantine"))
    batches = [[("1",), *[("x",)] * 12], [("2",)]]
    play(
        "n string", batches, lambda df, ckpt: loads.stream_quarantine(df, targets, ckpt)
    )
    assert values(typed_table.read(), "n") == [1, 2]
    assert values(targets.quarantine.read(), "n") == ["x"] * 12


def test_late_history_row_updates_only_first_save_time(play, table):
    batches = [
        [("t", "id", 9, dst_night_time(5)), ("t", "id", 10, dst_night_time(5))],
        [("t", "id", 99, dst_night_time(1))],
    ]
    play(
        HISTORY_SCHEMA,
        batches,
        lambda df, ckpt: monitors.stream_checkpoint_current(df, table, ckpt),
    )
    assert row_multiset(table.read()) == {
        ("t", "id", 10, dst_night_time(1), dst_night_time(5)): 1
    }


def test_late_audit_rows_are_counted_once(play, table):
    batches = [
        [("t", 5, dst_night_time(2)), ("t", 5, dst_night_time(9))],
        [("t", 1, dst_night_time(2, 59))],
    ]
    schema = "table_name string, key_value long, date_created timestamp_ntz"
    play(schema, batches, lambda df, ckpt: monitors.stream_load_rates(df, table, ckpt))
    assert row_multiset(table.read()) == {
        ("t", dst_night_time(2), 2, 1, 5): 1,
        ("t", dst_night_time(9), 1, 5, 5): 1,
    }
