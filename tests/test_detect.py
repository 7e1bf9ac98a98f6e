"""Tests for change detection, using a small dataset that covers every window boundary."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from rowtide import Definitions, Edge, FolderSource, TableSpec
from rowtide.functions.bounds import in_window
from rowtide.functions.times import to_millis
from rowtide.operators import detect, keys
from rowtide.operators.related import find_related_changes
from rowtide.plans.preview import preview_windows
from rowtide.session import create_local_df
from rowtide.windows import (
    Checkpoint,
    ScanLowerBound,
    HighWaterMarks,
    Window,
    build_table_windows,
    build_run_windows,
)
from tests.helpers import row_multiset, get_physical_plan, count_shuffled_rows, values

PERSON = TableSpec("db.person", "person_id", "update_count")
NAME = TableSpec("db.name", "name_id")
INVOICE = TableSpec("db.invoice", "invoice_id")
BY_NAME = Edge(PERSON.name, NAME.name)
BY_CUSTOMER = Edge(PERSON.name, INVOICE.name, "customer_id")

LAST_RUN = datetime(2024, 1, 1)
THIS_RUN = datetime(2024, 1, 2)

# Despite its name, update_count holds timestamps.
TABLES = {
    "person": (
        "person_id long, code long, update_count timestamp_ntz",
        [
            (1, 77, LAST_RUN),
            (2, None, datetime(2024, 1, 1, 12)),
            (3, None, None),
            (4, None, THIS_RUN),
            (5, None, datetime(2024, 1, 2, 0, 0, 0, 1)),
            (6, None, datetime(2024, 1, 1, 8)),
            (9, None, datetime(2024, 1, 3)),
        ],
    ),
    "name": ("name_id long, person_id long", [(10, 1), (11, 3), (12, 3), (13, 2)]),
    "invoice": (
        "invoice_id long, customer_id long, payer_id long",
        [(100, 1, 1), (101, 6, 5), (102, None, None), (103, 77, 2)],
    ),
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    source = FolderSource(spark, tmp_path_factory.mktemp("source"))
    for name, (schema, rows) in TABLES.items():
        create_local_df(spark, rows, schema).coalesce(1).write.parquet(
            source.path(name)
        )
    return source


def build_person_windows(source, *edges, person=PERSON, name=NAME):
    definitions = Definitions([person, name, INVOICE], edges)
    cursors = {"person_id": 5, "db.name_name_id": 10, "db.invoice_invoice_id": 100}
    checkpoints = {
        PERSON.name: Checkpoint({**cursors, "update_count": to_millis(LAST_RUN)}),
        NAME.name: Checkpoint({"name_id": 13}),
        INVOICE.name: Checkpoint(),
    }
    high_water_marks = source.marks(list(definitions))
    return build_run_windows(
        definitions, high_water_marks, checkpoints, to_millis(THIS_RUN)
    )[PERSON.name]


def find_related_persons(source, *edges, **specs):
    children = build_person_windows(source, *edges, **specs).children
    return find_related_changes(source.read(PERSON.name), children, source.read)


def test_new_rows_exclude_cursor_and_respect_cap(source):
    persons = source.read(PERSON.name)
    capped_windows = build_person_windows(source, person=replace(PERSON, cap=2))
    assert values(
        detect.new_rows(persons, build_person_windows(source)), "person_id"
    ) == [6, 9]
    assert values(detect.new_rows(persons, capped_windows), "person_id") == [6]


def test_updated_rows_exclude_lower_bound_and_include_upper_bound(source):
    updated_df = detect.get_updated_rows(
        source.read(PERSON.name), build_person_windows(source)
    )
    assert values(updated_df, "person_id") == [2, 4]


@pytest.mark.parametrize(
    ("edges", "expected"),
    [
        ([BY_NAME], [2, 3]),
        ([BY_CUSTOMER], [6]),
        ([replace(BY_CUSTOMER, fks=["customer_id", "payer_id"])], [2, 5, 6]),
        ([BY_CUSTOMER, replace(BY_CUSTOMER, fks="payer_id")], [2, 5, 6]),
        ([BY_NAME, BY_CUSTOMER, replace(BY_CUSTOMER, parent_key="code")], [1, 2, 3, 6]),
    ],
)
def test_parents_of_new_children_are_deduplicated(source, edges, expected):
    parents = find_related_persons(source, *edges)
    assert values(parents, "person_id") == expected
    assert "NestedLoop" not in get_physical_plan(parents)


def test_edge_respects_child_table_cap(source):
    assert values(
        find_related_persons(source, BY_NAME, name=replace(NAME, cap=1)), "person_id"
    ) == [3]


def test_change_set_flags_every_reason(source):
    windows = build_person_windows(source, BY_NAME, BY_CUSTOMER)
    flagged_df = detect.build_change_set(source.read(PERSON.name), windows, source.read)
    assert sorted(row_multiset(flagged_df.drop("code", "update_count")).elements()) == [
        (2, False, True, True, False),
        (3, False, False, True, False),
        (4, False, True, False, False),
        (6, True, False, False, True),
        (9, True, False, False, False),
    ]
    assert values(source.changes(windows), "person_id") == [2, 3, 4, 6, 9]


def test_window_filters_are_pushed_down_without_shuffle(source):
    plan = get_physical_plan(source.changes(build_person_windows(source)))
    (pushed_filters,) = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    assert (
        "GreaterThan(person_id,5)" in pushed_filters
        and "GreaterThan(update_count," in pushed_filters
    )
    assert "Exchange" not in plan


def test_filters_are_pushed_down_to_every_parent_scan_with_edges(source):
    windows = build_person_windows(source, BY_NAME, BY_CUSTOMER)
    flagged_df = detect.build_change_set(source.read(PERSON.name), windows, source.read)
    for changed_df in (flagged_df, source.changes(windows)):
        direct_filters, related_filters = re.findall(
            r"person\.parquet]\nPushedFilters: (.*)", get_physical_plan(changed_df)
        )
        assert (
            "GreaterThan(person_id,5)" in direct_filters
            and "GreaterThan(update_count," in direct_filters
        )
        assert (
            "GreaterThanOrEqual(person_id,2), LessThanOrEqual(person_id,77)"
            in related_filters
        )


def test_only_changed_parents_are_shuffled_when_broadcast_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    parents = session.range(50_000).selectExpr("int(id) AS id", "string(id) AS notes")
    children = session.range(20).selectExpr("id AS cid", "id * 2500 AS id")
    definitions = Definitions(
        [TableSpec("p", "id"), TableSpec("c", "cid")], [Edge("p", "c")]
    )
    checkpoints = {"p": Checkpoint({"id": 49_989}), "c": Checkpoint()}
    windows = build_run_windows(
        definitions,
        {"p": HighWaterMarks(0, 49_999), "c": HighWaterMarks(0, 19)},
        checkpoints,
        0,
    )["p"]
    changed_df = detect.build_change_set(parents, windows, lambda _: children)
    assert count_shuffled_rows(changed_df, "notes") == changed_df.count() == 30


@pytest.mark.parametrize("limit", [keys.BROADCAST_BYTES, 0])
def test_affected_keys_are_broadcast_only_within_size_limit(
    spark, source, monkeypatch, limit
):
    monkeypatch.setattr(keys, "BROADCAST_BYTES", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")

    def read_table(name):
        return session.read.parquet(source.path(name))

    parents = find_related_changes(
        read_table(PERSON.name),
        build_person_windows(source, BY_NAME).children,
        read_table,
    )
    assert ("BroadcastHashJoin Inner" in get_physical_plan(parents)) == bool(limit)
    assert values(parents, "person_id") == [2, 3]


def test_dry_run_ends_edge_window_at_max_key_when_child_table_shrinks(spark):
    definitions = Definitions(
        [TableSpec("p", "id"), TableSpec("c", "cid")], [Edge("p", "c")]
    )
    checkpoints = {
        "p": Checkpoint({"id": 1, "c_cid": 500}),
        "c": Checkpoint({"cid": 1607}),
    }
    run_windows = build_run_windows(
        definitions,
        {"p": HighWaterMarks(0, 9), "c": HighWaterMarks(0, 607)},
        checkpoints,
        0,
    )
    expected = {("p", "id", 1, 9), ("p", "c_cid", 500, 607), ("c", "cid", 1607, 1607)}
    assert set(row_multiset(preview_windows(spark, run_windows.values()))) == expected


@pytest.mark.parametrize(
    ("kind", "stamps", "expected"),
    [
        ("timestamp", [datetime(2024, 1, day, tzinfo=UTC) for day in (1, 2, 3)], [1]),
        (
            "date",
            [date(2023, 12, 31), *(date(2024, 1, day) for day in (1, 2, 3))],
            [1, 2],
        ),
    ],
)
def test_window_filter_supports_timestamp_and_date_columns(
    spark, kind, stamps, expected
):
    df = create_local_df(spark, list(enumerate(stamps)), f"id long, u {kind}")
    window = Window(to_millis(LAST_RUN), to_millis(THIS_RUN))
    assert values(df.filter(in_window(df, "u", window)), "id") == expected


def test_columns_of_any_name_and_type_pass_through(spark):
    df = spark.sql("SELECT id AS `the.id`, map('a', id) AS `a map` FROM range(4)")
    windows = build_table_windows(
        TableSpec("t", "the.id"), HighWaterMarks(0, 3), Checkpoint({"the.id": 2}), 0
    )
    assert detect.get_changed_rows(df, windows, None).collect() == [(3, {"a": 3})]


@pytest.mark.parametrize(
    ("floor", "expected"),
    [
        (ScanLowerBound(102, 2), HighWaterMarks(None, 103, 5)),
        (ScanLowerBound(103, None), HighWaterMarks(None, 103, 5)),
        (ScanLowerBound(104, 2), HighWaterMarks(100, 103, 5)),
        (ScanLowerBound(102, 6), HighWaterMarks(100, 103, 5)),
    ],
)
def test_high_water_marks_use_full_scan_only_when_below_lower_bound(
    source, floor, expected
):
    table = replace(INVOICE, update_column="payer_id")
    assert source.marks([table], {table.name: floor}) == {table.name: expected}
