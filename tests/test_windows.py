"""Test cursor and window calculations using plain integers."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide import Definitions, Edge, TableSpec
from rowtide.windows import (
    MAX_CURSOR,
    Checkpoint,
    ScanLowerBound,
    HighWaterMarks,
    Window,
    get_scan_lower_bounds,
    build_table_windows,
    build_run_windows,
)

KEY_ONLY_TABLE = TableSpec("t", "id")
UPDATABLE_TABLE = TableSpec("t", "id", "u")
CAPPED_TABLE = TableSpec("t", "id", "u", cap=4)
MARKS_ONE_TO_NINE = HighWaterMarks(1, 9, updates_are_times=True)


def make_windows(table, marks, as_of=1000, **cursors):
    return build_table_windows(table, marks, Checkpoint(cursors), as_of)


def test_missing_cursor_triggers_full_load():
    assert make_windows(KEY_ONLY_TABLE, HighWaterMarks(-3, 9)).keys == Window(None, 9)


def test_cap_limits_key_range_starting_just_below_min_key():
    assert make_windows(
        CAPPED_TABLE, HighWaterMarks(0, 9, updates_are_times=True)
    ).keys == Window(-1, 3)
    assert make_windows(CAPPED_TABLE, MARKS_ONE_TO_NINE, id=7).keys == Window(7, 9)


def test_key_cursor_never_decreases():
    assert make_windows(KEY_ONLY_TABLE, HighWaterMarks(1, 9), id=20).next_cursors() == {
        "id": 20
    }


def test_update_window_ends_at_run_time_or_max_version():
    assert make_windows(UPDATABLE_TABLE, MARKS_ONE_TO_NINE, u=5).updates == Window(
        5, 1000
    )
    version_windows = make_windows(
        UPDATABLE_TABLE, HighWaterMarks(1, 9, max_version=70), u=5
    )
    assert version_windows.next_cursors() == {"id": 9, "u": 70, "u_next": 70}


def test_cursor_is_not_saved_without_high_water_mark():
    assert (
        make_windows(UPDATABLE_TABLE, HighWaterMarks(), id=3, u=5).next_cursors() == {}
    )
    assert make_windows(UPDATABLE_TABLE, HighWaterMarks(1, 9), u=5).next_cursors() == {
        "id": 9
    }


def test_update_window_is_fixed_until_sweep_restarts_below_min_key():
    windows = make_windows(
        CAPPED_TABLE, MARKS_ONE_TO_NINE, id=9, u=100, u_next=200, increment_u_id=0
    )
    history = []
    for as_of in (1001, 1002, 1003, 1004, 1005):
        history.append((windows.sweep, windows.updates, windows.restarted))
        windows = windows.following(as_of)
    assert history == [
        (Window(0, 4), Window(100, 200), False),
        (Window(4, 8), Window(100, 200), False),
        (Window(8, 12), Window(100, 200), False),
        (Window(0, 4), Window(200, 1003), True),
        (Window(4, 8), Window(200, 1003), False),
    ]


def test_large_cap_does_not_overflow_cursor():
    table = TableSpec("t", "id", "u", cap=MAX_CURSOR)
    assert make_windows(table, HighWaterMarks(5, 9, 1)).sweep == Window(4, MAX_CURSOR)


def test_edge_cursor_saves_upper_bound_of_read_window():
    child = TableSpec("c", "cid", cap=10)
    definitions = Definitions([KEY_ONLY_TABLE, child], [Edge("t", "c")])
    marks = {"t": HighWaterMarks(1, 9), "c": HighWaterMarks(1, 500)}

    def get_next_edge_cursor(edge_cursor, child_cursor):
        checkpoints = {
            "t": Checkpoint({"c_cid": edge_cursor}),
            "c": Checkpoint({"cid": child_cursor}),
        }
        return build_run_windows(definitions, marks, checkpoints, 0)[
            "t"
        ].next_cursors()["c_cid"]

    assert get_next_edge_cursor(edge_cursor=20, child_cursor=100) == 30
    assert get_next_edge_cursor(edge_cursor=100, child_cursor=95) == 105
    assert get_next_edge_cursor(edge_cursor=100, child_cursor=20) == 100


def test_save_time_is_after_last_checkpoint_despite_clock_skew():
    def get_save_time(saved_at):
        return build_table_windows(
            KEY_ONLY_TABLE, HighWaterMarks(1, 9), Checkpoint({"id": 3}, saved_at), 5000
        ).save_time

    assert [get_save_time(ts) for ts in (None, 4999, 5000, 9000)] == [
        5000,
        5000,
        6000,
        10000,
    ]


def test_no_scan_lower_bound_when_window_may_start_at_min_key():
    def get_lower_bound(table, **cursors):
        return get_scan_lower_bounds(
            Definitions([table]), {"t": Checkpoint(cursors)}
        ).get("t")

    assert get_lower_bound(CAPPED_TABLE, id=8, u=3, increment_u_id=8) == ScanLowerBound(
        8, 3
    )
    assert get_lower_bound(CAPPED_TABLE, id=8, increment_u_id=9) is None
    assert get_lower_bound(CAPPED_TABLE, id=8) is None
    assert get_lower_bound(KEY_ONLY_TABLE) is None
    new_edge_defs = Definitions(
        [TableSpec("p", "pid"), KEY_ONLY_TABLE], [Edge("p", "t")]
    )
    assert "t" not in get_scan_lower_bounds(
        new_edge_defs, {"p": Checkpoint(), "t": Checkpoint({"id": 8})}
    )


def contains(window: Window, value: int | None) -> bool:
    if value is None or window.is_empty:
        return False
    return (window.lo is None or window.lo < value) and value <= window.hi


@settings(max_examples=500, deadline=None, database=None)
@given(
    steps=st.lists(
        st.tuples(st.sampled_from(["insert", "edit", "run"]), st.integers(1, 9))
    ),
    cap=st.none() | st.integers(1, 12),
    timed=st.booleans(),
)
def test_replica_eventually_converges_to_source(steps, cap, timed):
    table = TableSpec("t", "id", "u", cap)
    source, replica, cursors = {}, {}, {}
    catch_up_runs = [("run", 0)] * (
        2 * sum(n for action, n in steps if action == "insert") + 4
    )
    for now, (action, n) in enumerate(steps + catch_up_runs):
        if action == "insert":
            source[max(source, default=-5) + n] = None
        elif action == "edit" and source:
            source[sorted(source)[n % len(source)]] = now
        elif source:
            latest_update = max(
                (ts for ts in source.values() if ts is not None), default=None
            )
            marks = HighWaterMarks(min(source), max(source), latest_update, timed)
            windows = build_table_windows(table, marks, Checkpoint(cursors), now)
            for key, ts in source.items():
                is_updated = contains(windows.searched, key) and contains(
                    windows.updates, ts
                )
                if is_updated or contains(windows.keys, key):
                    replica[key] = ts
            cursors = cursors | windows.next_cursors()
    assert replica == source
