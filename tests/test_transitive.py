"""Test transitive reachability against a reference traversal from each starting row."""

from __future__ import annotations

import random

import pytest

from rowtide.operators import transitive
from rowtide.session import create_local_df
from rowtide.store import folders


def reference_hops(
    start_hops: dict[int, int], edges: dict[int, int | None]
) -> dict[int, int]:
    min_hops: dict[int, int] = {}
    for key, hops in start_hops.items():
        while key in edges and hops < min_hops.get(key, hops + 1):
            min_hops[key] = hops
            key, hops = edges[key], hops + 1
    return min_hops


def collect_reachable_rows(spark, start_hops, edges):
    start_df = create_local_df(spark, list(start_hops.items()), "id long, hops int")
    edges_df = create_local_df(spark, list(edges.items()), "id long, up long")
    return sorted(
        map(
            tuple,
            transitive.find_reachable_rows(start_df, edges_df, "id", "up").collect(),
        )
    )


def test_handles_cycles_dangling_references_and_mixed_start_hops(spark):
    rng = random.Random(3)
    edges = {key: rng.choice([None, key, 999, *range(60)]) for key in range(60)}
    edges |= {100: 101, 101: 102, 102: 100, 103: 104, 104: 103, 105: 105, 106: 999}
    start_keys = [*rng.sample(range(60), 12), 100, 103, 105, 106]
    start_hops = {key: rng.choice([2, 2, 40]) for key in start_keys}
    assert collect_reachable_rows(spark, start_hops, edges) == sorted(
        reference_hops(start_hops, edges).items()
    )


@pytest.fixture
def written(monkeypatch):
    """Record the path and row count of each table written to scratch storage."""
    original_write = folders._write_and_read
    row_counts = {}

    def write_and_count(df, path):
        materialized_df = original_write(df, path)
        row_counts[path] = materialized_df.count()
        return materialized_df

    monkeypatch.setattr(folders, "_write_and_read", write_and_count)
    return row_counts


def test_long_chain_converges_in_few_iterations(spark, written):
    edges = {key: key + 1 for key in range(500)}
    assert collect_reachable_rows(spark, {0: 2}, edges) == [
        (key, key + 2) for key in range(500)
    ]
    assert (
        sum(count > 1 for count in written.values()) <= 2 * 11
        and len(written) <= 2 * 11 + 16
    )


def test_short_chain_in_large_table_writes_only_reachable_rows_and_cleans_up(
    spark, written
):
    edges = {key: key + 1 if key % 4 < 3 else None for key in range(20_000)}
    assert collect_reachable_rows(spark, {400: 0}, edges) == [
        (400 + hops, hops) for hops in range(4)
    ]
    assert sum(written.values()) == 4 + 4
    assert sum(folders.Folder(spark, path).has("") for path in written) == 1
