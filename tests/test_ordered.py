"""Test range-partitioned windows and the look-ahead join against a plain Python reference."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from rowtide.operators.ordered import (
    OrderedGroups,
    aggregate_preceding,
    aggregate_following,
    next_row,
    previous_row,
)
from rowtide.operators.ranges import least_ahead
from rowtide.session import create_local_df
from tests.helpers import row_multiset, get_physical_plan


@pytest.mark.parametrize(
    ("cuts", "hot"),
    [((), None), ((-20.0, -1.0, 0.0, 0.5, 30.0, 999.0), None), ((5.0,), "g = 'a'")],
)
def test_window_results_do_not_depend_on_split_points(spark, cuts, hot):
    rng = random.Random(1)
    rows, expected = [], set()
    for group in ("a", "b", None):
        sort_keys = [None, *sorted(rng.sample(range(-50, 50), 25))]
        values = [rng.choice([None, *range(9)]) for _ in sort_keys]
        for i, (sort_key, value) in enumerate(zip(sort_keys, values)):
            preceding = [v for v in values[:i] if v is not None]
            following = [v for v in values[i + 1 :] if v is not None]
            adjacent_rows = (
                tuple(values[i - 1 : i]) or None,
                tuple(values[i + 1 : i + 2]) or None,
            )
            aggregates = (
                sum(preceding) if preceding else None,
                min(following, default=None),
            )
            rows.append((group, sort_key, value))
            expected.add((group, sort_key, value, *adjacent_rows, *aggregates))
    rng.shuffle(rows)

    annotated_df = OrderedGroups(["g"], ["o"], cuts, hot and expr(hot)).annotate(
        create_local_df(spark, rows, "g string, o long, v long"),
        previous=previous_row("v"),
        following=next_row("v"),
        total=aggregate_preceding(F.sum, col("v")),
        least=aggregate_following(F.min, col("v")),
    )
    assert row_multiset(annotated_df) == dict.fromkeys(expected, 1)


def test_skewed_group_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(200_000).selectExpr(
        "IF(id < 100000, -1, id DIV 3) AS g", "id AS o"
    )
    groups = OrderedGroups.cut_hot(df, ["g"], ["o"])
    annotated_df = groups.annotate(df, before=aggregate_preceding(F.sum, lit(1)))
    hot_count = expr("count_if(g = -1 AND zeroifnull(before) = o)")
    partition_counts = [
        row[1]
        for row in annotated_df.groupBy(spark_partition_id()).agg(hot_count).collect()
    ]
    assert sum(partition_counts) == 100_000
    assert max(partition_counts) < 30_000


def test_balanced_groups_are_not_split(spark):
    df = spark.range(200_000).selectExpr("id DIV 10 AS g", "id AS o")
    assert not OrderedGroups.cut_hot(df, ["g"], ["o"]).cuts


@pytest.mark.parametrize(
    ("offset", "max_answers", "is_sorted"),
    [(0, 1000, False), (0, 3, True), (2**60, 1000, True)],
)
def test_least_ahead_with_broadcast_and_sort_strategies(
    spark, offset, max_answers, is_sorted
):
    rng = random.Random(2)
    keys = [offset + key for key in range(-20, 20)]
    rows = [(group, key) for group in "abc" for key in keys]
    lookup_rows = [
        (g, key, rng.randrange(50)) for g in "ab" for key in rng.sample(keys[:-3], 9)
    ]
    expected = {
        (
            group,
            key,
            min(
                (v for g, k, v in lookup_rows if g == group and k >= key), default=None
            ),
        ): 1
        for group, key in rows
    }
    result_df = least_ahead(
        create_local_df(spark, rows, "g string, k long"),
        create_local_df(spark, lookup_rows, "g string, k long, v long"),
        max_answers,
    )
    assert ("Union" in get_physical_plan(result_df)) == is_sorted
    assert row_multiset(result_df) == expected
