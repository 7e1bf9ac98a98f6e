"""Transitive change propagation through parent-child and self-referencing relationships.

Affected rows have a ``hops`` column: their shortest distance from a changed row.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowtide.operators.keys import KeyFilter
from rowtide.store.folders import Stage, materialize, staging

# Cost model: one pointer-doubling pass costs about as much as scanning the links this many
# times, or advancing this fraction of the rows by one hop.
_SCANS_PER_PASS = 16
_MOVES_PER_PASS = 1 / 8


def propagate_to_parents(
    child_df: DataFrame, fk: str, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return the referenced parent rows, with ``hops`` set to their children's minimum plus one."""
    min_hops_df = child_df.groupBy(col(fk).alias(key)).agg(
        (F.min("hops") + 1).alias("hops")
    )
    return (
        KeyFilter.measure(child_df.select(fk))
        .candidates(parent_df, [key])
        .join(min_hops_df, key)
    )


def find_reachable_rows(
    seed_df: DataFrame, table_df: DataFrame, key: str, fk: str
) -> DataFrame:
    """Find all rows reachable from the seed rows via the self-referencing foreign key ``fk``.

    Args:
        seed_df: ``key`` and ``hops`` of the table rows to start from, unique by key.

    Returns:
        ``key`` and minimum ``hops`` of every reachable row, including the seed rows.

    Paths may be of any length and may contain cycles. Traversal starts breadth-first, processing
    only the rows reached, while its total cost is below that of a pass over all links. It then
    switches to pointer doubling, so a path of n rows takes about log2(n) passes.
    """
    start = col(key).alias("start")
    links_df = table_df.select(start, col(fk).alias("end")).filter("start <> end")
    with staging(table_df.sparkSession) as stage:
        visited_df, frontier_df = _traverse_stepwise(
            stage(seed_df.select(start, "hops")), links_df, stage
        )
        if frontier_df is not None:
            visited_df = visited_df.unionByName(
                _traverse_by_doubling(frontier_df, links_df, stage)
            )
        min_hops_df = visited_df.groupBy(col("start").alias(key)).agg(
            F.min("hops").alias("hops")
        )
        # Drop dangling references: a link may point to a deleted row, which ends the path.
        existing_df = KeyFilter.measure(visited_df.select("start")).candidates(
            table_df.select(key), [key]
        )
        return materialize(existing_df.join(min_hops_df, key))


def _traverse_stepwise(
    frontier_df: DataFrame, links_df: DataFrame, stage: Stage
) -> tuple[DataFrame, DataFrame | None]:
    """Traverse breadth-first, returning all hop updates and the remaining frontier (None if done)."""
    visited_df = frontier_df
    n_links = links_df.count()
    budget = n_links
    while (key_filter := KeyFilter.measure(frontier_df.select("start"))).count:
        budget -= n_links / _SCANS_PER_PASS + key_filter.count / _MOVES_PER_PASS
        if budget < 0:
            return visited_df, frontier_df
        expanded_df = key_filter.candidates(links_df).join(
            key_filter.hinted(frontier_df), "start"
        )
        frontier_df = stage(
            _merge_min_hops(visited_df, expanded_df, 1)
            .filter("improved")
            .drop("improved")
        )
        visited_df = visited_df.unionByName(frontier_df)
    return visited_df, None


def _traverse_by_doubling(
    visited_df: DataFrame, links_df: DataFrame, stage: Stage
) -> DataFrame:
    """Traverse by pointer doubling. Each pass finds the shortest paths under ``2 * stride`` links."""
    for stride in (2**exponent for exponent in count()):
        visited_df = stage(
            _merge_min_hops(visited_df, visited_df.join(links_df, "start"), stride)
        )
        if visited_df.filter("improved").isEmpty():
            return visited_df.drop("improved")
        links_df = stage(compose_links(links_df, visited_df))


def _merge_min_hops(
    visited_df: DataFrame, expanded_df: DataFrame, stride: int
) -> DataFrame:
    """Return the minimum hops per row over known and new paths, with an ``improved`` flag."""
    new_hops_df = expanded_df.selectExpr("end AS start", f"hops + {stride} AS found")
    return (
        visited_df.selectExpr("start", "hops AS known")
        .unionByName(new_hops_df, allowMissingColumns=True)
        .groupBy("start")
        .agg(F.min("known").alias("known"), F.min("found").alias("found"))
        .selectExpr(
            "start",
            "least(known, found) AS hops",
            "NOT (least(known, found) <=> known) AS improved",
        )
    )


def compose_links(links_df: DataFrame, visited_df: DataFrame) -> DataFrame:
    """Self-join links into two-hop links, starting from visited rows or rows with an incoming link.

    Adaptive query execution handles the skew from rows with very many incoming links.
    """
    reachable_df = visited_df.select("start").union(links_df.select("end")).distinct()
    first_hop_df = links_df.join(reachable_df, "start", "left_semi").selectExpr(
        "start", "end AS middle"
    )
    second_hop_df = links_df.selectExpr("start AS middle", "end")
    return (
        first_hop_df.join(second_hop_df, "middle")
        .filter("start <> end")
        .select("start", "end")
    )
