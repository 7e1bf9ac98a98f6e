"""Connected components of a graph stored as an edge list DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, count, inline, least, lit

from rowtide.llm.cluster import with_group_aggregates
from rowtide.store.folders import Stage


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no output row.

    Input edges must point from a ``node`` to a smaller ``root``. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until every component is a star. The number of iterations is
    roughly logarithmic in the length of the longest path.
    """
    edges = stage(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        neighbors = edges.select(
            _explode_pairs(("node", "root"), ("root", "node"))
        ).toDF("node", "other")
        with_min_neighbor = with_group_aggregates(
            neighbors, "node", "other", least=(F.min, least("node", "other"))
        )
        large_star = (
            with_min_neighbor.filter("other > node")
            .select("other", "least")
            .toDF("node", "root")
        )
        with_min_root = with_group_aggregates(
            stage(large_star), "node", "root", least=(F.min, "root")
        )
        small_star = with_min_root.select(
            _explode_pairs(("node", "least"), ("root", "least"))
        ).toDF("node", "root")
        edges = stage(small_star.filter("node > root").distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(
        _explode_pairs(("node", lit(True)), ("root", lit(False)))
    ).toDF("end", "hangs")
    violation_flags = endpoints.groupBy("end").agg(
        (F.max("hangs") & (count("*") > 1)).alias("tangled")
    )
    return not violation_flags.agg(F.max("tangled")).first()[0]


def _explode_pairs(*pairs: tuple[Column | str, Column | str]) -> Column:
    """Explode the given column pairs into one row per pair."""
    return inline(arrays_zip(*(array(*columns) for columns in zip(*pairs))))
