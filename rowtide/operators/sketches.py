"""Approximate quantiles and frequent values over full tables, using fixed-size sketches.

A global aggregate would send every scan task's sketch to a single final task. That is
hundreds of gigabytes for a very large table, so sketches are merged in two stages instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from rowtide.functions.columns import quoted

# Maximum number of groups in the partial aggregation. The final aggregation merges them.
_MERGE_GROUPS = 512

# Size of the KLL quantile sketch. Its rank error is about 0.04% of the row count.
_QUANTILE_SKETCH_SIZE = 8192

# Number of counters in the top-k sketch. Its count error is at most about 0.03% of the row count.
_MAX_TRACKED_VALUES = 10_000


def quantiles(df: DataFrame, value: Column, ranks: Sequence[float]) -> DataFrame:
    """Return one row with the approximate ``quantiles`` and ``n_rows`` of an integer column.

    The result is empty if all values are null. The sketch stores 64-bit integers, so every
    quantile is an actual input value.
    """
    values_df = df.select(value.cast("long").alias("value")).filter("value IS NOT NULL")
    sketch_df = _aggregate_in_two_stages(
        values_df,
        [
            f"kll_sketch_agg_bigint(value, {_QUANTILE_SKETCH_SIZE}) AS sketch",
            "count(*) AS n",
        ],
        ["kll_merge_agg_bigint(sketch) AS sketch", "sum(n) AS n_rows"],
    )
    ranks_sql = ", ".join(f"{rank}D" for rank in ranks)
    quantiles_expr = (
        f"kll_sketch_get_quantile_bigint(sketch, array({ranks_sql})) AS quantiles"
    )
    return sketch_df.selectExpr(quantiles_expr, "n_rows")


def find_frequent_values(df: DataFrame, columns: Sequence[str], most: int) -> DataFrame:
    """Return the top ``most`` non-null values by frequency per ``column_name``, in a single scan.

    Each row has the ``value``, its ``approx_rows`` and the column's exact non-null count,
    ``n_values``.
    """
    partial_exprs = []
    merge_exprs = []
    result_structs = []
    for i, column in enumerate(columns):
        name = quoted(column)
        sketch = f"approx_top_k_accumulate({name}, {_MAX_TRACKED_VALUES})"
        partial_exprs += [
            f"{sketch} FILTER (WHERE {name} IS NOT NULL) AS s{i}",
            f"count({name}) AS n{i}",
        ]
        merge_exprs += [
            f"approx_top_k_combine(s{i}, {_MAX_TRACKED_VALUES}) AS s{i}",
            f"sum(n{i}) AS n{i}",
        ]
        top_k = expr(f"approx_top_k_estimate(s{i}, {most:d}) AS top")
        n_values = col(f"n{i}").alias("n_values")
        result_structs.append(struct(lit(column).alias("column_name"), n_values, top_k))
    return (
        _aggregate_in_two_stages(df, partial_exprs, merge_exprs)
        .select(inline(array(*result_structs)))
        .selectExpr("column_name", "n_values", "inline(top) AS (value, approx_rows)")
    )


def _aggregate_in_two_stages(
    df: DataFrame, partial_exprs: Sequence[str], merge_exprs: Sequence[str]
) -> DataFrame:
    """Aggregate by partition group, then merge the partial results. Empty input returns no rows."""
    grouped = df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
    partial_df = grouped.agg(*map(expr, partial_exprs))
    return partial_df.groupBy(lit(True).alias("_all")).agg(*map(expr, merge_exprs))
