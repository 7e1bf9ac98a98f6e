"""Summaries of the audit log: ``table_name``, ``key_value`` and ``date_created`` per loaded row.

A load is the set of rows with the same ``table_name`` and ``date_created``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    row_number,
)

# 2**14 buckets give the HyperLogLog sketch of distinct keys a standard error of 0.8%.
_SKETCH_LOG2_BUCKETS = 14


def summarize_load_volumes(audit: DataFrame) -> DataFrame:
    """Return each load's row count, key range, and distinct counts of new and reloaded keys."""
    loads = audit.selectExpr("table_name", "date_created AS loaded_at", "key_value")
    totals = loads.groupBy("table_name", "loaded_at").agg(
        count("*").alias("n_rows"),
        count_distinct("key_value").alias("n_keys"),
        F.min("key_value").alias("min_key"),
        F.max("key_value").alias("max_key"),
    )
    first_load_counts = (
        loads.groupBy("table_name", "key_value")
        .agg(F.min("loaded_at").alias("loaded_at"))
        .groupBy("table_name", "loaded_at")
        .agg(count("key_value").alias("firsts"))
    )
    return totals.join(
        first_load_counts, ["table_name", "loaded_at"], "left"
    ).selectExpr(
        "table_name",
        "loaded_at",
        "n_rows",
        "zeroifnull(firsts) AS n_first",
        "n_keys - zeroifnull(firsts) AS n_reloaded",
        "min_key",
        "max_key",
    )


def find_most_reloaded_keys(audit: DataFrame, top_n: int) -> DataFrame:
    """Return each table's ``top_n`` keys by load count, breaking ties by ascending key.

    Spark applies the rank limit in every task before the shuffle, so no task sees a whole table.
    """
    key_stats = audit.groupBy("table_name", "key_value").agg(
        count_distinct("date_created").alias("n_loads"),
        F.min("date_created").alias("first_loaded_at"),
        F.max("date_created").alias("last_loaded_at"),
    )
    rank_window = Window.partitionBy("table_name").orderBy(desc("n_loads"), "key_value")
    rank = row_number().over(rank_window).alias("place")
    return key_stats.select("table_name", rank, *key_stats.columns[1:]).filter(
        col("place") <= top_n
    )


def approx_keys_loaded(audit: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct key counts per table and day.

    Rows with a null ``loaded_on`` hold each table's totals. These are computed by merging the
    daily sketches, so the log is scanned only once.
    """
    daily = audit.groupBy(
        "table_name", col("date_created").cast("date").alias("loaded_on")
    ).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("key_value", _SKETCH_LOG2_BUCKETS).alias("keys"),
    )
    grouping_sets = [["table_name", "loaded_on"], ["table_name"]]
    return daily.groupingSets(grouping_sets, "table_name", "loaded_on").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("keys")).alias("approx_keys"),
    )
