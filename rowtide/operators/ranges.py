"""Forward as-of join from each row to the milestones at or after its key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lead,
    lit,
    sequence,
)

from rowtide.operators.frames import union_all
from rowtide.operators.ordered import OrderedGroups, aggregate_following, with_bucket

# Limit on both the split points collected and the lookup rows broadcast.
MAX_LOOKUP_RESULTS = 200_000

# Bucketing compares doubles, which represent integers exactly below this limit.
_MAX_EXACT_DOUBLE_INT = 2**53


def least_ahead(
    rows: DataFrame, milestones: DataFrame, max_answers: int = MAX_LOOKUP_RESULTS
) -> DataFrame:
    """Add to each row the minimum value among its group's milestones at or after its key.

    Args:
        milestones: Three columns: group, integer key and value, with keys unique per group.
            ``rows`` has the first two, also with unique keys, and receives the third.

    A small milestone set is broadcast as a lookup table of key buckets, so the rows are not
    shuffled. Above ``max_answers``, rows and milestones are sorted together in parallel slices.
    """
    group, key, value = milestones.columns
    boundaries = milestones.select(group, key).limit(max_answers + 1).collect()
    keys = sorted({row[key] for row in boundaries})
    lookup_size = len(keys) * len({row[group] for row in boundaries})
    if lookup_size > max_answers or any(abs(k) >= _MAX_EXACT_DOUBLE_INT for k in keys):
        return _lookup_by_sorting(rows, milestones)

    def add_bucket(df: DataFrame) -> DataFrame:
        return with_bucket(df, col(key), [k + 1 for k in keys], "_bucket")

    # Bucket n ends at the n-th key, inclusive. Each milestone covers its own bucket and all
    # buckets since the previous milestone in its group.
    desc_window = Window.partitionBy(group).orderBy(desc(key))
    first_bucket = coalesce(lead("_bucket").over(desc_window) + 1, lit(0))
    bucket_ranges = add_bucket(milestones).select(
        group,
        F.min(value).over(desc_window).alias(value),
        sequence(first_bucket, "_bucket").alias("_all"),
    )
    lookup = broadcast(
        bucket_ranges.select(group, value, explode("_all").alias("_bucket"))
    )
    return add_bucket(rows).join(lookup, [group, "_bucket"], "left").drop("_bucket")


def _lookup_by_sorting(rows: DataFrame, milestones: DataFrame) -> DataFrame:
    group, key, value = milestones.columns
    combined = union_all([rows, milestones.withColumn("_is_milestone", lit(True))])
    # Nulls sort first, so a row precedes a milestone with the same key.
    ordered_groups = OrderedGroups.cut_all(combined, [group], [key, "_is_milestone"])
    annotated = ordered_groups.annotate(
        combined, **{value: aggregate_following(F.min, col(value))}
    )
    return annotated.filter("_is_milestone IS NULL").drop("_is_milestone")
