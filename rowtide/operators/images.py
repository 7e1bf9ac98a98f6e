"""Compaction, history and replay reporting for an append-only log of row images.

Delivery is at least once and can be late, so the log may contain duplicates and out-of-order
versions. A null version sorts lowest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from rowtide.functions.columns import differing_fields
from rowtide.operators.merge import latest_images
from rowtide.operators.ordered import (
    OrderedGroups,
    aggregate_preceding,
    next_row,
    previous_row,
)


@dataclass(frozen=True)
class ImageLogSpec:
    """The columns that identify a row image. Rows that match on all three are duplicates."""

    key: str
    version: str
    landed: str

    @property
    def order(self) -> list[str]:
        """The columns that order a key's images from oldest to latest."""
        return [self.version, self.landed]


def compact_latest(images: DataFrame, spec: ImageLogSpec) -> DataFrame:
    """Return the latest image per key, with the number of discarded images as ``n_dropped``."""
    return latest_images(
        images, spec.key, spec.order, [(count("*") - 1).alias("n_dropped")]
    )


def build_row_history(images: DataFrame, spec: ImageLogSpec) -> DataFrame:
    """Return one row per key and version, using the first image delivered for that version.

    Adds ``version_no``, ``next_version``, ``first_landed_at`` and ``changed_columns``, which
    lists the columns that differ from the previous version and is null for the first version.
    """
    payload = [
        c for c in images.columns if c not in (spec.key, spec.version, spec.landed)
    ]
    by_key = OrderedGroups.cut_hot(images, [spec.key], [spec.version])
    versions = (
        by_key.gathered(images)
        .groupBy(spec.key, spec.version)
        .agg(
            F.min(spec.landed).alias("first_landed_at"),
            min_by(struct(*payload), spec.landed).alias("image"),
        )
        .select(spec.key, spec.version, "first_landed_at", "image.*")
    )
    annotated = by_key.annotate(
        versions,
        _n_before=aggregate_preceding(F.sum, lit(1)),
        _before=previous_row(*payload),
        _after=next_row(spec.version),
    )
    changed_columns = differing_fields(struct(*payload), col("_before"), payload)
    return annotated.select(
        spec.key,
        (zeroifnull("_n_before") + 1).cast("int").alias("version_no"),
        spec.version,
        col("_after")[spec.version].alias("next_version"),
        "first_landed_at",
        *payload,
        when(isnotnull("_before"), changed_columns).alias("changed_columns"),
    )


def build_replay_report(images: DataFrame, spec: ImageLogSpec) -> DataFrame:
    """Count each delivery's duplicates and classify its other rows against earlier deliveries.

    A row is ``first`` if its key has not been delivered before. Otherwise it is ``newer``,
    ``replayed`` or ``stale``, depending on how its version compares with the highest seen so far.
    """
    by_key = OrderedGroups.cut_hot(images, [spec.key], [spec.landed, spec.version])
    grouped = by_key.gathered(images).groupBy(spec.key, spec.landed, spec.version)
    deduped = grouped.agg(count("*").alias("copies"))
    # Wrapping the version in a struct makes null comparable and lowest. Preceding rows include
    # those from the same delivery, but their lower versions cannot affect the classification.
    version = struct(spec.version)
    annotated = by_key.annotate(
        deduped,
        highest=aggregate_preceding(F.max, version),
        since=aggregate_preceding(F.min, col(spec.landed)),
    )
    seen_before = col("since") < col(spec.landed)
    max_version = col("highest")
    return annotated.groupBy(spec.landed).agg(
        F.sum("copies").alias("n_rows"),
        (F.sum("copies") - count("*")).alias("n_repeats"),
        (count("*") - count_if(seen_before)).alias("n_first"),
        count_if(seen_before & (version > max_version)).alias("n_newer"),
        count_if(seen_before & (version == max_version)).alias("n_replayed"),
        count_if(seen_before & (version < max_version)).alias("n_stale"),
    )
