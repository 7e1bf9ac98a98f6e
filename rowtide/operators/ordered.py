"""Window functions over ordered groups that stay parallel under data skew.

A plain window sends each group to one task. Here a large group is split into slices at quantiles
of its sort key. Each slice is aggregated to one summary row, and a window over the summaries
computes the values carried in from other slices. These are added as one padding row at each end
of the slice, so running the window function per slice gives the same result as per group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampNTZType

from rowtide.functions.times import EPOCH, timestamp, whole_seconds_between
from rowtide.operators.sketches import quantiles

Aggregate = Callable[[str], Column]

# Groups with at most this many rows are not worth splitting.
MIN_HOT_ROWS = 20_000

# Per shuffle partition: the number of slices, and of hash buckets used to estimate group sizes.
SLICES_PER_PARTITION = 4
CELLS_PER_PARTITION = 8


@dataclass(frozen=True)
class WindowLookup:
    """A lag, a lead, or an aggregate over all preceding or following rows."""

    value: Column
    aggregate: Aggregate | None
    looks_back: bool

    def over(
        self, name: str, asc_window: WindowSpec, desc_window: WindowSpec, reverse: bool
    ) -> Column:
        """Build the window expression for this lookup over the column ``name``.

        Lag and lead work in either sort direction, so ``reverse`` selects the one that avoids an
        extra sort.
        """
        if self.aggregate is None:
            offset_fn = lead if self.looks_back == reverse else lag
            return offset_fn(name).over(desc_window if reverse else asc_window)
        # Growing frames take linear time and shrinking frames quadratic, so reverse the sort to
        # aggregate following rows.
        window = asc_window if self.looks_back else desc_window
        return self.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def summary(self, name: str, order: Sequence[str]) -> Column:
        """Build the aggregate expression that reduces a slice to a single value."""
        if self.aggregate is None:
            return (max_by if self.looks_back else min_by)(name, struct(*order))
        return self.aggregate(name)


def previous_row(*columns: str) -> WindowLookup:
    """Look up ``columns`` of the previous row as a struct; null for a group's first row."""
    return WindowLookup(struct(*columns), None, looks_back=True)


def next_row(*columns: str) -> WindowLookup:
    """Look up ``columns`` of the next row as a struct; null for a group's last row."""
    return WindowLookup(struct(*columns), None, looks_back=False)


def aggregate_preceding(aggregate: Aggregate, value: Column) -> WindowLookup:
    """Apply ``F.min``, ``F.max`` or ``F.sum`` over all preceding rows; null if there are none."""
    return WindowLookup(value, aggregate, looks_back=True)


def aggregate_following(aggregate: Aggregate, value: Column) -> WindowLookup:
    """Apply ``F.min``, ``F.max`` or ``F.sum`` over all following rows; null if there are none."""
    return WindowLookup(value, aggregate, looks_back=False)


@dataclass(frozen=True)
class OrderedGroups:
    """Window partitioning and ordering, with split points for large groups.

    Split points affect only load balancing, never the results. They can therefore be computed
    from any similarly distributed data, such as the same table before deduplication.

    Attributes:
        by: Grouping columns.
        order: Columns that sort a group without ties. The first is numeric or a timestamp.
        cuts: Values of the first sort column at which a new slice begins.
        is_hot: Predicate selecting the rows of groups to split. By default all groups are split.
    """

    by: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[float] = ()
    is_hot: Column | None = None

    @classmethod
    def cut_all(
        cls,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        is_hot: Column | None = None,
    ) -> OrderedGroups:
        """Split all groups, or those matching ``is_hot``, without checking their sizes."""
        num_slices = SLICES_PER_PARTITION * _get_shuffle_partitions(rows)
        ranks = [i / num_slices for i in range(1, num_slices)]
        hot_rows = rows if is_hot is None else rows.filter(is_hot)
        quantile_rows = quantiles(
            hot_rows, _to_numeric_position(rows, order[0]), ranks
        ).collect()
        return cls(
            by,
            order,
            sorted({float(q) for row in quantile_rows for q in row.quantiles}),
            is_hot,
        )

    @classmethod
    def cut_hot(
        cls, rows: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Split only the groups that are larger than an average shuffle partition.

        Sizes are estimated with a fixed number of hash buckets, regardless of group cardinality.
        """
        num_partitions = _get_shuffle_partitions(rows)
        bucket = pmod(xxhash64(*by), lit(CELLS_PER_PARTITION * num_partitions))
        bucket_sizes = dict(rows.groupBy(bucket).count().collect())
        threshold = max(MIN_HOT_ROWS, sum(bucket_sizes.values()) // num_partitions)
        hot_buckets = [
            bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
        ]
        return (
            cls.cut_all(rows, by, order, bucket.isin(hot_buckets))
            if hot_buckets
            else cls(by, order)
        )

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition by group so that deduplication and annotation share one shuffle.

        If a group is hot, rows are returned unchanged so they are deduplicated before the shuffle.
        """
        return (
            rows if self.cuts or self.is_hot is not None else rows.repartition(*self.by)
        )

    def annotate(self, rows: DataFrame, **lookups: WindowLookup) -> DataFrame:
        """Add one column per lookup, named after its keyword argument."""
        reverse = any(
            lookup.aggregate and not lookup.looks_back for lookup in lookups.values()
        )

        def build_window_columns(
            by: Sequence[str], order: Sequence[str]
        ) -> dict[str, Column]:
            window = Window.partitionBy(*by)
            window_specs = window.orderBy(*order), window.orderBy(*map(desc, order))
            return {
                n: lookup.over(n, *window_specs, reverse)
                for n, lookup in lookups.items()
            }

        rows = rows.withColumns(
            {name: lookup.value for name, lookup in lookups.items()}
        )
        if not self.cuts:
            return rows.withColumns(build_window_columns(self.by, self.order))

        sliced = with_bucket(
            rows, _to_numeric_position(rows, self.order[0]), self.cuts, "_slice"
        )
        if self.is_hot is not None:
            sliced = sliced.withColumn("_slice", when(self.is_hot, col("_slice")))
        padding = (
            sliced.filter("_slice IS NOT NULL")
            .groupBy(*self.by, "_slice")
            .agg(
                *(
                    lookup.summary(n, self.order).alias(n)
                    for n, lookup in lookups.items()
                )
            )
            .withColumns(build_window_columns(self.by, ["_slice"]))
            .withColumn("_side", explode(expr("array(-1, 1)")))
        )
        return (
            sliced.withColumn("_side", lit(0))
            .unionByName(padding, allowMissingColumns=True)
            .repartition(*self.by, "_slice")
            .withColumns(
                build_window_columns([*self.by, "_slice"], ["_side", *self.order])
            )
            .filter("_side = 0")
            .drop("_slice", "_side")
        )


def with_bucket(
    rows: DataFrame, position: Column, splits: Sequence[float], name: str
) -> DataFrame:
    """Add a bucket index: the number of split points at or below ``position``.

    Uses binary search. Nulls go to bucket 0.
    """
    if not splits:
        return rows.withColumn(name, lit(0))
    with_position = rows.withColumn(
        "_position", coalesce(position.cast("double"), lit(-math.inf))
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="_position", outputCol=name
    )
    return (
        bucketizer.transform(with_position)
        .withColumn(name, col(name).cast("int"))
        .drop("_position")
    )


def _to_numeric_position(rows: DataFrame, column: str) -> Column:
    """Return an order-preserving number: epoch seconds for TIMESTAMP_NTZ, else the column as is."""
    if isinstance(rows.schema[column].dataType, TimestampNTZType):
        return whole_seconds_between(timestamp(EPOCH), col(column))
    return col(column)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
