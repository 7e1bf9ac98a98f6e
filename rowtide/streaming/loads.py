"""Streaming writers that keep a destination up to date.

All state lives in the destination. There is no state store to grow and no watermark, so
late-arriving rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode
from pyspark.sql.streaming import DataStreamWriter

from rowtide.operators.keys import KeyFilter, anti_join_keys
from rowtide.operators.merge import latest_images, merge_upsert
from rowtide.plans.loads import ExtractTargets, load_table
from rowtide.session import run_concurrently
from rowtide.sinks.base import Sink
from rowtide.spec import TableSpec
from rowtide.store.folders import staged
from rowtide.store.table import StoredTable
from rowtide.streaming.batches import for_each_batch


def stream_append(
    stream_df: DataFrame, table: TableSpec, sink: Sink, checkpoint: str
) -> DataStreamWriter:
    """Append each micro-batch to the table's destination.

    Delivery is exactly-once for stored tables and files, at-least-once for catalogs and databases.
    """
    return for_each_batch(stream_df, checkpoint, partial(load_table, sink, table))


def stream_upsert(
    changes_df: DataFrame,
    key: str,
    order: Sequence[str],
    replica: StoredTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Upsert the latest row image per key by ``order``, even if rows arrive out of order."""
    get_latest = partial(latest_images, key=key, order=order)
    return for_each_batch(
        changes_df,
        checkpoint,
        lambda batch_df, _: replica.fold(batch_df, [key], get_latest),
    )


def stream_drop_replays(
    changes_df: DataFrame, key: str, destination: StoredTable, checkpoint: str
) -> DataStreamWriter:
    """Append rows, deduplicating within each batch and against stored rows with matching keys."""

    def append_new_rows(batch_df: DataFrame, _: str) -> None:
        new_df = batch_df.distinct()
        if destination.version().parts:
            new_df = anti_join_keys(new_df, destination.look_up(batch_df.select(key)))
        destination.append(new_df)

    return for_each_batch(changes_df, checkpoint, append_new_rows)


def stream_related_changes(
    children_df: DataFrame,
    child_key: str,
    foreign_keys: Sequence[str],
    read_parents: Callable[[], DataFrame],
    key: str,
    destination: StoredTable,
    checkpoint: str,
) -> DataStreamWriter:
    """Upsert the current row of each parent referenced by any foreign key of an incoming child.

    The destination also stores ``last_<child_key>``, the largest child key seen for the parent.
    """
    last_child_col = f"last_{child_key}"

    def upsert_parents(batch_df: DataFrame, _: str) -> None:
        key_filter = KeyFilter.measure(batch_df.select(key))
        affected_df = key_filter.hinted(
            batch_df.groupBy(key).agg(F.max(child_key).alias(last_child_col))
        )
        # Stage the parents: the merge reads them several times and the source may keep changing.
        with staged(
            key_filter.candidates(read_parents()).join(affected_df, key)
        ) as parents_df:
            merge = partial(
                merge_upsert, changes=parents_df, key=key, only_rising=[last_child_col]
            )
            destination.upsert(parents_df, [key], merge)

    # Column pruning only reaches the scan if the projection is applied before foreachBatch.
    parent_refs_df = children_df.select(
        explode(array(*foreign_keys)).alias(key), child_key
    ).dropna(subset=key)
    return for_each_batch(parent_refs_df, checkpoint, upsert_parents)


def stream_quarantine(
    raw_df: DataFrame, targets: ExtractTargets, checkpoint: str
) -> DataStreamWriter:
    """Route each row to the typed or quarantine table. No error threshold stops the stream."""

    def route_batch(batch_df: DataFrame, load_id: str) -> None:
        outputs = zip((targets.typed, targets.quarantine), targets.split(batch_df))
        run_concurrently(
            batch_df.sparkSession,
            (partial(table.append, df, load_id) for table, df in outputs),
        )

    return for_each_batch(raw_df, checkpoint, route_batch)
