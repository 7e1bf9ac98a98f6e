"""Partition similarity join candidates into tasks of bounded size.

Candidate pairs are never materialised, since a bucket of near-duplicates has too many. Instead,
nodes are grouped into *cells* by the minimum node id in their neighbourhood, and large cells are
split into *blocks*. A *tile* is one task: all pairs between its ``low`` and ``high`` blocks, or
within the block if they are the same. A layout has one row per node, with an array of ``tiles``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    col,
    collect_set,
    count,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from rowtide.llm.cluster import with_group_aggregates
from rowtide.store.folders import Stage

# Minimum weight of a node, in n-grams, when sizing blocks. This bounds the pairs per tile.
_MIN_NODE_WEIGHT = 400

# One in this many nodes of a cell's first block is replicated to its other blocks to connect them.
_PANEL_PARTS = 8

_NODE_COLUMNS = ("node", "text_hash", "copies")


def assign_cells(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each candidate a ``weight`` and ``cell``, the minimum node within two bucket hops."""
    bucket_cells = with_group_aggregates(
        buckets, "bucket", "node", cell=(F.min, "first")
    )
    cells = (
        bucket_cells.groupBy("node")
        .agg(F.min("cell").alias("cell"))
        .join(nodes, "node")
    )
    weight = greatest("n_grams", lit(_MIN_NODE_WEIGHT))
    return cells.select(
        *_NODE_COLUMNS, weight.alias("weight"), "cell", lit(False).alias("settled")
    )


def split_settled_cells(cells: DataFrame, components: DataFrame) -> DataFrame:
    """Move nodes sharing a ``root`` into a ``settled`` cell that needs no internal comparisons."""
    is_settled = col("root").isNotNull()
    cell = when(is_settled, xxhash64("root")).otherwise(col("cell"))
    return cells.join(components.select("node", "root"), "node", "left").select(
        *_NODE_COLUMNS, "weight", cell.alias("cell"), is_settled.alias("settled")
    )


def assign_blocks(cells: DataFrame, block_weight: int) -> DataFrame:
    """Add each cell's block count as ``blocks`` and its minimum node id as ``pivot``."""
    aggregates = {
        "load": (F.sum, "weight"),
        "size": (F.sum, lit(1)),
        "pivot": (F.min, "node"),
    }
    with_cell_stats = with_group_aggregates(cells, "cell", "node", **aggregates)
    n_blocks = least(ceil(col("load") / block_weight), "size")
    return with_cell_stats.withColumn("blocks", n_blocks).drop("load", "size")


def candidate_tiles(buckets: DataFrame, cells: DataFrame, stage: Stage) -> DataFrame:
    """Build tiles that cover each unresolved pair sharing a bucket or cell exactly once."""
    node_cells = cells.select("node", struct("cell", "blocks").alias("partner"))
    bucket_cells = (
        buckets.join(node_cells, "node").select("bucket", "partner").distinct()
    )
    multi_cell_buckets = bucket_cells.withColumn(
        "n", count("*").over(Window.partitionBy("bucket"))
    ).filter("n > 1")
    candidate_cells = (
        buckets.join(stage(multi_cell_buckets), "bucket")
        .select("node", "partner")
        .union(node_cells)
    )
    partners = candidate_cells.groupBy("node").agg(
        collect_set("partner").alias("partners")
    )

    block_id = _node_block_id()

    def build_partner_tiles(partner: Column) -> Column:
        return transform(
            _all_block_ids(partner["cell"], partner["blocks"]),
            lambda other_id: _tile_struct(
                least(block_id, other_id),
                greatest(block_id, other_id),
                block_id > other_id,
            ),
        )

    pending_partners = F.filter(
        "partners", lambda p: ~col("settled") | (p["cell"] != col("cell"))
    )
    pending_nodes = cells.join(partners, "node").filter(size(pending_partners) > 0)
    return pending_nodes.select(
        *_NODE_COLUMNS,
        flatten(transform(pending_partners, build_partner_tiles)).alias("tiles"),
    )


def build_pivot_tiles(cells: DataFrame) -> DataFrame:
    """Build one tile per block, comparing its nodes only with the cell's pivot."""
    is_pivot = col("node") == col("pivot")
    tiles = transform(
        _target_block_ids(is_pivot),
        lambda block_id: _tile_struct(block_id, bitwise_not(block_id), ~is_pivot),
    )
    return cells.select(*_NODE_COLUMNS, tiles.alias("tiles"))


def build_panel_tiles(cells: DataFrame) -> DataFrame:
    """Build one tile per block, covering all pairs among its nodes and the cell's panel.

    The panel is the pivot plus a sample of nodes, replicated to every block of the cell.
    """
    is_sampled = pmod(xxhash64("node"), col("blocks") * _PANEL_PARTS) == 0
    in_panel = is_sampled | (col("node") == col("pivot"))
    tiles = transform(
        _target_block_ids(in_panel),
        lambda block_id: _tile_struct(block_id, block_id, lit(False)),
    )
    return cells.select(*_NODE_COLUMNS, tiles.alias("tiles"))


def _target_block_ids(replicate: Column) -> Column:
    """Return all of the cell's block ids if ``replicate`` is true, otherwise only the node's."""
    block_ids = _all_block_ids(col("cell"), col("blocks"))
    return when(replicate, block_ids).otherwise(array(_node_block_id()))


def _node_block_id() -> Column:
    return xxhash64("cell", pmod(xxhash64("node"), "blocks"))


def _all_block_ids(cell: Column, n_blocks: Column) -> Column:
    return transform(
        sequence(lit(0).cast("long"), n_blocks - 1), lambda n: xxhash64(cell, n)
    )


def _tile_struct(low: Column, high: Column, in_high: Column) -> Column:
    return struct(low.alias("low"), high.alias("high"), in_high.alias("in_high"))
