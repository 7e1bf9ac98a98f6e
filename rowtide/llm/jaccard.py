"""A Jaccard similarity self-join on word n-gram sets, using MinHash LSH.

1. Documents with identical n-gram sets collapse into one *node*, identified by their smallest id.
2. Nodes are shuffled by band hash. Two nodes that share a bucket form a candidate pair.
3. Candidates are grouped into cells, then split into blocks and tiles; see :mod:`rowtide.llm.tiles`.
4. One pass over the cells with many blocks finds large *settled* groups, whose internal pairs need
   no comparison. By the triangle inequality for Jaccard distance, all nodes within half the maximum
   distance of a pivot are linked to each other. If only clusters are needed, any connected group
   qualifies.
5. A task verifies a tile's pairs against their full n-gram sets. Every remaining candidate pair is
   in exactly one tile, so each link is counted once. Tasks emit only counts and one edge per node.

Memory use is bounded by the tile size. The cost of a cell is proportional to its size times its
number of unsettled nodes, and that work is distributed across its tiles.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rowtide.llm import arrays, shingles, tiles
from rowtide.llm.cluster import (
    max_output_files,
    get_shuffle_partitions,
    side_tables,
    unique_column_name,
    with_group_aggregates,
    with_text_columns,
)
from rowtide.llm.components import connected_components
from rowtide.operators.keys import KeyFilter
from rowtide.store.folders import Stage, materialize, staged

# Up to this many blocks, verifying all of a cell's tiles is cheaper than finding settled groups.
_SMALL_BUCKET_BLOCKS = 4


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for the Jaccard similarity join.

    Attributes:
        words: Number of words per n-gram. Case and punctuation matter; whitespace type does not.
        threshold: Minimum Jaccard similarity for two documents to be linked.
        recall: Minimum probability that a pair exactly at the threshold becomes a candidate.
            Recall is much higher for more similar pairs.
        max_hashes: Maximum signature length allowed to reach the target recall.
        block_grams: Number of n-grams per block. A task needs about 150 bytes per n-gram.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 256
    block_grams: int = 400_000
    seed: int = 0

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def banding(self) -> shingles.LshBanding:
        """The LSH band and row counts that achieve the target recall."""
        return shingles.LshBanding.choose(self.threshold, self.recall, self.max_hashes)

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so that a pair exactly at the threshold is linked."""
        return Fraction(self.threshold).limit_denominator(10**6)


def jaccard_join(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id`` and ``n_links`` per document.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact
    duplicates. ``class_id`` is the smallest id in the document's connected component. Texts shorter
    than one n-gram are compared whole, and texts that are null or contain no words have no links.
    Rows with the same id count as one document, using the text with the smallest hash. Rows with a
    null id are dropped, and other columns are ignored.
    """
    return _cluster_documents(docs, join, count_links=True).drop("text_hash", "rows")


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep one row for the smallest ``doc_id`` in each cluster, plus all rows with a null id."""
    clusters = _cluster_documents(docs, join, count_links=False)
    duplicate_ids = clusters.filter("doc_id != class_id or rows > 1").select("doc_id")
    unique_docs = KeyFilter.measure(duplicate_ids).others(docs)

    key_cols = ["doc_id", unique_column_name(docs, "text_hash")]
    repeated_keys = clusters.filter("doc_id = class_id and rows > 1").select(
        "doc_id", "text_hash"
    )
    if not (repeated_keys := KeyFilter.measure(repeated_keys.toDF(*key_cols))).count:
        return unique_docs
    repeated_docs = repeated_keys.matching(
        docs.withColumn(key_cols[1], xxhash64("text"))
    )
    return unique_docs.union(repeated_docs.dropDuplicates(key_cols).drop(key_cols[1]))


def _cluster_documents(
    docs: DataFrame, join: JaccardJoin, count_links: bool
) -> DataFrame:
    texts = docs.filter("doc_id is not null").select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    signature_fn = partial(_compute_signatures, join=join, banding=join.banding)
    signatures = with_text_columns(
        texts, signature_fn, "set_hash binary, n_grams long, bands array<long>"
    )
    with staged(signatures.drop("text")) as signatures, side_tables(docs) as stage:
        members = stage(_group_identical_sets(signatures))
        verified_links = _CandidateVerifier(texts, join, stage, count_links).links(
            members.filter("doc_id = node")
        )
        clusters = members.join(
            stage(_aggregate_links(verified_links, stage)), "node", "left"
        ).select(
            "doc_id",
            coalesce("class_id", "node").alias("class_id"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            "text_hash",
            "rows",
        )
        clusters = clusters if count_links else clusters.drop("n_links")
        return materialize(clusters.coalesce(max_output_files(docs)))


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidate pairs, producing rows of a ``node``, a connected ``root`` and a partial
    ``links`` count. The partial counts sum to the node's total only if ``count_links`` is set.
    """

    texts: DataFrame
    join: JaccardJoin
    stage: Stage
    count_links: bool

    def links(self, nodes: DataFrame) -> DataFrame:
        """Return the verified links for all candidate pairs among the given nodes."""
        buckets = self.stage(_find_candidate_buckets(nodes))
        cells = self._in_blocks(tiles.assign_cells(buckets, nodes))
        large_cells = cells.filter(col("blocks") > _SMALL_BUCKET_BLOCKS)
        if not large_cells.count():
            return self._between_candidates(buckets, cells)
        settled_links = self._settle(large_cells)
        # Put the parts of a split cell in one bucket so that all pairs across them are verified.
        cell_buckets = large_cells.select("node", xxhash64("cell"))
        buckets = buckets.select("node", "bucket").union(cell_buckets)
        cells = self._in_blocks(tiles.split_settled_cells(cells, settled_links))
        return settled_links.union(self._between_candidates(buckets, cells))

    def _settle(self, cells: DataFrame) -> DataFrame:
        """Return the links within groups that exceed one block and need no pairwise comparison."""
        threshold = self.join.exact_threshold
        if self.count_links:
            near_pivot = self._in_tiles(
                tiles.build_pivot_tiles(cells), (1 + threshold) / 2
            )
            groups = near_pivot.select("node", "root").distinct()
        else:
            components = _aggregate_links(
                self._in_tiles(tiles.build_panel_tiles(cells), threshold), self.stage
            )
            groups = components.select("node", col("class_id").alias("root"))
        members = self.stage(
            groups.join(cells.select("node", "copies", "weight"), "node")
        )
        with_totals = with_group_aggregates(
            members, "root", "node", load=(F.sum, "weight"), documents=(F.sum, "copies")
        )
        large_groups = with_totals.filter(col("load") > self.join.block_grams)
        return self.stage(
            large_groups.selectExpr("node", "root", "documents - copies as links")
        )

    def _in_blocks(self, cells: DataFrame) -> DataFrame:
        return self.stage(tiles.assign_blocks(self.stage(cells), self.join.block_grams))

    def _between_candidates(self, buckets: DataFrame, cells: DataFrame) -> DataFrame:
        layout = tiles.candidate_tiles(buckets, cells, self.stage)
        return self._in_tiles(layout, self.join.exact_threshold)

    def _in_tiles(self, layout: DataFrame, threshold: Fraction) -> DataFrame:
        """Shuffle each node's text to its assigned tiles and verify the pairs in each tile."""
        layout = self.stage(layout)
        ngram_size = self.join.words
        return self.stage(
            KeyFilter.measure(layout.select("node"))
            .matching(self.texts.withColumnRenamed("doc_id", "node"))
            .join(layout, ["node", "text_hash"])
            .select("node", "copies", "text", inline("tiles"))
            .repartition(get_shuffle_partitions(layout.sparkSession), "low", "high")
            .groupBy("low", "high")
            .applyInArrow(
                lambda tile: _verify_tile(tile, ngram_size, threshold),
                "node long, root long, links long",
            )
        )


def _group_identical_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per document, with its node id and that node's document count."""
    fallback_key = col("doc_id").cast("string").cast("binary")
    set_hash = (
        when(col("n_grams") > 0, col("set_hash"))
        .otherwise(fallback_key)
        .alias("set_hash")
    )
    canonical_signature = F.min(
        struct("text_hash", set_hash, "n_grams", "bands")
    ).alias("chosen")
    deduplicated = signatures.groupBy("doc_id").agg(
        canonical_signature, count("*").alias("rows")
    )
    documents = deduplicated.select("doc_id", "chosen.*", "rows")
    return with_group_aggregates(
        documents, "set_hash", "doc_id", node=(F.min, "doc_id"), copies=(F.sum, lit(1))
    ).drop("set_hash")


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of LSH buckets that contain more than one node.

    ``first`` is the smallest node id across all of a member's buckets.
    """
    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    has_multiple_nodes = col("first") < col("last")
    candidates = with_group_aggregates(
        node_buckets,
        "bucket",
        "node",
        keep=has_multiple_nodes,
        first=(F.min, "node"),
        last=(F.max, "node"),
    )
    return candidates.drop("last").withColumn(
        "first", F.min("first").over(Window.partitionBy("node"))
    )


def _aggregate_links(verified_links: DataFrame, stage: Stage) -> DataFrame:
    """Sum each node's link counts and merge per-tile components into global clusters."""
    node_window = Window.partitionBy("node")
    root_edges = verified_links.select("root", F.min("root").over(node_window)).toDF(
        "node", "root"
    )
    clusters = connected_components(root_edges.filter("node > root"), stage).toDF(
        "root", "class_id"
    )
    totals = (
        verified_links.groupBy("node")
        .agg(F.min("root"), F.sum("links"))
        .toDF(*verified_links.columns)
    )
    return totals.join(clusters, "root", "left").select(
        "node", "links", coalesce("class_id", "root").alias("class_id")
    )


def _compute_signatures(
    texts: pa.Array, join: JaccardJoin, banding: shingles.LshBanding
) -> list[pa.Array]:
    """Return the digest, size and LSH band hashes of each text's n-gram set."""
    digests, counts, bands = [], [], []
    for chunk in arrays.iter_chunk_slices(texts, shingles.CHUNK_BYTES):
        ngrams, sizes = shingles.hash_word_ngrams(texts[chunk], join.words)
        ngram_sets = np.split(ngrams, np.cumsum(sizes[:-1]))
        digests += [hashlib.sha256(ngram_set).digest()[:16] for ngram_set in ngram_sets]
        counts.append(sizes)
        bands.append(
            shingles.compute_band_hashes(ngrams, sizes, banding, join.seed).ravel()
        )
    counts = np.concatenate(counts)
    offsets = arrays.lengths_to_offsets((counts > 0) * banding.bands).astype(np.int32)
    bands = pa.ListArray.from_arrays(offsets, np.concatenate(bands).view(np.int64))
    return [pa.array(digests, pa.binary()), pa.array(counts), bands]


def _verify_tile(tile: pa.Table, ngram_size: int, threshold: Fraction) -> pa.Table:
    """Return each linked node in a tile with its component's smallest node and its link count."""
    _, unique_idx = np.unique(tile["node"].to_numpy(), return_index=True)
    in_high = tile["in_high"].to_numpy()[unique_idx]
    tile = tile.take(unique_idx[np.argsort(in_high, kind="stable")])
    num_nodes = len(unique_idx)
    left = slice(0, num_nodes - int(in_high.sum()))
    right = left if tile["low"][0] == tile["high"][0] else slice(left.stop, num_nodes)

    ngrams, sizes = shingles.hash_word_ngrams(tile["text"], ngram_size)
    intersection_sizes = shingles.count_shared_ngrams(ngrams, sizes, left, right)
    # Sets of sizes a and b are linked if intersection / (a + b - intersection) >= p / q.
    p, q = threshold.as_integer_ratio()
    adjacency = np.zeros((num_nodes, num_nodes), bool)
    for row, counts in enumerate(intersection_sizes):
        adjacency[row, right] = counts * np.int64(p + q) >= p * (
            sizes[row] + sizes[right]
        )
    np.fill_diagonal(adjacency, False)
    adjacency |= adjacency.T

    nodes = tile["node"].to_numpy()
    roots = np.full(num_nodes, -1)
    linked_idx = np.flatnonzero(adjacency.any(axis=1))
    for start in linked_idx[np.argsort(nodes[linked_idx])]:
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    link_counts = np.einsum("ij,j->i", adjacency, tile["copies"].to_numpy())
    return pa.table(
        {
            "node": nodes[linked_idx],
            "root": nodes[roots[linked_idx]],
            "links": link_counts[linked_idx],
        }
    )
