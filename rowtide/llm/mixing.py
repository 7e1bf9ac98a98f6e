"""Weighted source mixing with hierarchical token budgets.

Documents are grouped into the leaves of a tree such as domain, language, source. The token budget
is allocated top-down by weight. Budget that a node cannot fill is redistributed to its siblings
first, and only then to its parent's siblings. Each leaf samples its documents in seeded order,
over multiple epochs if needed, until it reaches its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from rowtide.functions.columns import any_of, quoted
from rowtide.llm.cluster import max_output_files, side_tables, unique_column_name
from rowtide.store.folders import Stage, materialize, staged

ANY = "*"

# An epoch is bucketed into slices by hash prefix. The slice containing the budget cutoff is split
# again by a longer prefix, so only the rows in the final slice need sorting.
_SLICE_BITS = (8, 16)


@dataclass(frozen=True)
class Mixture:
    """Configuration for sampling a corpus.

    Attributes:
        levels: The columns that define the hierarchy, from the top down. Values are compared as
            strings, and null is treated as a distinct value.
        weights: Each node's weight relative to its siblings, keyed by its path from the root.
            ``ANY`` is a wildcard, and the path with the fewest wildcards takes precedence.
        default_weight: The weight of nodes that match no path. Zero excludes a node.
        tokens: The token budget. Defaults to ``share`` of all tokens in the corpus.
        max_epochs: The maximum number of passes over a leaf's documents.
    """

    levels: Sequence[str] = ("domain", "lang", "source")
    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        settings = (self.default_weight, self.tokens or 0, self.share, self.max_epochs)
        if not all(value >= 0 for value in (*settings, *self.weights.values())):
            raise ValueError("weights, budgets and epochs cannot be negative")
        if not self.levels or not all(
            0 < len(path) <= len(self.levels) for path in self.weights
        ):
            raise ValueError(
                "a weight's path has one value for each level down to its node"
            )


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace. This is the default token count."""
    return regexp_count("text", lit(r"\S+"))


def mix(docs: DataFrame, mixture: Mixture, tokens: Column | None = None) -> DataFrame:
    """Return one row each time a document is sampled, adding a 0-based ``epoch`` and ``n_tokens``.

    Documents are never truncated, so a leaf includes the document that reaches its budget. Order
    within an epoch depends only on the seed, the epoch, ``doc_id`` and ``text``; rows that match on
    these are sampled together. Documents with no tokens, such as null texts, are never sampled. If
    the corpus cannot fill the budget, everything available is returned.

    Args:
        tokens: Each document's token count. Defaults to :func:`word_count`.
    """
    token_count = (word_count() if tokens is None else tokens).cast("long")
    path = array(*(col(quoted(level)).cast("string") for level in mixture.levels))
    doc_hash = xxhash64(lit(mixture.seed), "doc_id", "text")
    counts_df = docs.select(
        path.alias("path"), doc_hash.alias("id"), token_count.alias("tokens")
    )
    with staged(counts_df) as counts_df, side_tables(docs) as stage:
        counts_df = counts_df.filter("tokens > 0")
        supply_df = stage(
            counts_df.groupBy("path").agg(F.sum("tokens").alias("supply"))
        )
        leaves_df = stage(
            allocate_budgets(supply_df, mixture).selectExpr(
                "path", "budget div supply as epochs", "budget % supply as rest"
            )
        )
        plan_df = leaves_df.join(
            _find_epoch_cutoffs(counts_df, leaves_df, stage), "path", "left"
        )
        plan_df = materialize(plan_df.coalesce(max_output_files(docs)))

    leaf_col = unique_column_name(docs, "leaf")
    draws_col = unique_column_name(docs, "draws")
    leaf_plan = col(leaf_col)
    in_last_epoch = xxhash64(doc_hash, leaf_plan["epochs"]) <= leaf_plan["last_place"]
    return (
        docs.join(
            plan_df.select(struct("*").alias(leaf_col)), path == leaf_plan["path"]
        )
        .withColumn(
            draws_col, leaf_plan["epochs"] + when(in_last_epoch, 1).otherwise(0)
        )
        .filter(col(draws_col) > 0)
        .withColumn("n_tokens", token_count)
        .withColumn(
            "epoch", explode(when(col("n_tokens") > 0, _epoch_sequence(col(draws_col))))
        )
        .drop(leaf_col, draws_col)
    )


def allocate_budgets(supply_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``budget`` column, given each leaf's ``path`` and available tokens (``supply``)."""
    depths = range(1, len(mixture.levels) + 1)
    is_excluded = any_of(_node_weight(mixture, depth) == 0 for depth in depths)
    capacity = when(is_excluded, 0).otherwise(floor(col("supply") * mixture.max_epochs))

    def group_at_depth(depth: int):
        return supply_df.groupBy(F.slice("path", 1, depth).alias("path"))

    total_budget = F.round(F.sum("supply") * mixture.share)
    total_budget = coalesce(lit(mixture.tokens), total_budget.cast("long"))
    budgets_df = group_at_depth(0).agg(total_budget.alias("budget"))
    for depth in depths:
        children_df = (
            group_at_depth(depth)
            .agg(F.sum(capacity).alias("capacity"))
            .filter("capacity > 0")
        )
        children_df = children_df.withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": _node_weight(mixture, depth),
            }
        )
        budgets_df = _split_parent_budget(
            children_df.join(budgets_df.toDF("parent", "budget"), "parent")
        )
    return supply_df.join(budgets_df, "path", "left").fillna(0, "budget")


def _split_parent_budget(children_df: DataFrame) -> DataFrame:
    """Split each parent's budget by weight, redistributing any excess over a child's capacity.

    Uses water-filling: children saturate in order of capacity per unit weight. Each child yields a
    candidate rate of tokens per unit weight, assuming only the preceding children are saturated.
    The actual rate is the largest candidate.
    """
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(col("capacity") / col("weight"), "path")

    def sum_preceding(col_name: str) -> Column:
        preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(col_name).over(preceding_window), lit(0))

    desc_window = sibling_window.orderBy(
        (col("capacity") / col("weight")).desc(), desc("path")
    )
    candidate_rate = (col("budget") - sum_preceding("capacity")) / F.sum("weight").over(
        desc_window
    )
    exact_budget = least(
        "capacity", F.max("trial").over(sibling_window) * col("weight")
    )
    # Round the running total so that the integer budgets sum to the parent's budget.
    rounded_budget = F.round(F.sum("exact").over(asc_window)) - F.round(
        sum_preceding("exact")
    )
    allocated_df = children_df.withColumn("trial", candidate_rate).withColumn(
        "exact", exact_budget
    )
    return allocated_df.select(
        "path", least("capacity", rounded_budget.cast("long")).alias("budget")
    )


def _node_weight(mixture: Mixture, depth: int) -> Column:
    """Return the weight of the node at the given depth of ``path``."""
    weight = lit(float(mixture.default_weight))
    rules = [path for path in mixture.weights if len(path) == depth]
    for path in sorted(rules, key=lambda path: -path.count(ANY)):
        constraints = [
            (col("path")[i], value) for i, value in enumerate(path) if value != ANY
        ]
        is_mismatch = any_of(~column.eqNullSafe(value) for column, value in constraints)
        weight = when(is_mismatch, weight).otherwise(float(mixture.weights[path]))
    return weight


def _find_epoch_cutoffs(
    counts_df: DataFrame, leaves_df: DataFrame, stage: Stage
) -> DataFrame:
    """Return the sort key of the last sampled document for each leaf with a partial final epoch."""
    candidates_df = counts_df.join(leaves_df.filter("rest > 0"), "path").withColumn(
        "place", xxhash64("id", "epochs")
    )
    for bits in _SLICE_BITS:
        candidates_df = candidates_df.withColumn(
            "slice", shiftright("place", 64 - bits)
        )
        candidates_df = candidates_df.drop("rest").join(
            stage(_find_cutoff_step(candidates_df, "slice")), ["path", "slice"]
        )
    return _find_cutoff_step(candidates_df, "place").select(
        "path", col("place").alias("last_place")
    )


def _find_cutoff_step(df: DataFrame, step_col: str) -> DataFrame:
    """Find the step where a leaf's cumulative tokens reach ``rest``, and the budget left before it."""
    totals_df = df.groupBy("path", "rest", step_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(step_col)
    ) - col("tokens")
    remaining_df = totals_df.withColumn("rest", col("rest") - preceding_tokens)
    return remaining_df.filter("rest between 1 and tokens").select(
        "path", step_col, "rest"
    )


def _epoch_sequence(num_epochs: Column) -> Column:
    return sequence(lit(0), (num_epochs - 1).cast("int"))
