"""Tests for hierarchical token budgets, using hand-computed values, and document sampling."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from rowtide.llm.mixing import ANY, Mixture, allocate_budgets, mix
from rowtide.session import create_local_df
from tests.helpers import row_multiset
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

SUPPLY = {
    "web/en/a": 900,
    "web/en/b": 10,
    "web/de/a": 900,
    "books/en/c": 40,
    "books/de/c": 900,
}


@pytest.mark.parametrize(
    ("mixture", "expected"),
    [
        # The shortfall of web/en/b goes only to web/en/a, and that of books/en to books/de.
        (Mixture(tokens=400), [90, 10, 100, 40, 160]),
        (Mixture(tokens=400, max_epochs=2.5), [75, 25, 100, 100, 100]),
        # The web budget grows only after all books are exhausted.
        (
            Mixture(weights={("books",): 9, (ANY, "de"): 3}, tokens=1340),
            [90, 10, 300, 40, 900],
        ),
        (
            Mixture(weights={(ANY, "de"): 0, ("web", "de"): 1}, tokens=240),
            [90, 10, 100, 40, 0],
        ),
        (Mixture(share=5), list(SUPPLY.values())),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, mixture, expected
):
    rows = [(path.split("/"), tokens) for path, tokens in SUPPLY.items()]
    budgets = allocate_budgets(
        create_local_df(spark, rows, "path array<string>, supply long"), mixture
    )
    actual = {"/".join(row.path): row.budget for row in budgets.collect()}
    assert actual == dict(zip(SUPPLY, expected))


def test_each_leaf_samples_in_seeded_order_until_budget_is_reached(spark):
    sources = ["hot"] * 300 + ["rare"] * 8 + [None] * 30
    rows = [
        (i, generate_text(i, 1 + i % 40), source) for i, source in enumerate(sources)
    ]
    rows += [
        (900, None, "rare"),
        (901, " ", "blank"),
        (None, "no id", "hot"),
        rows[300],
    ]
    rows += [(902, generate_text("long", 50_000), "long")]
    docs = with_conflicting_columns(
        documents(spark, rows, "source string"), "leaf", "path", "epoch"
    )
    mixture = Mixture(levels=["source"], tokens=2000, max_epochs=3, seed=7)

    expected = Counter()
    doc_hash = xxhash64(lit(7), "doc_id", "text")
    sort_keys = array(
        *(xxhash64(doc_hash, lit(epoch).cast("long")) for epoch in range(3))
    )
    keyed_rows = (
        docs.filter("trim(text) != ''")
        .select("doc_id", "text", "source", sort_keys)
        .collect()
    )
    for source in ("hot", "rare", None, "long"):
        candidates = [
            (e, row[3][e], row)
            for e in range(3)
            for row in keyed_rows
            if row.source == source
        ]
        for epoch, sort_key, row in candidates:
            prior_tokens = sum(
                len(other.text.split())
                for *key, other in candidates
                if key < [epoch, sort_key]
            )
            if prior_tokens < 500:
                expected[row.doc_id, epoch, len(row.text.split()), "mine"] += 1
    assert (
        row_multiset(mix(docs, mixture).select("doc_id", "epoch", "n_tokens", "leaf"))
        == expected
    )
    assert {epoch for _, epoch, _, _ in expected} == {0, 1, 2}


def test_empty_table_and_invalid_settings(spark):
    mixture = Mixture(levels=["source"])
    assert mix(documents(spark, [], "source string"), mixture).collect() == []
    for invalid in (
        {"weights": {("a",): -1}},
        {"weights": {("a", "b"): 1}},
        {"max_epochs": -1},
    ):
        with pytest.raises(ValueError):
            replace(mixture, **invalid)
