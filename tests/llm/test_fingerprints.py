"""Test Order MinHash against the exact collision probability over all pairs of k-mers."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from math import comb

import pytest
from pyspark.sql.functions import col, lit

from rowtide.llm.fingerprints import (
    OrderMinHash,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def index_kmer_occurrences(text: str) -> dict[tuple, int]:
    """Map each ``(k-mer, occurrence number)`` pair to its byte offset in the padded text."""
    padded = b"\xff" * 7 + text.encode() + b"\xff" * 8
    counts = Counter()
    offsets = {}
    for offset in range(len(padded) - 7):
        counts[kmer := padded[offset : offset + 8]] += 1
        offsets[kmer, counts[kmer]] = offset
    return offsets


def agreement_probability(left: str, right: str) -> float:
    a = index_kmer_occurrences(left)
    b = index_kmer_occurrences(right)
    pairs = combinations(a.keys() & b.keys(), 2)
    return sum((a[x] < a[y]) == (b[x] < b[y]) for x, y in pairs) / comb(len(a | b), 2)


def test_similarity_reflects_edits_reordering_and_repetition(spark):
    text = generate_text("text", 60)
    variants = [
        text,
        text[:300] + "#" + text[301:],
        text[:250],
        text[200:] + text[:200],
        text * 2,
    ]
    variants += [generate_text("unrelated", 60, "ru"), ""]
    config = OrderMinHash(hashes=2000)
    pairs_df = documents(
        spark,
        [(i, text, variant) for i, variant in enumerate(variants)],
        "other string",
    )
    fingerprints_df = with_fingerprint(pairs_df, config)
    fingerprints_df = with_fingerprint(fingerprints_df, config, "other", "second")
    actual = collect_by_id(
        fingerprints_df.withColumn(
            "near", fingerprint_similarity(col("fingerprint"), col("second"))
        )
    )
    for i, variant in enumerate(variants):
        assert actual[i].near == pytest.approx(
            agreement_probability(text, variant), abs=0.04
        )
    assert actual[0].near == 1 and actual[3].near < 0.6 and actual[4].near < 0.4


def test_fingerprint_depends_only_on_full_text(spark):
    long_text = generate_text("long", 40_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + generate_text("tail", 20_000)]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts * 2]), "fingerprint"
    )
    actual = {
        (r.text or "", r.fingerprint, r.result)
        for r in with_fingerprint(docs_df).collect()
    }
    assert (
        len(actual)
        == len({fingerprint for _, fingerprint, _ in actual})
        == len(texts) - 1
    )
    assert {
        (len(fingerprint), passthrough) for _, fingerprint, passthrough in actual
    } == {(512, "mine")}


def test_empty_table_and_null_fingerprints(spark):
    assert with_fingerprint(documents(spark, [])).collect() == []
    valid_col = lit("0" * 8)
    null_col = lit(None).cast("string")
    assert spark.range(1).select(
        fingerprint_similarity(valid_col, null_col),
        fingerprint_similarity(null_col, valid_col),
    ).first() == (None, None)
