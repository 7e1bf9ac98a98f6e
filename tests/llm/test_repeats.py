"""Test suffix arrays and substring deduplication against brute-force references."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.repeats import RepeatSearch, find_repeats, remove_repeats
from rowtide.llm.suffixes import build_lcp_array, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def brute_force(rows: list[tuple], length: int) -> Counter:
    texts = [(i, np.inf if i is None else i, (text or "").encode()) for i, text in rows]
    first_rank = {}
    for _, rank, data in sorted(texts, key=lambda row: row[1]):
        for start in range(len(data) - length + 1):
            first_rank.setdefault(data[start : start + length], rank)
    results = Counter()
    for doc_id, rank, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_rank[data[start : start + length]] < rank:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, len(data), len(data) - len(retained), spans, retained] += 1
    return results


def collect_repeats(spark, rows: list[tuple], search: RepeatSearch) -> Counter:
    return Counter(
        (r.doc_id, r.n_bytes, r.n_removed, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in find_repeats(documents(spark, rows), search).collect()
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"a" * 30])),
    st.integers(1, 60),
)
def test_suffix_and_lcp_arrays(parts, depth):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    padded = text + bytes(depth)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [padded[i : i + depth] for i in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    full_prefixes = [
        (padded[i : i + depth], i) for i in suffix_array if i + depth <= len(text)
    ]
    assert full_prefixes == sorted(full_prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearch(),
        RepeatSearch(shard_bytes=1500),
        RepeatSearch(shard_bytes=1500, crowd=4),
        RepeatSearch(length=9, shard_bytes=4000, crowd=6),
        RepeatSearch(length=1, shard_bytes=9000),
    ],
)
def test_matches_brute_force_regardless_of_sharding(spark, search):
    rng = random.Random(1)
    passages = [generate_text(n, 60, lang) for n in range(3) for lang in ("en", "ru")]
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 9000,
        "a" * 49,
        "a" * 50,
        "\0" * 70,
        "\0" * 60,
        *passages * 2,
    ]
    for n in range(60):
        excerpts = (
            p[rng.randrange(99) :][: rng.randint(40, 140)]
            for p in rng.sample(passages, 2)
        )
        texts.append(generate_text(("own", n), 25).join(excerpts))
    texts += [generate_text("long", 2000) + passages[0], generate_text("long", 1500)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        rows[-1],
        (rows[-3][0], passages[1]),
        (None, passages[2]),
        (None, generate_text("new", 30)),
    ]
    assert collect_repeats(spark, rows, search) == brute_force(rows, search.length)


def test_ignores_matches_spanning_documents_or_within_one_document(spark):
    text = generate_text("crossing", 30)[:80]
    rows = [
        (1, text[:40]),
        (2, text[40:]),
        (3, text),
        (4, generate_text("twice", 20) * 2),
    ]
    assert all(
        result[2] == 0 for result in collect_repeats(spark, rows, RepeatSearch())
    )


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    shared = generate_text("shared", 20)
    rows = [
        (1, f"é{shared}é"),
        (2, f"one ©{shared}è two"),
        (3, f" {shared}"),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "group", "owner", "kept", "carried_0"
    )
    cleaned_df = remove_repeats(docs)
    assert cleaned_df.dtypes == docs.dtypes
    actual = collect_by_id(cleaned_df)
    assert {i: r.text for i, r in actual.items()} == {
        1: rows[0][1],
        2: "one  two",
        4: None,
        5: "",
    }
    assert set(actual[2][2:]) == {"mine"}


def test_empty_table(spark):
    assert find_repeats(documents(spark, [])).collect() == []
    assert remove_repeats(documents(spark, [])).collect() == []


def test_texts_are_shuffled_once(spark, data_root):
    plan = get_executed_plan(
        find_repeats(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"))
    )
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2
