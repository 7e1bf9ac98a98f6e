"""Test the Jaccard join against a brute-force comparison of all document pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import tiles
from rowtide.llm.components import connected_components
from rowtide.llm.jaccard import JaccardJoin, drop_near_duplicates, jaccard_join
from rowtide.llm.shingles import (
    LshBanding,
    compute_band_hashes,
    count_shared_ngrams,
    hash_word_ngrams,
)
from rowtide.session import create_local_df
from rowtide.store.folders import staging
from tests.helpers import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def gram_set(text: str | None) -> set:
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(texts: dict[int, str | None]) -> set[tuple]:
    ngram_sets = {doc_id: gram_set(text) for doc_id, text in texts.items()}
    class_ids, link_counts = {doc_id: doc_id for doc_id in texts}, dict.fromkeys(
        texts, 0
    )
    for a, b in combinations(texts, 2):
        if ngram_sets[a] and 5 * len(ngram_sets[a] & ngram_sets[b]) >= 4 * len(
            ngram_sets[a] | ngram_sets[b]
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((class_ids[a], class_ids[b]))
            class_ids = {
                doc_id: low if c == high else c for doc_id, c in class_ids.items()
            }
    return {(doc_id, class_ids[doc_id], link_counts[doc_id]) for doc_id in texts}


def apply_random_edits(
    words: list[str], rng: random.Random, num_edits: int
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"x{rng.randrange(9)}" if i in positions else word
        for i, word in enumerate(words)
    ]


@pytest.mark.parametrize("block_grams", [JaccardJoin.block_grams, 6000])
def test_classes_and_links_match_brute_force(spark, block_grams):
    rng, base_words, edited_words = (
        random.Random(4),
        generate_text("base", 150).split(),
        generate_text("drift", 150).split(),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[" ".join(base_words)] * 5,
        "\n".join(base_words),
    ]
    texts += [
        " ".join(apply_random_edits(base_words, rng, rng.randint(1, 4)))
        for _ in range(60)
    ]
    texts += [
        " ".join(edited_words := apply_random_edits(edited_words, rng, 2))
        for _ in range(25)
    ]
    # Sharing 8 of 10 n-grams is exactly at the threshold, and 7 of 10 is just below it.
    texts += [" ".join(f"w{n}" for n in range(size)) for size in (14, 12, 11)]
    texts += [
        generate_text("long", 100_000),
        generate_text("long", 100_000) + " end",
        generate_text("other", 150),
    ]
    texts_by_id = dict(zip(rng.sample(range(-999, 999), len(texts)), texts))
    docs_df = documents(
        spark,
        [
            *texts_by_id.items(),
            *list(texts_by_id.items())[20:30],
            (None, " ".join(base_words)),
        ],
    )
    result_df = jaccard_join(
        with_conflicting_columns(docs_df, "node", "bands"),
        JaccardJoin(block_grams=block_grams),
    )
    assert row_multiset(result_df) == dict.fromkeys(brute_force(texts_by_id), 1)


@pytest.fixture
def texts_sent(monkeypatch) -> list[int]:
    """Record, per join, the number of text-to-tile assignments for unresolved candidates."""
    counts = []
    original_candidate_tiles = tiles.candidate_tiles

    def candidate_tiles_spy(*args):
        tiles_df = original_candidate_tiles(*args)
        counts.append(tiles_df.selectExpr("explode(tiles)").count())
        return tiles_df

    monkeypatch.setattr(tiles, "candidate_tiles", candidate_tiles_spy)
    return counts


def test_large_dense_cluster_skips_pairwise_comparison(spark, texts_sent):
    base_text = generate_text("template", 150)
    config = JaccardJoin(block_grams=20_000)
    docs_df = documents(
        spark, [(n, f"{base_text} serial{n % 1500}") for n in range(2000)]
    )
    assert row_multiset(jaccard_join(docs_df, config)["class_id", "n_links"]) == {
        (0, 1999): 2000
    }
    assert row_multiset(drop_near_duplicates(docs_df, config).select("doc_id")) == {
        (0,): 1
    }
    assert texts_sent == [0, 0]


def test_finds_all_links_between_dense_cluster_and_outliers(spark, texts_sent):
    rng = random.Random(8)
    base_words = generate_text("core", 200).split()
    edit_counts = [0, *[1] * 150, *(rng.randint(2, 7) for _ in range(40))]
    texts = [
        " ".join(apply_random_edits(base_words, rng, count)) for count in edit_counts
    ]
    texts_by_id = dict(enumerate([*texts, *texts[::20], *EDGE_CASE_TEXTS]))
    docs_df = documents(spark, texts_by_id.items())
    config = JaccardJoin(block_grams=4000)
    expected = brute_force(texts_by_id)
    assert row_multiset(jaccard_join(docs_df, config)) == dict.fromkeys(expected, 1)
    deduplicated_df = drop_near_duplicates(docs_df, config).select("doc_id")
    assert row_multiset(deduplicated_df) == {
        (class_id,): 1 for _, class_id, _ in expected
    }
    # Without resolving the cluster first, each text would go to the tiles of about 19 blocks.
    assert all(0 < num_sent < 10 * len(texts) for num_sent in texts_sent)


def test_deduplication_keeps_one_row_per_class(spark):
    text = generate_text("kept", 100)
    rows = [
        (2, text),
        (2, text),
        (3, text + " more"),
        (4, None),
        (5, None),
        (None, text),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "text_hash", "class_id")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df.select("doc_id", "text_hash")) == {
        (i, "mine"): 1 for i in (2, 4, 5, None)
    }


def test_empty_table(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_lsh_banding_meets_target_recall_at_threshold():
    banding = LshBanding.choose(threshold=0.8, recall=0.95, max_hashes=128)
    assert (
        LshBanding(banding.bands - 1, banding.rows).recall(0.8)
        < 0.95
        <= banding.recall(0.8)
    )
    text_specs = [(pair_id, size) for pair_id in range(2000) for size in (44, 54)]
    texts = [
        " ".join(f"{pair_id}-{n}" for n in range(size)) for pair_id, size in text_specs
    ]
    band_hashes = compute_band_hashes(
        *hash_word_ngrams(pa.array(texts), 5), banding, seed=0
    )
    observed_recall = (band_hashes[::2] == band_hashes[1::2]).any(axis=1).mean()
    assert observed_recall == pytest.approx(banding.recall(0.8), abs=0.015)
    with pytest.raises(ValueError):
        LshBanding.choose(threshold=0.1, recall=0.999, max_hashes=8)


def test_overlap_counts_include_rare_and_common_ngrams():
    rng = random.Random(1)
    base_words = generate_text("base", 40).split()
    texts = [" ".join(apply_random_edits(base_words, rng, 2)) for _ in range(300)]
    ngram_sets = list(map(gram_set, texts))
    overlap_counts = count_shared_ngrams(
        *hash_word_ngrams(pa.array(texts), 5), slice(0, 120), slice(120, 300)
    )
    assert np.array_equal(
        overlap_counts,
        [[len(a & b) for b in ngram_sets[120:]] for a in ngram_sets[:120]],
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (200, 100),
        (200, 101),
    ]
    with staging(spark) as stage:
        components_df = connected_components(
            create_local_df(spark, edges, "node long, root long"), stage
        )
        assert dict(components_df.collect()) == dict.fromkeys(range(1, 40), 0) | {
            101: 100,
            200: 100,
        }
