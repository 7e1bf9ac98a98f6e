"""Test language identification against a reference implementation and on held-out documents."""

from __future__ import annotations

import unicodedata
from collections import Counter

import pytest

from rowtide.llm import jobs
from rowtide.llm.language import identify_languages, learn_profiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def count_ngrams(text: str | None) -> Counter:
    if not any(char.isalpha() for char in text or ""):
        return Counter()
    cleaned_text = "".join(
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in text
    )
    counts = Counter()
    for word, frequency in Counter(
        f" {word} " for word in cleaned_text.split()
    ).items():
        for ngram in (
            word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
        ):
            counts[ngram] += frequency
    del counts[" "]
    return counts


def top_ngrams(counts: Counter, size: int) -> list[str]:
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def test_profiles_and_distances_match_reference_implementation(spark):
    samples = [
        (generate_text(n, 80, lang), lang) for n in range(3) for lang in SYLLABLES
    ]
    samples += [(text, "en") for text in EDGE_CASE_TEXTS] + [
        samples[0],
        ("123", "digits"),
    ]
    samples += [
        (generate_text(0, 9, "de").upper(), None),
        (generate_text("long", 100_000, "ru"), None),
    ]
    docs_df = documents(
        spark, [(i, *row) for i, row in enumerate(samples)], "lang string"
    )
    profiles = learn_profiles(docs_df, size=200)
    counts_by_lang = {
        lang: sum(
            (count_ngrams(text) for text, label in samples if label == lang), Counter()
        )
        for lang in SYLLABLES
    }
    assert profiles.grams == {
        lang: top_ngrams(counts, 200) for lang, counts in counts_by_lang.items()
    }

    def rank_distance(ngrams: list[str], profile: list[str]) -> int:
        return sum(
            abs(profile.index(g) - i) if g in profile else 200
            for i, g in enumerate(ngrams)
        )

    actual = collect_by_id(
        identify_languages(
            with_conflicting_columns(docs_df, "score"), profiles, top_grams=60
        )
    )
    for doc_id, (text, _) in enumerate(samples):
        ngrams = top_ngrams(count_ngrams(text), 60)
        distance, lang = min(
            (rank_distance(ngrams, profile), lang)
            for lang, profile in profiles.grams.items()
        )
        expected = (
            (lang, pytest.approx(1 - distance / (200 * len(ngrams))))
            if ngrams
            else ("und", 0)
        )
        assert (actual[doc_id].lang_pred, actual[doc_id].score) == expected
        assert actual[doc_id].result == actual[doc_id]["a.b"] == "mine"


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    docs_df = documents(
        spark, [(None, "same", "b"), (None, "same", "a")], "lang string"
    )
    predictions_df = identify_languages(docs_df, learn_profiles(docs_df))
    assert [row.lang_pred for row in predictions_df.collect()] == ["a", "a"]
    with pytest.raises(ValueError):
        learn_profiles(docs_df, max_languages=1)


def test_language_is_undetermined_without_training_data(spark):
    empty_df = documents(spark, [], "lang string")
    profiles = learn_profiles(empty_df)
    assert identify_languages(empty_df, profiles).collect() == []
    assert identify_languages(documents(spark, [(1, "word")]), profiles).first()[
        2:
    ] == ("und", 0)


def test_held_out_accuracy(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    predictions_df = jobs.rank_order_language_id(spark, data_dir).filter("held_out")
    predictions_df = predictions_df.join(jobs.read_table(spark, data_dir), "doc_id")
    accuracy, num_docs = predictions_df.selectExpr(
        "avg(int(lang = lang_pred))", "count(*)"
    ).first()
    assert accuracy >= 0.98 and num_docs > 150
