"""Test text statistics against a Python reference and robust estimates on injected outliers."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from rowtide.llm import jobs
from rowtide.llm.quality import (
    COUNT_COLUMNS,
    QualityRules,
    evaluate_quality,
    text_statistics,
)
from rowtide.llm.robust import chi_square_quantile, fit_estimates
from rowtide.session import create_local_df
from rowtide.store.folders import staging
from tests.helpers import row_multiset, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_counts(text: str) -> tuple[int, ...]:
    word_re = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_re.findall(text)
    lines = [line for line in text.split("\n") if word_re.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_statistics_match_reference_without_python_udfs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "<#>|\\",
    ]
    texts += ["x\nx\n \n \nx \nx\r\nx\n", "a\vb\fc\x1cd", generate_text("long", 30_000)]
    stats_df = text_statistics(documents(spark, enumerate(texts)))
    expected = {(i, *reference_counts(text or "")): 1 for i, text in enumerate(texts)}
    assert row_multiset(stats_df.select("doc_id", *COUNT_COLUMNS)) == expected
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(stats_df))


def test_estimates_are_robust_to_20_percent_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.6], [1.6, 1]])
    inliers = rng.multivariate_normal([10, -3], covariance, 4000)
    outliers = rng.normal([8, 2], 0.1, (1000, 2))
    groups = {0: inliers, 1: np.vstack([inliers, outliers]), 2: np.ones((9, 2))}
    rows = [
        (group, point) for group, points in groups.items() for point in points.tolist()
    ]
    with staging(spark) as stage:
        points = stage(create_local_df(spark, rows, "group long, x array<double>"))
        estimates = collect_by_id(fit_estimates(points, [0.01, 0.01], stage), "group")
    fitted_cov = {
        g: np.linalg.inv(np.reshape(row.precision, (2, 2)))
        for g, row in estimates.items()
    }
    assert np.allclose([estimates[0].center, estimates[1].center], [10, -3], atol=0.15)
    assert np.allclose(fitted_cov[0], covariance, rtol=0.12)
    assert np.allclose(fitted_cov[1] / fitted_cov[1][1, 1], covariance, rtol=0.12)
    assert np.allclose(fitted_cov[2], np.eye(2) * 0.01**2)
    assert estimates[0].log_det == pytest.approx(np.linalg.slogdet(fitted_cov[0])[1])
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, abs=0.001)


def test_outliers_are_detected_per_source(spark):
    def generate_noisy_text(seed):
        return generate_text(seed, 90).upper().replace(" ", " ## ")

    rows = [(n, generate_text(n, 90), "en", "calm") for n in range(150)]
    rows += [(n, generate_noisy_text(n), "en", None) for n in range(150, 180)]
    edge_cases = {
        (900, generate_noisy_text(900), "en", "calm"): False,
        (901, generate_text(901, 90), "en", None): False,
        (902, generate_noisy_text(902), "en", "tiny source"): False,
        (903, generate_text(903, 90), "en", "tiny source"): True,
        (904, generate_noisy_text(904), None, None): False,
        (None, generate_text(905, 90), None, None): True,
        (906, generate_text(906, 49), "en", "calm"): False,
        (907, generate_text(907, 40) * 3, "en", "calm"): False,
        (908, None, "en", "calm"): False,
    }
    docs = documents(spark, [*rows, rows[0], *edge_cases], "lang string, source string")
    evaluated_df = evaluate_quality(
        with_conflicting_columns(docs, "x", "own", "kept"), QualityRules(min_group=30)
    )
    expected = Counter(
        (row[0], edge_cases.get(row, True)) for row in [*rows, rows[0], *edge_cases]
    )
    assert row_multiset(evaluated_df.select("doc_id", "kept")) == expected
    failed_df = evaluated_df.where("base_failed").select("doc_id", "distance")
    assert set(row_multiset(failed_df)) == {(906, None), (907, None), (908, None)}


@pytest.mark.parametrize("size", [0, 1])
def test_no_outliers_when_corpus_is_too_small(spark, size):
    docs = documents(
        spark,
        [(1, generate_text(1, 60), "en", "a")][:size],
        "lang string, source string",
    )
    assert (
        evaluate_quality(docs).select("kept", "distance").collect()
        == [(True, None)][:size]
    )


def test_quality_filter_agrees_with_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    evaluated_df = jobs.robust_quality_rules(spark, data_dir).where("not base_failed")
    labelled_df = evaluated_df.join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    predictions_df = labelled_df.selectExpr("quality", "int(kept) as kept")
    pass_rates = dict(predictions_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[0] <= 0.05 and pass_rates[1] >= 0.98
