"""Per-stage and end-to-end tests for the corpus pipeline on synthetic documents."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rowtide.llm import jobs
from rowtide.llm.pieces import read_tokenizer
from rowtide.store.folders import staging
from tests.helpers import row_multiset
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

COLUMNS = "lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_text("passage", 60)
    clean = {n: generate_text(n, 200, "de" if n % 3 else "en") for n in range(30)}
    edge_cases = {
        30: None,
        31: "12 34",
        32: generate_text("foreign", 100, "ru"),
        33: clean[0],
        34: clean[3] + " more",
        35: f"{generate_text(35, 200)} {passage}",
        36: f"{generate_text(36, 20_000)}!{passage}",
    }
    rows = [
        (n, text, "de" if n % 3 else "en", f"src{n % 10}", 0)
        for n, text in clean.items()
    ]
    rows += [(n, text, None, None, None) for n, text in edge_cases.items()] + rows[:1]
    docs = with_conflicting_columns(
        documents(spark, rows, COLUMNS), "score", "domain", "epoch", "row"
    )
    results = [docs]
    with staging(spark) as stage:
        for _, step in corpus_pipeline.STAGES:
            results.append(stage(step(spark, results[-1], "")))
        _, filtered_df, deduplicated_df, trimmed_df, mixed_df, tokenized_df = results

        assert all(result.dtypes == docs.dtypes for result in results[:-1])
        assert {row.doc_id for row in filtered_df.collect()} == {*clean, 33, 34, 35, 36}
        assert collect_by_id(deduplicated_df).keys() == {*clean, 35, 36}
        expected = clean | {
            35: edge_cases[35],
            36: edge_cases[36].removesuffix(passage),
        }
        trimmed_by_id = collect_by_id(trimmed_df)
        assert {n: (row.text, row.n_chars) for n, row in trimmed_by_id.items()} == {
            n: (text, len(text)) for n, text in expected.items()
        }
        assert trimmed_by_id[36].lang == "en"
        sample_counts = row_multiset(mixed_df)
        assert (
            sample_counts.keys() < set(map(tuple, trimmed_by_id.values()))
            and max(sample_counts.values()) == 2
        )
        tokenizer = Tokenizer.from_str(read_tokenizer(jobs.TOKENIZER))
        expected_counts = {
            (row[0], len(tokenizer.encode(row[1]).ids)): n
            for row, n in sample_counts.items()
        }
        assert (
            row_multiset(tokenized_df.select("doc_id", "n_tokens")) == expected_counts
        )


@pytest.mark.parametrize("rows", [[], [(1, "only words", None, None, None)]])
def test_handles_empty_or_unlabelled_corpus(spark, tmp_path, rows):
    documents(spark, rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(rows)
