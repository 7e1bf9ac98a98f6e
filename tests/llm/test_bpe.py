"""Test BPE encoding, tree concatenation and decoding against the tokenizers library."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowtide.llm import bpe
from rowtide.llm.concatenation import EncodedText, concatenate
from rowtide.llm.merges import BytePairModel, model_of
from rowtide.llm.pieces import library_encoder, read_tokenizer
from rowtide.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic fragments whose normalisation, splitting or merging depends on adjacent text.
TEXT_FRAGMENTS = [*"aes'1!. \n\t  \u0085\x1c\0éİΣ日😀̣́각", "ing", "'ll", "ab"]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|", "|>", "<| |>"]
RUNS = st.tuples(
    st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 70, 301])
)
TEXTS = st.lists(RUNS, max_size=30).map(
    lambda runs: "".join(fragment * n for fragment, n in runs)
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def definition(request) -> str:
    return read_tokenizer(request.param)


@pytest.fixture(scope="module")
def library(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


def test_chunked_encoding_matches_reference_tokenizer(definition, library):
    model = model_of(definition)

    @settings(max_examples=200, deadline=None)
    @given(TEXTS, st.integers(7, 400))
    def assert_matches_reference(text, chunk_size):
        expected = library.encode(text, add_special_tokens=False).ids
        chunks = [
            text[i : i + chunk_size] for i in range(0, len(text) or 1, chunk_size)
        ]
        encoded_chunks = [
            EncodedText(chunk, model.encode(pa.array([chunk]))[0]) for chunk in chunks
        ]
        ids = concatenate(encoded_chunks, model.encode).ids
        assert ids.tolist() == expected
        assert library_encoder(definition)(pa.array([text]))[0].tolist() == expected
        decoded = model.decode(ids, np.array([0, len(ids)]))[0].as_py()
        assert decoded == library.decode(expected, skip_special_tokens=False)

    assert_matches_reference()


@pytest.mark.parametrize("unit", ["a", "ha", "the", "=-", "日本"])
def test_concatenation_realigns_tokens_in_long_repeated_text(definition, library, unit):
    text = "x" + unit * 30_000
    encode = model_of(definition).encode
    chunks = [text[i : i + 7001] for i in range(0, len(text), 7001)]
    concatenated = concatenate(
        [EncodedText(chunk, encode(pa.array([chunk]))[0]) for chunk in chunks], encode
    )
    assert (
        concatenated.ids.tolist() == library.encode(text, add_special_tokens=False).ids
    )


def test_short_and_long_documents_round_trip(spark, definition, library):
    long_word = "".join(filter(str.isalpha, generate_text("unsplit", 2000, "de")))
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text("long", 20_000),
                long_word,
                "a" * 5001,
                " " * 3000,
            ]
        )
    )
    rows += [rows[-3], rows[3], (None, long_word), (None, "short")]
    docs_df = with_conflicting_columns(documents(spark, rows), "ids", "count", "digest")
    expected = Counter()
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[
            doc_id, len(ids), tuple(ids), library.decode(ids, skip_special_tokens=False)
        ] += 1

    one_pass_rows = bpe.encode(
        docs_df, definition, leaf_chars=700, decoded=True
    ).collect()
    assert (
        Counter((i, n, tuple(ids), text) for i, n, ids, text in one_pass_rows)
        == expected
    )
    two_pass_rows = bpe.decode(
        bpe.encode(docs_df, definition, packed=True), definition
    ).collect()
    unpacked = (
        (i, n, tuple(np.frombuffer(ids, "<u4")), text)
        for i, n, ids, text in two_pass_rows
    )
    assert Counter(unpacked) == expected


def test_handles_empty_table_and_invalid_token_ids(spark, definition, library):
    assert bpe.encode(documents(spark, []), definition).collect() == []
    ids_df = create_local_df(
        spark, [(None,), ([],), ([70, None, -1, 10**6, 71],)], "ids array<int>"
    )
    decoded = [row.decoded for row in bpe.decode(ids_df, definition).collect()]
    assert decoded == ["", "", library.decode([70, 71])]


def test_rejects_unsupported_tokenizer(definition):
    with pytest.raises(ValueError):
        BytePairModel(json.dumps(json.loads(definition) | {"pre_tokenizer": None}))
