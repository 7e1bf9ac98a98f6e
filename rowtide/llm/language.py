"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters, extracted from lowercased,
space-padded words. Frequency ties are broken by code point order. Each document is assigned the
language whose profile has the smallest out-of-place distance from the document's profile.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from rowtide.llm import arrays
from rowtide.llm.cluster import ship_package, with_text_columns

UNDETERMINED = "und"

# Every letter's code point fits in 18 bits, so an n-gram and its row index in a chunk fit in 64.
_CHAR_BITS = 18
_GRAM_BITS = 3 * _CHAR_BITS
_CHUNK_ROWS = 2 ** (64 - _GRAM_BITS)
_CHUNK_CHARS = 2**18
_SPACE = ord(" ")

# Number of n-gram counts a task buffers for partial aggregation before the shuffle.
_MAX_BUFFERED_COUNTS = 2**19


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` n-grams per language, in descending order of frequency."""

    grams: Mapping[str, Sequence[str]]
    size: int


def learn_profiles(
    labelled_df: DataFrame, size: int = 1000, max_languages: int = 256
) -> LanguageProfiles:
    """Build n-gram profiles from all rows with non-null ``text`` and ``lang``, including duplicates.

    Profiles are sent to every task, so their number is capped: more than ``max_languages`` labels
    raise ValueError. Labels whose texts contain no letters are skipped.
    """
    ship_package(labelled_df.sparkSession)
    training_df = labelled_df.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    counts_df = training_df.mapInArrow(
        _count_by_language, "lang string, gram long, n long"
    )
    frequency_window = Window.partitionBy("lang").orderBy(desc("n"), "gram")
    profile_rows = (
        counts_df.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "gram")))["gram"])
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profile_rows) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    return LanguageProfiles(
        {lang: [_decode_ngram(gram) for gram in grams] for lang, grams in profile_rows},
        size,
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, top_grams: int = 300
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, using the full ``text`` as the only input.

    Each of a document's ``top_grams`` most frequent n-grams is penalized by its rank difference,
    or by the profile size if it is missing from the language profile. The score is one minus the
    ratio of the total penalty to its maximum. Ties are broken by language name. Texts that are null
    or contain no letters get ``und`` with score 0, as do all texts if there are no profiles.
    """
    languages = sorted(profiles.grams)

    def predict_batch(texts: pa.Array) -> list[pa.Array]:
        predictions = np.full(len(texts), len(languages))
        scores = np.zeros(len(texts))
        vocab, rank_table = _build_rank_table(profiles, languages)
        for chunk in (
            arrays.iter_chunk_slices(texts, _CHUNK_CHARS, _CHUNK_ROWS)
            if languages
            else ()
        ):
            rows, doc_ranks, grams = _build_document_profiles(
                texts[chunk], min(top_grams, profiles.size)
            )
            lang_ranks = rank_table[
                pc.index_in(grams, vocab).fill_null(len(vocab)).to_numpy()
            ]
            penalties = np.where(
                lang_ranks < 0, profiles.size, np.abs(lang_ranks - doc_ranks[:, None])
            )
            starts, lengths = arrays.find_runs(arrays.changes(rows))
            distances = np.add.reduceat(penalties, starts)
            predictions[chunk][rows[starts]] = distances.argmin(axis=1)
            scores[chunk][rows[starts]] = 1 - distances.min(axis=1) / (
                lengths * profiles.size
            )
        return [
            pa.array([*languages, UNDETERMINED]).take(predictions),
            pa.array(scores),
        ]

    return with_text_columns(docs, predict_batch, "lang_pred string, score double")


def _build_rank_table(
    profiles: LanguageProfiles, languages: list[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary and its ranks per language (-1 if absent), plus a last row for unknowns."""
    encoded_profiles = [
        np.array(list(map(_encode_ngram, profiles.grams[lang])), np.int64)
        for lang in languages
    ]
    vocab = np.unique(np.concatenate([np.empty(0, np.int64), *encoded_profiles]))
    rank_table = np.full(
        (len(vocab) + 1, len(languages)), -1, np.min_scalar_type(-profiles.size)
    )
    for lang_idx, grams in enumerate(encoded_profiles):
        rank_table[np.searchsorted(vocab, grams), lang_idx] = np.arange(len(grams))
    return pa.array(vocab), rank_table


def _build_document_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, rank and encoded value of each text's most frequent n-grams."""
    rows, grams, counts = _count_ngrams(texts, np.arange(len(texts)))
    order = np.argsort((rows << 40) - counts, kind="stable")
    ranks = arrays.concat_ranges(0, arrays.find_runs(arrays.changes(rows))[1]).astype(
        np.int32
    )
    top_mask = ranks < size
    return rows[top_mask], ranks[top_mask], grams[order[top_mask]]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        return (
            grouped.aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"})
            .to_batches()
        )

    buffer, size = [], 0
    for batch in batches:
        for chunk in arrays.iter_chunk_slices(batch["text"], _CHUNK_CHARS, _CHUNK_ROWS):
            labels = batch["lang"][chunk].dictionary_encode()
            label_ids, grams, counts = _count_ngrams(
                batch["text"][chunk], labels.indices.to_numpy()
            )
            languages = labels.dictionary.take(label_ids)
            buffer.append(pa.table({"lang": languages, "gram": grams, "n": counts}))
            size += len(grams)
            if size > _MAX_BUFFERED_COUNTS:
                yield from aggregate_counts(buffer)
                buffer, size = [], 0
    yield from aggregate_counts(buffer) if buffer else ()


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return group ids, n-grams and their counts, sorted by group id and n-gram."""
    strings, (lowercase, is_letter) = (
        arrays.to_python_strings(texts),
        _build_char_tables(),
    )
    code_points = np.frombuffer(f" {' '.join(strings)} ".encode("utf-32-le"), np.uint32)
    sizes = np.array([len(text) + 1 for text in strings])
    symbols = lowercase.take(code_points, mode="clip")
    char_groups = np.repeat(group_ids.astype(np.uint16), sizes)
    text_starts = arrays.lengths_to_offsets(sizes)[:-1]
    count_mask = np.repeat(
        np.logical_or.reduceat(is_letter.take(code_points, mode="clip"), text_starts),
        sizes,
    )
    count_mask &= symbols[:-1] != _SPACE

    keys, counts = [], []
    for start in range(0, len(count_mask), 2 * _CHUNK_CHARS):
        positions = start + np.flatnonzero(count_mask[start : start + 2 * _CHUNK_CHARS])
        left, center, right = (
            symbols[positions + shift].astype(np.uint64) for shift in (-1, 0, 1)
        )
        group_prefix = char_groups[positions].astype(np.uint64) << _GRAM_BITS
        unigrams = group_prefix | center << 2 * _CHAR_BITS
        left_bigrams = group_prefix | left << 2 * _CHAR_BITS | center << _CHAR_BITS
        chunk_keys = (
            unigrams,
            unigrams | right << _CHAR_BITS,
            left_bigrams[left == _SPACE],
            left_bigrams | right,
        )
        chunk_keys = np.sort(np.concatenate(chunk_keys))
        run_starts, run_lengths = arrays.find_runs(arrays.changes(chunk_keys))
        keys.append(chunk_keys[run_starts])
        counts.append(run_lengths)
    has_multiple_chunks = len(keys) > 1
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    if has_multiple_chunks:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts).astype(np.int64)
    return (
        (keys >> _GRAM_BITS).view(np.int64),
        (keys % 2**_GRAM_BITS).view(np.int64),
        counts,
    )


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookups: lowercase form (space for non-word characters) and a letter flag."""
    characters = list(map(chr, range(2**_CHAR_BITS)))
    categories = np.array(list(map(unicodedata.category, characters)), "U1")
    lowercase = np.array(list(map(str.lower, characters)), "U1").view(np.uint32)
    return (
        np.where(np.isin(categories, ("L", "M")), lowercase, _SPACE),
        categories == "L",
    )


def _encode_ngram(gram: str) -> int:
    return sum(ord(char) << _CHAR_BITS * (2 - i) for i, char in enumerate(gram))


def _decode_ngram(encoded: int) -> str:
    code_points = ((encoded >> _CHAR_BITS * i) % 2**_CHAR_BITS for i in (2, 1, 0))
    return "".join(chr(code_point) for code_point in code_points if code_point)
