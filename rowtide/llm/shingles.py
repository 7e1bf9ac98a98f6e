"""Word n-gram shingling, MinHash banding and exact intersection counts for a batch of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rowtide.llm import arrays

# Bytes of text shingled per chunk, and the maximum number of cells in an intermediate matrix.
CHUNK_BYTES = 2**19
_MAX_MATRIX_CELLS = 2**21

# One enumerated pair costs about as much as this many cells of a matrix product.
_PAIR_COST = 1000


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters for a MinHash signature of ``bands`` bands with ``rows`` values each."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity match in any band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def choose(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Choose the most rows per band that meet the target recall, minimising false positives."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )


def hash_word_ngrams(
    texts: arrays.ArrowColumn, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit n-gram hashes, concatenated, and the count per text.

    Texts are split on ASCII whitespace. A non-empty text with fewer than ``ngram_size`` words
    yields a single n-gram of all its words.
    """
    ngram_sets = []
    for chunk in arrays.iter_chunk_slices(texts, CHUNK_BYTES):
        word_hashes, word_counts = _hash_words(*arrays.flatten_to_bytes(texts[chunk]))
        starts = arrays.lengths_to_offsets(np.maximum(word_counts, ngram_size))
        padded = np.zeros(starts[-1] + ngram_size, np.uint64)
        padded[arrays.concat_ranges(starts[:-1], word_counts)] = word_hashes
        ngrams = np.zeros(starts[-1], np.uint64)
        for shift in range(ngram_size):
            ngrams = arrays.splitmix64(ngrams ^ padded[shift : shift + len(ngrams)])
        lengths = np.where(word_counts > 0, np.diff(starts) - ngram_size + 1, 0)
        for start, length in zip(starts.tolist(), lengths.tolist()):
            text_ngrams = np.sort(ngrams[start : start + length])
            ngram_sets.append(text_ngrams[arrays.changes(text_ngrams)])
    return np.concatenate(ngram_sets), np.array(
        [len(text_ngrams) for text_ngrams in ngram_sets]
    )


def compute_band_hashes(
    ngrams: np.ndarray, sizes: np.ndarray, banding: LshBanding, seed: int
) -> np.ndarray:
    """Return one row of band hashes per non-empty set. Each hash is salted with its band index."""
    starts = arrays.lengths_to_offsets(sizes)[:-1][sizes > 0]
    values = ngrams.astype(np.uint32) | 1
    multipliers = arrays.odd_multipliers(banding.bands * banding.rows, seed)
    permuted = np.empty_like(values)
    signatures = np.empty((len(multipliers), len(starts)), np.uint32)
    for multiplier, minhashes in zip(multipliers, signatures):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=minhashes
        )
    hashes = arrays.splitmix64(np.arange(banding.bands))[:, None]
    for row in signatures.reshape(banding.rows, banding.bands, len(starts)):
        hashes = arrays.splitmix64(hashes ^ row)
    return hashes.T


def count_shared_ngrams(
    ngrams: np.ndarray, sizes: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Count the n-grams that each left set shares with each right set other than itself.

    Frequent n-grams are counted by matrix multiplication, and rare ones by enumerating pairs.
    """
    ngram_ids = pa.array(ngrams).dictionary_encode().indices.to_numpy()
    doc_freq = np.bincount(ngram_ids)
    a, b = (_Postings(ngram_ids, sizes, side, doc_freq > 1) for side in (left, right))
    shared_counts = np.zeros((a.sets, b.sets), np.int32)
    pair_counts = a.counts * b.counts
    is_common = pair_counts * _PAIR_COST > shared_counts.size

    common_ids = np.flatnonzero(is_common)
    batch_size = math.ceil(_MAX_MATRIX_CELLS / max(shared_counts.shape))
    for start in range(0, len(common_ids), batch_size):
        batch = common_ids[start : start + batch_size]
        shared_counts += (a.matrix(batch).T @ b.matrix(batch)).astype(np.int32)

    rare_ids = np.flatnonzero(~is_common & (pair_counts > 0))
    for batch in np.split(
        rare_ids,
        np.flatnonzero(np.diff(np.cumsum(pair_counts[rare_ids]) // _MAX_MATRIX_CELLS)),
    ):
        left_ngram_ids = np.repeat(batch, a.counts[batch])
        flat_indices = np.repeat(
            a.holders(batch) * b.sets, b.counts[left_ngram_ids]
        ) + b.holders(left_ngram_ids)
        np.add.at(shared_counts.ravel(), flat_indices, np.int32(1))
    return shared_counts


class _Postings:
    """Inverted index from each selected n-gram id to the sets on one side that contain it."""

    def __init__(
        self,
        ngram_ids: np.ndarray,
        sizes: np.ndarray,
        side: slice,
        ngram_mask: np.ndarray,
    ):
        offsets = arrays.lengths_to_offsets(sizes)
        self.sets = side.stop - side.start
        ngram_ids = ngram_ids[offsets[side.start] : offsets[side.stop]]
        is_selected = ngram_mask[ngram_ids]
        ngram_ids = ngram_ids[is_selected]
        set_ids = np.repeat(np.arange(self.sets), sizes[side])[is_selected]
        self.counts = np.bincount(ngram_ids, minlength=len(ngram_mask))
        self._starts = arrays.lengths_to_offsets(self.counts)
        self._owners = np.sort(ngram_ids.astype(np.int64) << 32 | set_ids).astype(
            np.int32
        )

    def holders(self, ngram_ids: np.ndarray) -> np.ndarray:
        return self._owners[
            arrays.concat_ranges(self._starts[ngram_ids], self.counts[ngram_ids])
        ]

    def matrix(self, ngram_ids: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(ngram_ids), self.sets), np.float32)
        matrix[
            np.repeat(np.arange(len(ngram_ids)), self.counts[ngram_ids]),
            self.holders(ngram_ids),
        ] = 1
        return matrix


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash (the sum of its 8-byte block hashes) and each text's word count."""
    data = np.insert(data, offsets, ord(" "))
    boundaries = np.flatnonzero(arrays.changes(arrays.is_space(data)))[1:]
    starts, ends = boundaries[::2], boundaries[1::2]
    block_counts = (ends - starts + 7) // 8
    offset_in_word = 8 * arrays.concat_ranges(0, block_counts)
    block_starts = np.repeat(starts, block_counts) + offset_in_word
    excess_bytes = np.maximum(block_starts + 8 - np.repeat(ends, block_counts), 0)
    values = arrays.sliding_uint64(data)[block_starts] << (8 * excess_bytes).view(
        np.uint64
    )
    values = arrays.splitmix64(
        values ^ arrays.splitmix64(offset_in_word + excess_bytes)
    )
    word_counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return (
        np.add.reduceat(values, arrays.lengths_to_offsets(block_counts)[:-1]),
        word_counts,
    )
