"""Order MinHash fingerprints (Marçais et al., 2019), a locality-sensitive hash for edit distance.

Standard MinHash treats a text as a set, so it ignores repetition and reordering. Order MinHash tags
each k-mer with its occurrence number so that repeats count. Each hash function selects the few
k-mers with the smallest hashes, and these are hashed together in text order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, length, lit, sequence, substring, when

from rowtide.llm import arrays
from rowtide.llm.cluster import with_text_columns

_HEX_DIGITS_PER_TUPLE = 8
_MAX_MATRIX_CELLS = 2**17

# Texts are padded with a byte that never occurs in UTF-8, so even the shortest have k-mers.
_PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprint settings. Fingerprints are comparable only if built with the same settings.

    Attributes:
        k: K-mer length in UTF-8 bytes, at most eight.
        selected: Number of k-mers per tuple. Higher values increase sensitivity to order.
        hashes: Number of tuples per fingerprint. Higher values estimate similarity more precisely.
    """

    k: int = 8
    selected: int = 2
    hashes: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.k <= 8 or self.selected < 1 or self.hashes < 1:
            raise ValueError(
                "k must be from 1 to 8, and selected and hashes must be positive"
            )


def with_fingerprint(
    docs: DataFrame,
    settings: OrderMinHash = OrderMinHash(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint of each document's full text, with eight hex digits per tuple.

    The fingerprint depends only on the text, so identical texts have identical fingerprints. Null
    is treated as an empty string.
    """
    multipliers = arrays.odd_multipliers(settings.hashes, settings.seed)

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        data, offsets = arrays.flatten_to_bytes(texts)
        hashes = np.zeros((len(texts), settings.hashes), np.uint64)
        tuples = np.empty((*hashes.shape, settings.selected), np.uint32)
        for row, text_bytes in enumerate(np.split(data, offsets[1:-1])):
            tuples[row] = _select_kmers(text_bytes, settings, multipliers)
        for i in range(settings.selected):
            hashes = arrays.splitmix64(hashes ^ tuples[:, :, i])
        return [
            pa.array([row.tobytes().hex() for row in hashes.astype(">u4")], pa.string())
        ]

    return with_text_columns(
        docs, compute_fingerprints, f"{output_col} string", text_col
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching tuples, from 0 to 1. Null if either fingerprint is null."""
    left, right = left.cast("binary"), right.cast("binary")
    starts = sequence(lit(1), length(left), lit(_HEX_DIGITS_PER_TUPLE))
    matches = F.filter(
        starts,
        lambda pos: substring(left, pos, _HEX_DIGITS_PER_TUPLE)
        == substring(right, pos, _HEX_DIGITS_PER_TUPLE),
    )
    return when(right.isNotNull(), array_size(matches) / array_size(starts))


def _select_kmers(
    data: np.ndarray, settings: OrderMinHash, multipliers: np.ndarray
) -> np.ndarray:
    """Return the hashes of the k-mers selected by each hash function, in text order."""
    padding = np.full(settings.k, _PADDING_BYTE, np.uint8)
    kmers = arrays.sliding_uint64(np.concatenate((padding[1:], data, padding)))[
        : len(data) + settings.k
    ]
    keys = arrays.splitmix64(kmers << 64 - 8 * settings.k) << 32
    keys |= (indices := np.arange(len(keys), dtype=np.uint64))
    keys.sort()
    kmers = keys >> 32
    positions = keys.astype(np.uint32)
    occurrence = indices - np.maximum.accumulate(indices * arrays.changes(kmers))
    occurrence_hashes = (
        arrays.splitmix64(occurrence << 32 | kmers).astype(np.uint32) | 1
    )

    selected = np.empty((settings.hashes, settings.selected), np.intp)
    batch_size = max(1, _MAX_MATRIX_CELLS // len(occurrence_hashes))
    for start in range(0, settings.hashes, batch_size):
        permuted = multipliers[start : start + batch_size, None] * occurrence_hashes
        for rank in range(settings.selected):
            selected[start : start + batch_size, rank] = min_indices = permuted.argmin(
                axis=1
            )
            permuted[np.arange(len(min_indices)), min_indices] = 2**32 - 1
    return kmers[
        np.take_along_axis(selected, positions[selected].argsort(axis=1), axis=1)
    ]
