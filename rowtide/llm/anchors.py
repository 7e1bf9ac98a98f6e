"""Minimizer anchors: substrings shared by identical strings and by many overlapping windows."""

from __future__ import annotations

import numpy as np

from rowtide.llm import arrays

_SEED_BYTES = 7

# Pack each seed's hash and position into one integer, so the minimum also gives the argmin.
_POSITION_MASK = 2**22 - 1


class Anchors:
    """Mod-minimizers (Groot Koerkamp and Pibiri, 2024) for fixed-length byte windows.

    A window's anchor starts at the offset of its minimum-hash seed, modulo ``reach``. For 50-byte
    windows, the anchor is 29 bytes long and is shared by about 15 consecutive windows.
    """

    def __init__(self, length: int, num_buckets: int) -> None:
        self._length, self._buckets = length, num_buckets
        self._seed_bytes = min(_SEED_BYTES, length)
        self._seeds = length - self._seed_bytes + 1
        self.reach = min(max(1, self._seeds // 2), 255)

    def places(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor start position for the window at each position in a shard."""
        min_hashes = arrays.sliding_uint64(data, self._seeds - 1) << (
            64 - 8 * self._seed_bytes
        )
        min_hashes *= np.uint64(0x9E3779B97F4A7C15)
        min_hashes &= ~np.uint64(_POSITION_MASK)
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        span = 1
        while span < self._seeds:
            step = min(span, self._seeds - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        positions = np.arange(len(min_hashes), dtype=np.int32)
        offsets = (min_hashes.astype(np.int32) & _POSITION_MASK) - positions
        return positions + offsets - offsets // self.reach * self.reach

    def keys(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a key per anchor, with its bucket in the high 32 bits and hash in the low 32."""
        hashes = hash_substrings(data, starts, self._length - self.reach + 1)
        return ((hashes >> 32) % self._buckets << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )


def hash_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each start position."""
    words = arrays.sliding_uint64(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = arrays.splitmix64(
            hashes ^ words[starts + offset] << 8 * max(0, offset + 8 - length)
        )
    return hashes
