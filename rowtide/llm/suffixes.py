"""Per-shard suffix arrays, longest common prefix (LCP) arrays, and merging by binary search.

Only the first ``depth`` bytes of a suffix matter for finding repeats of that length, so sorting
and comparison stop there. Shards are treated as zero-padded at the end.
"""

from __future__ import annotations

import numpy as np

from rowtide.llm.arrays import changes, sliding_uint64

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
POSITION_BITS = 21
MAX_SHARD_BYTES = 2**POSITION_BITS - 1

_INITIAL_PREFIX_BYTES = 5
_LANE_LENGTH = 64


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first ``depth`` bytes, breaking ties by position.

    Uses Larsson-Sadakane prefix doubling. Suffixes with equal prefixes form a group, ranked by its
    index in the array. Each pass sorts only groups with multiple members, by the rank of the
    suffix that follows the prefix, which doubles the sorted prefix length.
    """
    if len(data) > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    prefix_len = min(depth, _INITIAL_PREFIX_BYTES)
    order = np.empty(len(data), np.int32)
    rank = np.zeros(len(data) + depth, np.int32)
    slots = np.arange(len(data), dtype=np.int32)
    keys = (sliding_uint64(data).byteswap() >> (64 - 8 * prefix_len)).view(np.int64)
    suffixes = slots
    while len(slots):
        keys <<= POSITION_BITS
        keys |= suffixes
        keys.sort()
        order[slots] = suffixes = keys & MAX_SHARD_BYTES
        if prefix_len == depth:
            break
        keys >>= POSITION_BITS
        is_group_start = changes(keys)
        rank[suffixes] = group_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        step = min(prefix_len, depth - prefix_len)
        keys = group_ranks[unsorted].astype(np.int64) << POSITION_BITS
        keys |= rank[step:][suffixes]
        prefix_len += step
    return order


def build_lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each suffix array entry and its predecessor, capped at ``depth``.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one byte from one suffix to the
    next, so comparison resumes at that offset. The text is split into lanes that are processed in
    lockstep for vectorisation.
    """
    n_lanes = -(-len(data) // _LANE_LENGTH)
    words = sliding_uint64(data, _LANE_LENGTH + depth)
    predecessors = np.arange(n_lanes * _LANE_LENGTH, dtype=np.int32)
    predecessors[order[1:]] = order[:-1]
    lane_lcp = np.empty((_LANE_LENGTH, n_lanes), np.int32)
    pos = np.arange(n_lanes) * _LANE_LENGTH
    match_len = np.zeros(n_lanes, np.int64)
    last_pred = -2
    for step, pred in enumerate(predecessors.reshape(n_lanes, _LANE_LENGTH).T.copy()):
        # Ties at full depth are not in byte order, so their LCP carries over only to the same pair.
        match_len = np.maximum(match_len - 1, 0) * (
            (match_len < depth) | (pred == last_pred + 1)
        )
        increment = _count_common_prefix_bytes(
            words[pos + match_len], words[pred + match_len]
        )
        match_len += increment
        active = np.flatnonzero((increment == 8) & (match_len < depth))
        while len(active):
            offset = match_len[active]
            increment = _count_common_prefix_bytes(
                words[pos[active] + offset], words[pred[active] + offset]
            )
            match_len[active] = offset = offset + increment
            active = active[(increment == 8) & (offset < depth)]
        lane_lcp[step] = match_len = np.minimum(match_len, depth)
        pos, last_pred = pos + 1, pred
    lcp = lane_lcp.T.ravel()[order]
    lcp[:1] = 0
    return lcp


def find_first_occurrences(
    data: np.ndarray, start_mask: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group identical substrings of ``length`` bytes that start where ``start_mask`` is set.

    Returns the first position of each distinct substring, in byte order; the positions of all
    duplicates; and the position of each duplicate's first occurrence.
    """
    order = build_suffix_array(data, length)
    group_ids = np.cumsum(build_lcp_array(data, order, length) < length, dtype=np.int32)
    is_selected = start_mask[order]
    positions = order[is_selected]
    is_group_start = changes(group_ids[is_selected])
    first_positions = positions[is_group_start]
    dup_idx = np.flatnonzero(~is_group_start)
    return (
        first_positions,
        positions[dup_idx],
        first_positions[dup_idx - np.arange(len(dup_idx)) - 1],
    )


class MergedSuffixes:
    """Sorted index of the distinct substrings added so far, each with its first document id."""

    def __init__(self, length: int) -> None:
        self._length = length
        self._strings = np.empty(0, f"S{length}")
        self._owners = np.empty(0, np.int64)

    def add(
        self, texts: np.ndarray, start_mask: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Merge in a shard and flag its substrings that also occur in a document with a lower id.

        Binary search finds each substring's existing entry or insertion point. The suffix array
        of the texts containing new substrings then gives the insertion order.

        Args:
            texts: Equal-length texts as rows of bytes.
            start_mask: For each byte, whether a substring starts there.
            doc_ids: Document id of each text. Must be non-decreasing within and across shards.
        """
        width = texts.shape[1]
        starts = np.flatnonzero(start_mask)
        windows = np.ndarray(
            texts.size - self._length + 1, self._strings.dtype, texts, strides=(1,)
        )
        substrings = windows[starts]
        substring_doc_ids = doc_ids[starts // width]
        insert_idx = np.searchsorted(self._strings, substrings)
        is_indexed = insert_idx < len(self._strings)
        is_indexed[is_indexed] = (
            self._strings[insert_idx[is_indexed]] == substrings[is_indexed]
        )
        first_doc_ids = substring_doc_ids.copy()
        first_doc_ids[is_indexed] = self._owners[insert_idx[is_indexed]]

        new_idx = np.full(texts.shape, -1, np.int32)
        new_idx.ravel()[starts[~is_indexed]] = np.flatnonzero(~is_indexed)
        row_has_new = new_idx.max(axis=1) >= 0
        new_idx = new_idx[row_has_new].ravel()
        occurrences = find_first_occurrences(
            texts[row_has_new].ravel(), new_idx >= 0, self._length
        )
        first_idx, dup_idx, origin_idx = (
            new_idx[positions] for positions in occurrences
        )
        first_doc_ids[dup_idx] = substring_doc_ids[origin_idx]
        self._strings = np.insert(
            self._strings, insert_idx[first_idx], substrings[first_idx]
        )
        self._owners = np.insert(
            self._owners, insert_idx[first_idx], substring_doc_ids[first_idx]
        )

        is_repeat = np.zeros(texts.shape, bool)
        is_repeat.ravel()[starts] = first_doc_ids < substring_doc_ids
        return is_repeat


def _count_common_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the leading bytes shared by two little-endian words."""
    difference = left ^ right
    return np.bitwise_count(~difference & (difference - 1)) >> 3
