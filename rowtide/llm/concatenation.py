"""Merge the encodings of consecutive text chunks into the exact encoding of the full text."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rowtide.llm.pieces import PieceEncoder

# The initial number of characters re-encoded on each side of a boundary, the window's growth
# factor, and the number of tokens that must match between the window and each side.
_INITIAL_WINDOW_SIZE = 64
_WINDOW_GROWTH_FACTOR = 4
_MIN_MATCHING_TOKENS = 4


class EncodedText(NamedTuple):
    """A text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def concatenate(chunks: Sequence[EncodedText], encode: PieceEncoder) -> EncodedText:
    """Return the encoding of the concatenated chunks, merging them pairwise in a binary tree."""
    if len(chunks) == 1:
        return chunks[0]
    mid = len(chunks) // 2
    return _merge_encodings(
        concatenate(chunks[:mid], encode), concatenate(chunks[mid:], encode), encode
    )


def _merge_encodings(
    left: EncodedText, right: EncodedText, encode: PieceEncoder
) -> EncodedText:
    """Merge two encodings by re-encoding a boundary window, grown until it matches both sides.

    A token sequence is the encoding of a text if and only if every adjacent pair of tokens is the
    encoding of the text it covers. Two encodings can therefore be spliced wherever they have the
    same token at the same offset.
    """
    lookbehind = lookahead = _INITIAL_WINDOW_SIZE
    while True:
        tail = left.text[-lookbehind:]
        head = right.text[:lookahead]
        tail_ids = (
            left.ids if len(tail) == len(left.text) else encode(pa.array([tail]))[0]
        )
        head_ids = (
            right.ids if len(head) == len(right.text) else encode(pa.array([head]))[0]
        )
        window_ids, _ = encode(pa.array([tail + head]))
        left_trim = _count_replaced_tokens(
            left, tail, left.ids[::-1], tail_ids[::-1], window_ids[::-1]
        )
        right_trim = _count_replaced_tokens(
            right, head, right.ids, head_ids, window_ids
        )
        if left_trim is not None and right_trim is not None:
            boundary_ids = window_ids[
                len(tail_ids) - left_trim : len(window_ids) - len(head_ids) + right_trim
            ]
            ids = (
                left.ids[: len(left.ids) - left_trim],
                boundary_ids,
                right.ids[right_trim:],
            )
            return EncodedText(left.text + right.text, np.concatenate(ids))
        lookbehind *= _WINDOW_GROWTH_FACTOR if left_trim is None else 1
        lookahead *= _WINDOW_GROWTH_FACTOR if right_trim is None else 1


def _count_replaced_tokens(
    side: EncodedText,
    overlap: str,
    side_ids: np.ndarray,
    overlap_ids: np.ndarray,
    window_ids: np.ndarray,
) -> int | None:
    """Return how many of a side's tokens the window replaces, or None if no splice point is safe.

    All id arrays are ordered away from the boundary. ``overlap`` is the text shared by the side and
    the window. Its standalone encoding aligns the other two arrays: it starts where the side starts
    and ends where the window ends.
    """
    if len(overlap) == len(side.text):
        return len(side_ids)
    # Unicode normalization can move an accent past any number of combining marks, but not a letter.
    if all(unicodedata.category(char).startswith("M") for char in overlap):
        return None
    prefix_len = _common_prefix_length(side_ids, overlap_ids)
    suffix_len = _common_prefix_length(window_ids[::-1], overlap_ids[::-1])
    return (
        prefix_len
        if prefix_len + suffix_len - len(overlap_ids) >= _MIN_MATCHING_TOKENS
        else None
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.append(left[:min_len] != right[:min_len], True).argmax())
