"""Executor-side steps of :mod:`rowtide.llm.repeats`, run per text group or message bucket.

Each row of a group has the group id in ``group``, a document id in ``owner`` and binary ``text``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtide.llm import arrays
from rowtide.llm.anchors import Anchors, hash_substrings
from rowtide.llm.cluster import count_partitions
from rowtide.llm.parcels import (
    as_records,
    pack_messages,
    concat_messages,
    unpack_messages,
)
from rowtide.llm.suffixes import MAX_SHARD_BYTES, MergedSuffixes, find_first_occurrences

REPEAT_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"

# Number of shards per anchor bucket and per merge bucket.
_ANCHOR_BUCKET_SHARDS = 16
_MERGE_BUCKET_SHARDS = 2

# Number of batches a bucket uses to merge one shard's worth of fragments.
_MERGE_STEPS = 8

_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("log_count", "u1")])
_SHARED_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("crowded", "?")])

# A run of consecutive substrings in a group: either confirmed repeats, or back-references to
# ``origin`` earlier in the same document, which are repeats only if the substrings there are.
_REPEAT_DTYPE = np.dtype([("start", "<u4"), ("strings", "<u4"), ("origin", "<u4")])
_CONFIRMED_SENTINEL = np.uint32(2**32 - 1)


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration for the repeated substring search. Only ``length`` affects the result.

    Attributes:
        length: Minimum length of a repeated substring, in bytes.
        shard_bytes: Average shard size, up to 1 MiB. A task needs 100 times this in memory.
        crowd: Skew threshold. An anchor with at least this many occurrences is a hot key, and its
            substrings are distributed across all buckets.
    """

    length: int = 50
    shard_bytes: int = 2**20
    crowd: int = 50_000

    def __post_init__(self) -> None:
        if not 1 <= self.length <= self.shard_bytes <= 2**20:
            raise ValueError(
                "the settings must satisfy 1 <= length <= shard_bytes <= 2**20"
            )


class _GroupBuffer:
    """One group's texts, concatenated in a deterministic order regardless of input order."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("owner", "ascending"), ("text", "ascending")])
        self.number = rows["group"][0].as_py()
        self.data, self.offsets = arrays.flatten_to_bytes(self.rows["text"])

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def shards(self, search: RepeatSearch) -> Iterator[_Shard]:
        """Yield one shard, or several overlapping by ``length - 1`` bytes for very long texts."""
        max_bytes = min(2 * search.shard_bytes, MAX_SHARD_BYTES)
        doc_ids = self.rows["owner"].to_numpy()
        for start in range(
            0, len(self.data) - search.length + 1, max_bytes - search.length + 1
        ):
            data = self.data[start : start + max_bytes]
            sizes = np.diff(np.clip(self.offsets - start, 0, len(data)))
            valid_counts = np.maximum(sizes - search.length + 1, 0)
            run_lengths = np.column_stack((valid_counts, sizes - valid_counts)).ravel()
            valid = np.repeat(np.tile([True, False], len(sizes)), run_lengths)
            yield _Shard(start, data, valid, np.repeat(doc_ids, sizes))


@dataclass(frozen=True)
class _Shard:
    """A group's bytes from ``start``, with per-byte document ids and a substring start mask."""

    start: int
    data: np.ndarray
    valid: np.ndarray
    owners: np.ndarray


class ShardedRepeatSearch:
    """The search steps, in execution order, for a corpus split into ``n_groups`` groups."""

    def __init__(self, search: RepeatSearch, n_groups: int) -> None:
        self.search = search
        self.anchors = Anchors(
            search.length, count_partitions(n_groups, _ANCHOR_BUCKET_SHARDS)
        )
        self.merge_buckets = count_partitions(n_groups, _MERGE_BUCKET_SHARDS)
        # Adjacent substrings with the same anchor are shuffled as a single text fragment.
        self.width = search.length + self.anchors.reach - 1
        header_fields = [
            ("owner", "<i8"),
            ("start", "<u4"),
            ("route", "<u4"),
            ("strings", "u1"),
        ]
        self.fragment = np.dtype([*header_fields, ("text", "u1", (self.width,))])

    def list_anchors(self, texts: pa.Table) -> pa.Table:
        """Send each shard's distinct anchors to their buckets."""
        group, messages = _GroupBuffer(texts), []
        for shard in group.shards(self.search):
            anchor_positions = self.anchors.places(shard.data)[shard.valid]
            keys = np.sort(
                self.anchors.keys(
                    shard.data, anchor_positions[arrays.changes(anchor_positions)]
                )
            )
            run_starts, counts = arrays.find_runs(arrays.changes(keys))
            records = as_records(
                _ANCHOR_DTYPE, keys[run_starts], np.ceil(np.log2(counts))
            )
            messages.append(
                pack_messages(keys[run_starts] >> 32, group.number, records)
            )
        return concat_messages(messages)

    def match_anchors(self, messages: pa.Table) -> pa.Table:
        """Find anchors that occur in multiple shards and send them back to their groups."""
        anchors, senders = unpack_messages(messages, _ANCHOR_DTYPE)
        _, inverse, shard_counts = np.unique(
            anchors["hash"], return_inverse=True, return_counts=True
        )
        is_hot = np.bincount(inverse, 2.0 ** anchors["log_count"]) >= self.search.crowd
        is_shared = shard_counts[inverse] > 1
        records = as_records(
            _SHARED_ANCHOR_DTYPE, anchors["hash"][is_shared], is_hot[inverse[is_shared]]
        )
        return pack_messages(
            senders[is_shared], messages["receiver"][0].as_py(), records
        )

    def search_shards(self, texts: pa.Table, messages: pa.Table) -> pa.Table:
        """Find repeats within each shard and emit candidates for cross-shard matching.

        The repeats are forwarded as ``settled`` messages so the suffix array is built only once.
        """
        group, (anchors, buckets), outgoing = (
            _GroupBuffer(texts),
            unpack_messages(messages, _SHARED_ANCHOR_DTYPE),
            [],
        )
        shared_keys = buckets << 32 | anchors["hash"]
        for shard in group.shards(self.search):
            _, duplicates, origins = find_first_occurrences(
                shard.data, shard.valid, self.search.length
            )
            records = _find_intra_shard_repeats(shard, duplicates, origins)
            target_buckets = np.full(len(records), group.number % self.merge_buckets)
            outgoing.append(
                pack_messages(target_buckets, group.number, records, settled=True)
            )
            shard.valid[duplicates] = False
            target_buckets, fragments = self._fragments(
                shard, shared_keys, shared_keys[anchors["crowded"]]
            )
            outgoing.append(pack_messages(target_buckets, group.number, fragments))
        return concat_messages(outgoing)

    def merge_shards(self, messages: pa.Table) -> pa.Table:
        """Merge the shards' candidate substrings in document id order and return the repeats."""
        local_repeats, local_senders = unpack_messages(
            messages.filter(messages["settled"]), _REPEAT_DTYPE
        )
        fragments, senders = unpack_messages(
            messages.filter(pc.invert(messages["settled"])), self.fragment
        )
        order = np.argsort(fragments["owner"])
        fragments = fragments.take(order)
        senders = senders[order]
        rows, edges = np.nonzero(
            np.diff(self._merge(fragments), prepend=False, append=False)
        )
        rows = rows[::2]
        starts = edges[::2]
        stops = edges[1::2]
        merged_repeats = as_records(
            _REPEAT_DTYPE,
            fragments["start"][rows] + starts,
            stops - starts,
            _CONFIRMED_SENTINEL,
        )
        return pack_messages(
            np.append(local_senders, senders[rows]),
            0,
            np.append(local_repeats, merged_repeats),
        )

    def cut_repeats(
        self, texts: pa.Table, messages: pa.Table, whole_characters: bool
    ) -> pa.Table:
        """Remove repeated spans from a group's texts.

        The :data:`REPEAT_RESULT_SCHEMA` columns replace ``group``, ``owner`` and ``text``.
        """
        return _remove_repeated_spans(
            _GroupBuffer(texts), messages, self.search.length, whole_characters
        )

    def _merge(self, fragments: np.ndarray) -> np.ndarray:
        """Return a mask of the substrings that also occur in a document with a lower id.

        Fragments must be sorted by ``owner``. They are deduplicated first, and a fragment is
        merged only if another distinct fragment has the same routing key.
        """
        content = np.column_stack((fragments["text"], fragments["strings"]))
        _, first_idx, inverse, _ = np.unique_all(
            content.view(f"S{self.width + 1}").ravel()
        )
        _, _, route_idx, route_counts = np.unique_all(fragments["route"][first_idx])
        candidates = np.sort(first_idx[route_counts[route_idx] > 1])
        merged = MergedSuffixes(self.search.length)
        start_mask = np.arange(self.width) < fragments["strings"][:, None]
        doc_ids = fragments["owner"]
        is_repeat = np.zeros_like(start_mask)
        batch_size = count_partitions(
            self.search.shard_bytes, _MERGE_STEPS * self.width
        )
        for start in range(0, len(candidates), batch_size):
            batch = candidates[start : start + batch_size]
            is_repeat[batch] = merged.add(
                fragments["text"][batch], start_mask[batch], doc_ids[batch]
            )
        is_duplicate = doc_ids[first_idx[inverse]] < doc_ids
        return np.where(
            is_duplicate[:, None], start_mask, is_repeat[first_idx[inverse]]
        )[:, : self.anchors.reach]

    def _fragments(
        self, shard: _Shard, shared_keys: np.ndarray, hot_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return merge buckets and fragments for the shard's substrings with a shared anchor."""
        positions = np.flatnonzero(shard.valid)
        length = self.search.length
        anchor_positions = self.anchors.places(shard.data)[positions]
        follows_gap = arrays.changes(positions - np.arange(len(positions)))
        run_starts, counts = arrays.find_runs(
            arrays.changes(anchor_positions) | follows_gap
        )
        starts = positions[run_starts]
        keys = self.anchors.keys(shard.data, anchor_positions[run_starts])
        is_hot = _is_in(keys, hot_keys)
        is_unsplit = _is_in(keys, shared_keys) & ~is_hot
        hot_starts = arrays.concat_ranges(starts[is_hot], counts[is_hot])
        routing_keys = np.append(
            arrays.splitmix64(keys[is_unsplit]),
            hash_substrings(shard.data, hot_starts, length),
        )
        starts = np.concatenate((starts[is_unsplit], hot_starts))
        counts = np.concatenate((counts[is_unsplit], np.ones_like(hot_starts)))
        padded = np.append(shard.data, np.zeros(self.width, np.uint8))
        texts = np.lib.stride_tricks.sliding_window_view(padded, self.width)[starts]
        texts *= np.arange(self.width) < (counts + length - 1)[:, None]
        fields = (
            shard.owners[starts],
            shard.start + starts,
            routing_keys,
            counts,
            texts,
        )
        buckets = (routing_keys >> 32) % self.merge_buckets
        return buckets.view(np.int64), as_records(self.fragment, *fields)


def _find_intra_shard_repeats(
    shard: _Shard, duplicates: np.ndarray, origins: np.ndarray
) -> np.ndarray:
    """Run-length encode the substrings at ``duplicates``, which first occur at ``origins``."""
    order = np.argsort(duplicates)
    duplicates = duplicates[order]
    origins = origins[order]
    is_confirmed = shard.owners[origins] < shard.owners[duplicates]
    shard_offset = np.int64(shard.start)
    follows_gap = arrays.changes(duplicates - np.arange(len(duplicates)))
    run_starts, counts = arrays.find_runs(
        follows_gap | arrays.changes(np.where(is_confirmed, 0, duplicates - origins))
    )
    origins = np.where(
        is_confirmed[run_starts],
        _CONFIRMED_SENTINEL,
        shard_offset + origins[run_starts],
    )
    return as_records(
        _REPEAT_DTYPE, shard_offset + duplicates[run_starts], counts, origins
    )


def _resolve_repeat_ranges(
    repeats: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Resolve back-references and return the starts and stops of each document's repeat runs."""
    confirmed = repeats[repeats["origin"] == _CONFIRMED_SENTINEL]
    backrefs = repeats[repeats["origin"] != _CONFIRMED_SENTINEL]
    deltas = np.zeros(offsets[-1] + 1, np.int8)
    deltas[confirmed["start"]] += 1
    deltas[confirmed["start"] + confirmed["strings"]] -= 1
    is_repeat = np.cumsum(deltas, dtype=np.int8).view(bool)
    batch_ids = arrays.lengths_to_offsets(backrefs["strings"])[:-1] // MAX_SHARD_BYTES
    for batch in np.split(backrefs, np.flatnonzero(np.diff(batch_ids)) + 1):
        origin_is_repeat = is_repeat[
            arrays.concat_ranges(batch["origin"], batch["strings"])
        ]
        is_repeat[arrays.concat_ranges(batch["start"], batch["strings"])] = (
            origin_is_repeat
        )
    split_points = np.unique(offsets[is_repeat[offsets] & is_repeat[offsets - 1]])
    edges = np.sort(
        np.r_[
            np.flatnonzero(np.diff(is_repeat, prepend=False)),
            split_points,
            split_points,
        ]
    )
    return edges[::2], edges[1::2]


def _remove_repeated_spans(
    group: _GroupBuffer, messages: pa.Table, length: int, whole_characters: bool
) -> pa.Table:
    """Merge repeated substrings into spans and return each row's spans and remaining bytes."""
    starts, stops = _resolve_repeat_ranges(
        unpack_messages(messages, _REPEAT_DTYPE)[0], group.offsets
    )
    ends = stops + length - 1
    rows = group.row_at(starts)
    if whole_characters:
        is_continuation_byte = np.append(group.data & 0xC0 == 0x80, False)
        is_continuation_byte[group.offsets] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    ends = np.maximum.accumulate(ends)
    is_span_start = arrays.changes(rows)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    run_starts, counts = arrays.find_runs(is_span_start)
    starts = starts[run_starts]
    ends = ends[run_starts + counts - 1]
    rows = rows[run_starts]

    sizes = np.diff(group.offsets)
    n_removed = np.bincount(rows, ends - starts, len(sizes)).astype(np.int64)
    segment_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=len(group.data)
    )
    remaining_bytes = group.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    spans = pa.StructArray.from_arrays(
        [starts - group.offsets[rows], ends - group.offsets[rows]], ["start", "end"]
    )
    span_offsets = arrays.lengths_to_offsets(
        np.bincount(rows, minlength=len(sizes))
    ).astype(np.int32)
    passthrough = group.rows.drop_columns(["owner", "text", "group"])
    result_columns = {
        "n_bytes": sizes,
        "n_removed": n_removed,
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": arrays.to_binary_array(
            remaining_bytes, arrays.lengths_to_offsets(sizes - n_removed)
        ),
    }
    return pa.table(
        dict(zip(passthrough.column_names, passthrough.columns)) | result_columns
    )


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set)).to_numpy(zero_copy_only=False)
