"""Executor-side byte-level BPE: pre-tokenization, merging and decoding."""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from functools import cache, lru_cache
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from rowtide.llm import arrays
from rowtide.llm.pieces import ID_TYPE, PieceEncoder, load_tokenizer

# Regex used by a byte-level pre-tokenizer when no custom pattern is configured.
_DEFAULT_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Maximum piece length for vectorized merging. Longer pieces would slow down the whole batch.
_SHORT_CHARS = 32

# A full pass over a word is efficient if it applies at least one merge per _RECURS_WITHIN symbols.
# Up to _POOR_PASSES inefficient passes are allowed, since the ends of a run merge differently.
_RECURS_WITHIN, _POOR_PASSES = 100, 12


class BytePairModel:
    """The vocabulary and merges of a byte-level BPE tokenizer, loaded from its JSON definition.

    Normalization is delegated to the tokenizers library, whose Unicode tables define it. So is
    pre-tokenization of pieces with characters whose category differs between Unicode versions.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        self._split_short = regex.compile(_get_split_pattern(spec)).findall
        self._split_any = tokenizer.pre_tokenizer.pre_tokenize_str
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_pattern = (
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        self._split_added = re.compile(f"({added_pattern})").split
        short_pattern = (
            f"(?:(?!{added_pattern})[{_stable_char_class()}]){{,{_SHORT_CHARS}}}"
        )
        self._is_short = re.compile(short_pattern).fullmatch

        vocab = spec["model"]["vocab"]
        word_suffix = spec["model"]["end_of_word_suffix"] or ""
        pairs = (
            p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]
        )
        left, right, self._merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        ).T
        self._ranks = pd.Index(left << 32 | right)
        ranked_merges = enumerate(self._merged.tolist())
        self._merges = dict(zip(zip(left.tolist(), right.tolist()), ranked_merges))
        # A merge whose output feeds a lower-rank merge must be applied one position at a time.
        first_use = np.full(max(vocab.values()) + 1, len(left))
        np.minimum.at(
            first_use, np.append(left, right), np.tile(np.arange(len(left)), 2)
        )
        self._interrupts = first_use[self._merged] < np.arange(len(left))
        self._inner = np.array([vocab[char] for char in _CHAR_TO_BYTE])
        self._final = np.array([vocab[char + word_suffix] for char in _CHAR_TO_BYTE])
        self.encode = PieceEncoder(self._encode_pieces)

        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        to_bytes = _token_to_bytes if spec["decoder"] else str.encode
        self.size = max(id_to_token) + 1
        self._spellings = pa.array(
            [to_bytes(id_to_token.get(i, "")) for i in range(self.size)]
        )
        self._separator = b"" if spec["decoder"] else b" "

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the token ids between each pair of consecutive offsets into a string."""
        tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._spellings.take(ids)
        )
        return pa.array(
            arrays.to_python_strings(pc.binary_join(tokens, self._separator)),
            pa.string(),
        )

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        is_short = list(map(self._is_short, pieces))
        encoded_short = iter(self._encode_together(list(compress(pieces, is_short))))
        return [
            next(encoded_short) if flag else self._encode_alone(p)
            for p, flag in zip(pieces, is_short)
        ]

    def _encode_together(self, pieces: list[str]) -> np.ndarray:
        words = list(
            map(self._split_short, self._normalize("\0".join(pieces)).split("\0"))
        )
        data, offsets = arrays.flatten_to_bytes(
            pa.array(list(chain.from_iterable(words)), pa.string())
        )
        symbols = self._inner[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._final[data[last_positions]]
        merged = self._merge_together(symbols, offsets)
        bounds = arrays.lengths_to_offsets(merged >= 0)[
            offsets[arrays.lengths_to_offsets(list(map(len, words)))]
        ]
        return arrays.to_binary_array(
            merged[merged >= 0].astype(ID_TYPE), bounds
        ).to_numpy(False)

    def _merge_together(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge a batch of words, right-padding each word's tokens with -1 to its original length.

        Words of equal length form the rows of a matrix. Each row applies its lowest-rank merge
        (leftmost on ties), then moves to the matrix of words that are one symbol shorter.
        """
        lengths = np.diff(offsets)
        merged = np.full(len(symbols), -1)
        starts, rows = offsets[:0], symbols[:0]
        for width in range(lengths.max(initial=0), 0, -1):
            new_starts = offsets[:-1][lengths == width]
            columns = np.arange(width)
            starts = np.append(starts, new_starts)
            rows = np.append(rows, symbols[new_starts[:, None] + columns]).reshape(
                -1, width
            )
            ranks = np.full(rows.shape, -1)
            pairs = rows[:, :-1] << 32 | rows[:, 1:]
            ranks[:, :-1] = self._ranks.get_indexer(pairs.ravel()).reshape(pairs.shape)
            row_idx = np.arange(len(rows))
            merge_pos = ranks.view(np.uint64).argmin(axis=1)
            done = ranks[row_idx, merge_pos] < 0
            merged[starts[done, None] + columns] = rows[done]
            rows[row_idx, merge_pos] = self._merged[ranks[row_idx, merge_pos]]
            starts = starts[~done]
            rows = rows[(columns != merge_pos[:, None] + 1) & ~done[:, None]]
        return merged

    def _encode_alone(self, piece: str) -> bytes:
        ids = []
        for i, part in enumerate(self._split_added(piece)):
            if i % 2:
                ids.append(self._added[part])
                continue
            for word, _ in self._split_any(self._normalize(part)):
                ids += self._merge_alone(np.frombuffer(_token_to_bytes(word), np.uint8))
        return np.array(ids, ID_TYPE).tobytes()

    def _merge_alone(self, word: np.ndarray) -> list[int]:
        """Apply BPE merges to a single word of any length, using a heap of candidate merges."""
        symbols = self._merge_repeats(
            np.append(self._inner[word[:-1]], self._final[word[-1]])
        )
        get_merge, size, symbols = (
            self._merges.get,
            len(symbols),
            [*symbols.tolist(), None],
        )
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (m, i) for i, m in enumerate(map(get_merge, zip(symbols, symbols[1:]))) if m
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            removed_pos = next_pos[pos]
            if get_merge((symbols[pos], symbols[removed_pos])) is not merge:
                continue
            symbols[pos], symbols[removed_pos] = merge[1], None
            next_pos[pos] = right = next_pos[removed_pos]
            prev_pos[right], left = pos, prev_pos[pos]
            if candidate := get_merge((symbols[left], merge[1])):
                heapq.heappush(heap, (candidate, left))
            if candidate := get_merge((merge[1], symbols[right])):
                heapq.heappush(heap, (candidate, pos))
        return [symbol for symbol in symbols if symbol is not None]

    def _merge_repeats(self, symbols: np.ndarray) -> np.ndarray:
        """Apply merges in bulk while they occur frequently in the word, as in a long repeated run."""
        poor_passes_left = _POOR_PASSES
        while poor_passes_left and len(symbols) > _RECURS_WITHIN:
            ranks = self._ranks.get_indexer(symbols[:-1] << 32 | symbols[1:])
            rank = ranks[ranks.view(np.uint64).argmin()]
            positions = np.flatnonzero(ranks == rank)
            if rank < 0 or self._interrupts[rank]:
                break
            poor_passes_left -= len(positions) * _RECURS_WITHIN < len(symbols)
            # Where occurrences overlap, merge every other one, starting from the left.
            run_lengths = arrays.find_runs(
                arrays.changes(positions - np.arange(len(positions)))
            )[1]
            positions = positions[arrays.concat_ranges(0, run_lengths) % 2 == 0]
            symbols[positions] = self._merged[rank]
            symbols = np.delete(symbols, positions + 1)
        return symbols


@lru_cache(maxsize=1)
def model_of(definition: str) -> BytePairModel:
    """Return the model for a tokenizer definition, cached on the worker across tasks."""
    return BytePairModel(definition)


def _get_split_pattern(spec: dict) -> str:
    """Return the pre-tokenizer regex. Raise ValueError unless the model is plain byte-level BPE."""
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    is_plain = (
        spec["model"]["type"] == "BPE"
        and (spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel")
        and not any(spec["model"].get(option) for option in unsupported_options)
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    )
    match spec["pre_tokenizer"]:
        case {
            "type": "ByteLevel",
            "use_regex": True,
            "add_prefix_space": False,
        } if is_plain:
            return _DEFAULT_SPLIT_PATTERN
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
            ]
        } if is_plain:
            return pattern
    raise ValueError("only plain byte-level BPE tokenizers are supported")


@cache
def _stable_char_class() -> str:
    """Return a regex class body: ASCII whitespace and characters in the same class since Unicode 3.2."""
    old_category = unicodedata.ucd_3_2_0.category
    category = unicodedata.category
    visible = (char for char in map(chr, range(2**16)) if category(char)[0] in "LMNPS")
    return re.escape(
        " \t\n\r"
        + "".join(
            char for char in visible if old_category(char)[0] == category(char)[0]
        )
    )


def _token_to_bytes(token: str) -> bytes:
    """Convert a token to raw bytes, falling back to UTF-8 if it is outside the byte-level alphabet."""
    values = [_CHAR_TO_BYTE.get(char) for char in token]
    return token.encode() if None in values else bytes(values)


# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onward.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_CHAR_TO_BYTE = {
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b): b
    for b in range(256)
}
