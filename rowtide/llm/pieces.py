"""Text tokenization that encodes distinct words and caches the results.

Most tokenizers never produce a token that spans the start of whitespace. Text can therefore be
split at those points into *pieces*, each a word with its leading whitespace, and cached pieces
do not need to be encoded again.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rowtide.llm import arrays

# Token ids are packed as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Bytes of text to encode at a time.
CHUNK_BYTES = 2**21

_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_BYTES = 48

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

_PROBE_TEXT = "It's a  test.\n\n\tOf 12345 cuts: é, \r\n too! "


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition from a directory, which defaults to ``TOKENIZER_DIR``.

    The definition is sent with each task, so executors do not need the file.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Raise ValueError if tokens can span pieces."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pieces = arrays.to_python_strings(_split_into_pieces(pa.array([_PROBE_TEXT]))[0])
    text_ids, *piece_ids = (
        tokenizer.encode(t, add_special_tokens=False).ids
        for t in (_PROBE_TEXT, *pieces)
    )
    if text_ids != sum(piece_ids, []):
        raise ValueError(
            "this tokenizer does not encode the words of a text independently"
        )
    return tokenizer


class PieceEncoder:
    """Caching text encoder backed by a function that maps pieces to packed token ids."""

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]]) -> None:
        self._encode_pieces = encode_pieces
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: arrays.ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets. Nulls are treated as empty."""
        pieces, bounds = _split_into_pieces(texts)
        dict_array = pieces.dictionary_encode()
        encoded = pa.array(
            self._look_up(dict_array.dictionary.to_numpy(False)), pa.large_binary()
        )
        data, offsets = arrays.flatten_to_bytes(encoded.take(dict_array.indices))
        return data.view(ID_TYPE), offsets[bounds] // ID_TYPE.itemsize

    def forget(self) -> None:
        """Clear the piece cache to free memory for the worker's next task."""
        self._known.clear()
        pa.default_memory_pool().release_unused()

    def _look_up(self, pieces: np.ndarray) -> list[bytes]:
        cache = self._known
        results = list(map(self._known.get, pieces))
        misses = [i for i, ids in enumerate(results) if ids is None]
        encoded = self._encode_pieces(
            [piece.decode(errors="replace") for piece in pieces[misses]]
        )
        for i, piece, ids in zip(misses, pieces[misses], encoded, strict=True):
            results[i] = ids
            if len(piece) <= _MAX_CACHED_PIECE_BYTES:
                cache[piece] = ids
        if len(cache) > _MAX_CACHED_PIECES:
            # Frequent pieces tend to be cached early, so evict the newest entries.
            for _ in range(len(cache) - _MAX_CACHED_PIECES * 3 // 4):
                cache.popitem()
        return results


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> PieceEncoder:
    """Return an encoder that encodes pieces in batches with the tokenizers library."""
    # The separator cannot occur within a piece, because it would be split at the space.
    separator, batch_size = "<| |>", 200
    tokenizer = load_tokenizer(definition)
    tokenizer.add_special_tokens([separator])
    separator_id = tokenizer.token_to_id(separator)
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        ids = []
        for start in range(0, len(pieces), batch_size):
            batch_text = separator.join([*pieces[start : start + batch_size], ""])
            ids += tokenizer.encode_batch_fast([batch_text], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, ID_TYPE)
        ends = np.flatnonzero(ids == separator_id)
        offsets = np.append(0, ends - np.arange(len(ends)))
        return (
            arrays.to_binary_array(np.delete(ids, ends), offsets)
            .to_numpy(False)
            .tolist()
        )

    return PieceEncoder(encode_pieces)


def id_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Return each document's token ids as packed bytes or as a list of integers."""
    ids = ids.astype(ID_TYPE, copy=False)
    if packed:
        return arrays.to_binary_array(ids, offsets)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))


def id_type(packed: bool) -> str:
    """Return the Spark SQL type of :func:`id_column`."""
    return "binary" if packed else "array<int>"


def _split_into_pieces(texts: arrays.ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of pieces, and return it with each text's offsets into it."""
    data, offsets = arrays.flatten_to_bytes(texts)
    is_space = arrays.is_space(data)
    boundaries = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = ~np.isin(data[boundaries - 2], _WIDE_SPACE_BYTES)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, boundaries), np.searchsorted(
        boundaries, offsets
    )
