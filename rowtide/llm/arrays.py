"""Numpy and Arrow helpers for the work that operators do inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def flatten_to_bytes(values: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets that bound each. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of an array between these element offsets, as binary values."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64) * data.itemsize)]
    buffers.append(pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)))
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_python_strings(values: ArrowColumn) -> list[str]:
    """Texts as Python strings. Null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in values.cast(pa.binary()).to_pylist()
    ]


def iter_chunk_slices(
    values: ArrowColumn, max_bytes: int, max_rows: int = 2**16
) -> Iterator[slice]:
    """Consecutive rows that hold at most so much text. A longer text stands alone."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        fitting = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = max(start + 1, min(fitting, start + max_rows))
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The batches cut into the :func:`chunks` of one column."""
    for batch in batches:
        yield from (
            batch[chunk] for chunk in iter_chunk_slices(batch[column], max_bytes)
        )


def to_record_batch(
    rows: Sequence[Sequence[object]], schema: pa.Schema
) -> pa.RecordBatch:
    """One or more rows of Python values as a batch."""
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several stretches starts when they are laid end to end, and the end."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """True for the first value, and for each that differs from the one before."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def find_runs(opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run, given a flag on the first element of every run."""
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(opens))


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def sliding_uint64(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """The eight bytes from each position as a little-endian number. Zeros follow the data."""
    padded = np.concatenate((data, np.zeros(beyond + 8, np.uint8)))
    return np.ndarray(len(data) + beyond, "<u8", padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit numbers: the finaliser of SplitMix64."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Seeded odd numbers. Multiplying by one permutes the 32-bit integers."""
    return (
        splitmix64(splitmix64(np.array([seed])) + np.arange(count, dtype="u8")).astype(
            "u4"
        )
        | 1
    )
