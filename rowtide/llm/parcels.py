"""Batch large numbers of small records for shuffling, as one message row per sender and receiver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rowtide.llm import arrays

# A message marked ``settled`` needs no processing: its receiver just routes it back to the sender.
MESSAGE_SCHEMA = "receiver long, sender long, settled boolean, records binary"


def as_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array or scalar per field."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def pack_messages(
    receivers: np.ndarray, sender: int, records: np.ndarray, settled: bool = False
) -> pa.Table:
    """Pack records into one message per receiver."""
    order = np.argsort(receivers)
    run_starts, counts = arrays.find_runs(arrays.changes(receivers[order]))
    return pa.table(
        {
            "receiver": receivers[order[run_starts]],
            "sender": np.full(len(run_starts), sender),
            "settled": np.full(len(run_starts), settled),
            "records": arrays.to_binary_array(
                records.take(order), arrays.lengths_to_offsets(counts)
            ),
        }
    )


def concat_messages(tables: list[pa.Table]) -> pa.Table:
    """Concatenate zero or more message tables."""
    return pa.concat_tables(
        tables or [pack_messages(np.empty(0, np.int64), 0, np.empty(0))]
    )


def unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records in the messages and the sender of each record."""
    data, offsets = arrays.flatten_to_bytes(messages["records"])
    counts = np.diff(offsets) // dtype.itemsize
    return data.view(dtype), np.repeat(messages["sender"].to_numpy(), counts)
