"""Store token ids as fixed-length sequences in Arrow stream files that a trainer can memory-map.

Each file concatenates whole documents, each terminated by an end-of-document token, and splits
them into sequences regardless of document boundaries. The last sequence of a file is padded.
Each row is one sequence:

==================  ===========================  =============================================
``input_ids``       fixed-size list of integers  16 bits wide if the vocabulary allows, else 32
``attention_mask``  fixed-size list of booleans  false on padding
``doc_ids``         list of int64                the documents that start in this sequence
``doc_starts``      list of int32                their start offsets within the sequence
==================  ===========================  =============================================

Every batch except the last in a file has the same row count, which allows direct indexing and
zero-copy reads. The manifest records each file's ``first_sequence`` and ``first_token``.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from rowtide.llm import arrays, files, pieces

_WRITTEN_FILES_SCHEMA = (
    "file string, task int, number int, n_sequences long, n_tokens long"
)
_READ_BATCH_TOKENS = 2**20


@dataclass(frozen=True)
class TokenLayout:
    """Settings for packing token ids into sequences, batches and files.

    Attributes:
        end_id: Token id appended to every document. It may also occur within a document.
        file_tokens: Token count at which a task rolls over to a new file.
    """

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    batch_sequences: int = 256
    file_tokens: int = 2**26

    def __post_init__(self) -> None:
        if (
            min(self.sequence_length, self.batch_sequences) < 1
            or min(self.end_id, self.pad_id) < 0
        ):
            raise ValueError("lengths must be positive, and ids cannot be negative")


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, layout: TokenLayout
) -> DataFrame:
    """Tokenize the documents, write them in ascending ``doc_id`` order and return the manifest.

    Null text is treated as empty and produces only ``end_id``. Rows are not deduplicated.
    Null ``doc_id`` values sort first, and ties are broken by a hash of the text. Empty input
    produces an empty manifest. Columns other than ``doc_id`` and ``text`` are ignored.

    Args:
        tokenizer: A tokenizer definition from :func:`rowtide.llm.pieces.read_tokenizer`.
    """
    folder = files.resolve_output_folder(docs.sparkSession, path)
    vocab_ids = pieces.load_tokenizer(tokenizer).get_vocab().values()
    id_dtype = (
        np.uint16
        if max(*vocab_ids, layout.end_id, layout.pad_id) < 2**16
        else np.uint32
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, file_index = None, 0
        for chunk in arrays.split_batches(batches, pieces.CHUNK_BYTES):
            writer = writer or _TokenFileWriter(folder, layout, id_dtype)
            writer.add(
                chunk["doc_id"], *pieces.library_encoder(tokenizer)(chunk["text"])
            )
            if writer.n_tokens >= layout.file_tokens:
                yield writer.close(file_index)
                writer, file_index = None, file_index + 1
        if writer:
            yield writer.close(file_index)

    sort_keys = (col("doc_id"), xxhash64("text"))
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    written_files = sorted_texts.mapInArrow(write_partition, _WRITTEN_FILES_SCHEMA)
    # This window runs in a single task, but it only processes one row per file.
    running_window = Window.partitionBy(col("file").isNull()).orderBy("task", "number")
    manifest = written_files.select(
        "file",
        (F.sum("n_sequences").over(running_window) - col("n_sequences")).alias(
            "first_sequence"
        ),
        (F.sum("n_tokens").over(running_window) - col("n_tokens")).alias("first_token"),
        "n_sequences",
        "n_tokens",
    )
    files.commit(manifest, folder)
    return files.read_manifest(docs.sparkSession, folder)


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the total token count of all preceding documents. End-of-document tokens are
    included and padding is excluded.

    Args:
        packed: Return the ids packed as little-endian unsigned 32-bit integers instead of an array.
    """
    folder, manifest = files.distribute_manifest(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for doc_ids, token_ids, offsets in TokenFile(
                folder, entry["file"]
            ).documents():
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": entry["first_token"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pieces.id_column(
                            token_ids, offsets - offsets[0], packed
                        ),
                    }
                )

    schema = f"doc_id long, start long, n_tokens long, ids {pieces.id_type(packed)}"
    return manifest.mapInArrow(read_partition, schema)


class TokenSequences:
    """Random-access training dataset over all sequences in a folder. Needs no Spark session."""

    def __init__(self, folder: str, max_open_files: int = 64) -> None:
        manifest = files.load_manifest(folder).sort_by("first_sequence")
        self._names = manifest["file"].to_pylist()
        self._bounds = arrays.lengths_to_offsets(manifest["n_sequences"].to_numpy())
        self._open = lru_cache(max_open_files)(partial(TokenFile, folder))

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of its file."""
        number = range(len(self))[number]
        file_index = bisect_right(self._bounds, number) - 1
        return self._open(self._names[file_index])[number - self._bounds[file_index]]


class TokenFile:
    """Random-access reader for the sequences in one file. Opening it reads only batch headers."""

    def __init__(self, folder: str, name: str) -> None:
        with files.open_file(folder, name) as source:
            self._batches = list(pa.ipc.open_stream(source.read_buffer()))

    def __len__(self) -> int:
        return len(self._batches[0]) * (len(self._batches) - 1) + len(self._batches[-1])

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the file."""
        batch, row = divmod(range(len(self))[number], len(self._batches[0]))
        ids, mask = (
            self._batches[batch][name][row] for name in ("input_ids", "attention_mask")
        )
        return ids.values.to_numpy(zero_copy_only=True), mask.values

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield batches of documents as (document ids, token ids, token offsets in the file)."""
        table = pa.Table.from_batches(self._batches)
        seq_len = table["input_ids"].type.list_size
        ids = pc.list_flatten(table["input_ids"])
        doc_ids = pc.list_flatten(table["doc_ids"]).combine_chunks()
        starts = table["doc_starts"].combine_chunks()
        starts = (
            pc.list_parent_indices(starts).to_numpy() * seq_len
            + starts.flatten().to_numpy()
        )
        offsets = np.append(starts, len(ids) - self[-1][1].false_count)
        for first, count in zip(
            *arrays.find_runs(arrays.changes(starts // _READ_BATCH_TOKENS))
        ):
            bounds = offsets[first : first + count + 1]
            yield doc_ids[first : first + count], ids[
                bounds[0] : bounds[-1]
            ].to_numpy(), bounds


class _TokenFileWriter:
    """Writer for one token file that buffers token ids until they fill a batch."""

    def __init__(self, folder: str, layout: TokenLayout, width: type) -> None:
        self._layout = layout
        self.n_tokens = 0
        self._n_sequences = 0
        self._ids = np.empty(0, width)
        self._starts = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(width), layout.sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), layout.sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int32()),
            },
            metadata={"end_id": str(layout.end_id), "pad_id": str(layout.pad_id)},
        )
        self._name, self._sink = files.create(folder, ".arrows")
        self._stream = pa.ipc.new_stream(self._sink, self._schema)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        terminated = np.insert(
            ids.astype(self._ids.dtype), offsets[1:], self._layout.end_id
        )
        starts = len(self._ids) + offsets[:-1] + np.arange(len(doc_ids))
        self._ids, self._starts = np.append(self._ids, terminated), np.append(
            self._starts, starts
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self.n_tokens += len(terminated)
        while (
            len(self._ids)
            >= self._layout.batch_sequences * self._layout.sequence_length
        ):
            self._write(self._layout.batch_sequences)

    def close(self, number: int) -> pa.RecordBatch:
        """Flush the buffer, close the file and return its manifest row."""
        if len(self._ids):
            self._write(-(-len(self._ids) // self._layout.sequence_length))
        self._stream.close()
        self._sink.close()
        sort_key = np.array([TaskContext.get().partitionId(), number], np.int32)
        values = (
            [self._name],
            sort_key[:1],
            sort_key[1:],
            [self._n_sequences],
            [self.n_tokens],
        )
        return pa.record_batch(
            list(values), ["file", "task", "number", "n_sequences", "n_tokens"]
        )

    def _write(self, n_rows: int) -> None:
        seq_len = self._layout.sequence_length
        size = n_rows * seq_len
        ids = self._ids[:size]
        padded = np.pad(ids, (0, size - len(ids)), constant_values=self._layout.pad_id)
        bounds = np.searchsorted(self._starts, np.arange(n_rows + 1) * seq_len).astype(
            np.int32
        )
        n_docs = int(bounds[-1])
        columns = [
            pa.FixedSizeListArray.from_arrays(padded, seq_len),
            pa.FixedSizeListArray.from_arrays(np.arange(size) < len(ids), seq_len),
            pa.ListArray.from_arrays(bounds, self._doc_ids[:n_docs]),
            pa.ListArray.from_arrays(
                bounds, (self._starts[:n_docs] % seq_len).astype(np.int32)
            ),
        ]
        self._stream.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._starts = self._ids[size:], self._starts[n_docs:] - size
        self._doc_ids = self._doc_ids[n_docs:]
        self._n_sequences += n_rows
