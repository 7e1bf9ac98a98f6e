"""BPE encoding and decoding of a corpus, with long texts encoded by tree concatenation.

Long texts are recursively bisected into short leaves, ignoring word boundaries. The leaves are
distributed across the cluster and encoded in parallel. Their encodings are then merged pairwise
up the tree by re-encoding a growing window around each boundary until it matches both sides. The
token IDs are identical to those from encoding the whole text, even if it has no whitespace.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    length,
    lit,
    sequence,
)

from rowtide.llm import arrays
from rowtide.llm.cluster import ship_package
from rowtide.llm.concatenation import EncodedText, concatenate
from rowtide.llm.merges import model_of
from rowtide.llm.pieces import CHUNK_BYTES, ID_TYPE, id_column, id_type

_LEAF_SCHEMA = "doc_id long, digest binary, number int, text string"


def encode(
    docs: DataFrame,
    tokenizer: str,
    leaf_chars: int = 32_768,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids``, without adding special tokens.

    Null text is treated as empty. Duplicate rows and rows with a null ``doc_id`` are preserved,
    and other columns are ignored. Special token strings in the text are encoded as those tokens.

    Args:
        tokenizer: A definition from :func:`rowtide.llm.pieces.read_tokenizer`.
        leaf_chars: Maximum length to encode without splitting. Shorter documents are not shuffled.
        packed: Return the IDs as little-endian unsigned 32-bit integers instead of an array.
        decoded: Decode the IDs in the same pass and add the text as a ``decoded`` column.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    ship_package(docs.sparkSession)
    schema = (
        f"doc_id long, n_tokens long, ids {id_type(packed)}"
        + ", decoded string" * decoded
    )

    def build_output(
        doc_ids: arrays.ArrowColumn, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.Table:
        columns = {"doc_id": doc_ids, "n_tokens": np.diff(offsets)}
        columns["ids"] = id_column(ids, offsets, packed)
        if decoded:
            columns["decoded"] = model_of(tokenizer).decode(ids, offsets)
        return pa.table(columns)

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in _encode_batches(batches, tokenizer):
            yield from build_output(batch["doc_id"], ids, offsets).to_batches()

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in _encode_batches(batches, tokenizer):
            yield batch.append_column("ids", id_column(ids, offsets, packed=True))

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("number")
        ids = (
            np.frombuffer(packed_ids, ID_TYPE)
            for packed_ids in leaves["ids"].to_pylist()
        )
        parts = list(map(EncodedText, leaves["text"].to_pylist(), ids))
        merged = concatenate(parts, model_of(tokenizer).encode)
        row = build_output(
            leaves["doc_id"][:1], merged.ids, np.array([0, len(merged.ids)])
        )
        return row.append_column("count", leaves["count"][:1])

    text = coalesce(col("text").cast("string"), lit(""))
    texts = docs.select(col("doc_id").cast("long"), text.alias("text"))
    is_long = length("text") > leaf_chars
    encoded_long_texts = (
        texts.filter(is_long)
        .mapInArrow(
            lambda batches: _split_into_leaves(batches, leaf_chars), _LEAF_SCHEMA
        )
        # This shuffle distributes the leaves and deduplicates those from identical rows.
        .groupBy("doc_id", "digest", "number", "text")
        .count()
        .mapInArrow(encode_leaves, f"{_LEAF_SCHEMA}, count long, ids binary")
        .groupBy("doc_id", "digest")
        .applyInArrow(merge_leaves, f"{schema}, count long")
        .withColumn("count", explode(sequence(lit(1), "count")))
        .drop("count")
    )
    return (
        texts.filter(~is_long)
        .mapInArrow(encode_short_texts, schema)
        .union(encoded_long_texts)
    )


def decode(df: DataFrame, tokenizer: str, ids_col: Column | str = "ids") -> DataFrame:
    """Decode packed or array token IDs, including special tokens, into a ``decoded`` column.

    Null input decodes to an empty string. Null and out-of-vocabulary IDs are skipped.
    """
    ship_package(df.sparkSession)

    def decode_ids(column: pa.Array) -> pa.Array:
        if pa.types.is_list(column.type):
            values = column.flatten().fill_null(-1).to_numpy()
            offsets = arrays.lengths_to_offsets(
                pc.list_value_length(column).fill_null(0).to_numpy()
            )
        else:
            data, offsets = arrays.flatten_to_bytes(column)
            values = data.view(ID_TYPE)
            offsets = offsets // ID_TYPE.itemsize
        model = model_of(tokenizer)
        oov_indices = np.flatnonzero((values < 0) | (values >= model.size))
        return model.decode(
            np.delete(values, oov_indices),
            offsets - np.searchsorted(oov_indices, offsets),
        )

    return df.withColumn("decoded", arrow_udf(decode_ids, "string")(ids_col))


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield size-limited batches, each with its token IDs and per-row offsets."""
    encoder = None
    for batch in arrays.split_batches(batches, CHUNK_BYTES):
        encoder = model_of(tokenizer).encode
        yield batch, *encoder(batch["text"])
    if encoder:
        encoder.forget()


def _split_into_leaves(
    batches: Iterator[pa.RecordBatch], leaf_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, CHUNK_BYTES):
        for doc_id, text in zip(
            batch["doc_id"], arrays.to_python_strings(batch["text"])
        ):
            leaves = _bisect_text(text, leaf_chars)
            yield pa.record_batch(
                {
                    "doc_id": pa.repeat(doc_id, len(leaves)),
                    "digest": pa.repeat(
                        hashlib.sha256(text.encode()).digest(), len(leaves)
                    ),
                    "number": np.arange(len(leaves), dtype=np.int32),
                    "text": leaves,
                }
            )


def _bisect_text(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return _bisect_text(text[:middle], leaf_chars) + _bisect_text(
        text[middle:], leaf_chars
    )
