"""Encoding repair and truncation for text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, octet_length

from rowtide.functions.columns import is_true, quoted
from rowtide.functions.text import truncate_to_bytes, is_invalid_utf8, repair_encoding


def repair_text(df: DataFrame, column: str, charset: str = "utf-8") -> DataFrame:
    """Decode a column of raw bytes to text and add a ``was_repaired`` flag.

    Valid UTF-8 is left unchanged. Any other value is decoded using ``charset``, replacing
    undecodable bytes with U+FFFD, so no rows are dropped.
    """
    raw = col(quoted(column))
    return df.withColumns(
        {column: repair_encoding(raw, charset), "was_repaired": is_invalid_utf8(raw)}
    )


def fit_text_to_bytes(df: DataFrame, column: str, widths: Sequence[int]) -> DataFrame:
    """Explode rows by ``byte_width``, adding the truncated text (``fitted``) and ``was_shortened``."""
    text = col(quoted(column))
    width = col("byte_width")
    return df.withColumn("byte_width", explode(lit(list(widths)))).withColumns(
        {
            "fitted": truncate_to_bytes(text, width),
            "was_shortened": is_true(octet_length(text) > width),
        }
    )
