"""Decode malformed text and truncate strings to a byte limit."""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    concat,
    decode,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    pandas_udf,
    replace,
    substr,
    substring,
    translate,
    when,
)

REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
REPLACEMENT_CHAR_BYTES = len(REPLACEMENT_CHAR.encode())


def is_invalid_utf8(raw: Column) -> Column:
    """Flag binary or string values that are not valid UTF-8. Nulls are treated as valid."""
    return ~coalesce(is_valid_utf8(raw.cast("string")), lit(True))


def decode_leniently(raw: Column, charset: str = "utf-8") -> Column:
    """Decode bytes in any charset, replacing invalid sequences with U+FFFD.

    Spark's ``decode`` supports few charsets and fails on malformed input. Here, UTF-8 and all
    single-byte charsets are still decoded in the JVM; only the others need a pandas UDF.
    """
    codec = codecs.lookup(charset).name
    if codec == "utf-8":
        return make_valid_utf8(raw.cast("string"))
    charmap = _single_byte_decoding_table(codec)
    if charmap is None:
        decode_udf = pandas_udf(
            lambda series: series.str.decode(codec, "replace"), "string"
        )
        return decode_udf(raw.cast("binary"))
    translations = {
        chr(byte): char for byte, char in enumerate(charmap) if chr(byte) != char
    }
    latin1 = decode(raw.cast("binary"), "ISO-8859-1")
    return translate(latin1, "".join(translations), "".join(translations.values()))


def count_replacements(text: Column) -> Column:
    """Count the U+FFFD replacement characters in a string."""
    return length(text) - length(_strip_replacements(text))


def truncate_to_bytes(text: Column, width: Column) -> Column:
    """Truncate valid text to ``width`` UTF-8 bytes, preserving as much content as possible.

    U+FFFD characters are dropped first, from the right and only as needed, followed by trailing
    characters. Returns null if even the first character does not fit.
    """
    excess = octet_length(text) - width
    n_to_keep = count_replacements(text) - ceil(excess / REPLACEMENT_CHAR_BYTES).cast(
        "int"
    )
    prefix = call_function(
        "substring_index", text, lit(REPLACEMENT_CHAR), n_to_keep + 1
    )
    stripped = concat(prefix, _strip_replacements(substr(text, length(prefix) + 1)))

    # Byte slicing can split a character; the partial sequence decodes to U+FFFD and is removed.
    byte_slice = substring(_strip_replacements(text).cast("binary"), 1, width)
    truncated = nullif(_strip_replacements(decode_leniently(byte_slice)), lit(""))
    return when(excess <= 0, text).when(n_to_keep >= 0, stripped).otherwise(truncated)


def repair_encoding(
    raw: Column, charset: str = "utf-8", width: int | None = None
) -> Column:
    """Decode invalid UTF-8 as ``charset`` and truncate it to ``width``. Valid UTF-8 is unchanged.

    Repair can push a value over its column width, since U+FFFD takes three bytes.
    """
    text = decode_leniently(raw, charset)
    if width is not None:
        text = truncate_to_bytes(text, lit(width))
    return when(is_invalid_utf8(raw), text).otherwise(raw.cast("string"))


def _strip_replacements(text: Column) -> Column:
    return replace(text, lit(REPLACEMENT_CHAR))


def _single_byte_decoding_table(codec: str) -> list[str] | None:
    """Return the byte-to-character table, or None if the codec has multi-byte sequences."""
    decoder_cls = codecs.getincrementaldecoder(codec)
    charmap = [decoder_cls("replace").decode(bytes([byte])) for byte in range(256)]
    return charmap if all(len(char) == 1 for char in charmap) else None
