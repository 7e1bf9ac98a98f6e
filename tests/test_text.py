"""Test text repair against Python's codecs and a character-by-character reference implementation.

The malformed byte strings are synthetic test data.
"""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql.functions import col

from rowtide.functions.text import (
    REPLACEMENT_CHAR,
    decode_leniently,
    truncate_to_bytes,
    is_invalid_utf8,
    repair_encoding,
)
from rowtide.session import create_local_df
from tests.helpers import get_physical_plan

# One byte from each range that UTF-8 treats differently.
UTF8_BOUNDARY_BYTES = bytes.fromhex(
    "41 80 8f 90 9f a0 bd bf c0 c2 e0 e1 ed ef f0 f1 f4 f5"
)


def reference_truncate(text: str | None, max_bytes: int) -> str | None:
    while text is not None and len(text.encode()) > max_bytes:
        head, separator, tail = text.rpartition(REPLACEMENT_CHAR)
        text = head + tail if separator else text[:-1] or None
    return text


def test_short_byte_sequences_match_python_utf8_decoding(spark):
    samples = [
        (bytes(s),)
        for n in range(5)
        for s in itertools.product(UTF8_BOUNDARY_BYTES, repeat=n)
    ]
    df = create_local_df(spark, samples, "raw binary")
    raw_col = col("raw")
    decoded_df = df.select(raw_col, decode_leniently(raw_col), is_invalid_utf8(raw_col))
    for raw_bytes, text, is_invalid in zip(*decoded_df.toArrow().to_pydict().values()):
        assert text == raw_bytes.decode("utf-8", "replace")
        assert is_invalid == (text.encode() != raw_bytes)


@pytest.mark.parametrize(
    "charset", ["windows-1252", "latin-1", "koi8-r", "cp037", "sjis"]
)
def test_decodes_non_utf8_charsets(spark, charset):
    samples = [bytes(range(256)), "日本".encode("sjis") + b"\x82", b""]
    df = create_local_df(
        spark, [(sample,) for sample in (*samples, None)], "raw binary"
    )
    decoded_df = df.select(decode_leniently(col("raw"), charset))
    expected = [sample.decode(charset, "replace") for sample in samples]
    assert [row[0] for row in decoded_df.collect()] == [*expected, None]
    assert ("EvalPython" in get_physical_plan(decoded_df)) == (charset == "sjis")


def test_truncation_matches_reference_implementation(spark):
    rng = random.Random(4)
    alphabet = "a é€😀" + 2 * REPLACEMENT_CHAR
    texts = [
        None,
        *("".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(600)),
    ]
    df = create_local_df(
        spark, list(itertools.product(texts, range(14))), "text string, width int"
    )
    for text, width, truncated in df.select(
        "*", truncate_to_bytes(df.text, df.width)
    ).collect():
        assert truncated == reference_truncate(text, width)


def test_decodes_and_truncates_known_examples(spark):
    examples = [
        (b"abc", 3, "abc"),
        (b"a\xffb", 5, f"a{REPLACEMENT_CHAR}b"),
        (b"a\xffb", 4, "ab"),
        (b"a\xffb\xffc", 6, f"a{REPLACEMENT_CHAR}bc"),
        (b"a\xffbcd", 3, "abc"),
        ("aé".encode(), 2, "a"),
        ("€".encode(), 2, None),
        (b"\xff", 2, ""),
    ]
    df = create_local_df(spark, examples, "raw binary, width int, expected string")
    truncated_col = truncate_to_bytes(decode_leniently(df.raw), df.width)
    assert df.select("raw", "width", truncated_col).collect() == examples


def test_only_repaired_values_are_truncated(spark):
    df = create_local_df(
        spark, [(b"long but valid",), (b"a\xffb\xffc",), (None,)], "raw binary"
    )
    result = [
        row[0] for row in df.select(repair_encoding(col("raw"), width=6)).collect()
    ]
    assert result == ["long but valid", f"a{REPLACEMENT_CHAR}bc", None]
