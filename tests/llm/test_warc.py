"""Tests for WARC round trips, the record format and capture index ordering."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import timestamp_seconds

from rowtide.llm.capture_index import build_capture_index, merge_runs, url_key
from rowtide.llm.warc import read_archives, read_records, write_archives
from rowtide.session import create_local_df
from tests.helpers import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    with_conflicting_columns,
)

# Synthetic page body that mimics a WARC record boundary.
FAKE_WARC_RECORD = (
    "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)


def write_test_archives(spark, path, rows, **options):
    pages = create_local_df(
        spark, rows, "page_id long, url string, html string, seconds long"
    )
    pages = with_conflicting_columns(pages.repartition(3), "own", "payload", "content")
    return write_archives(pages, str(path), timestamp_seconds("seconds"), **options)


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip_with_revisits(spark, tmp_path, least):
    bodies = [
        *EDGE_CASE_TEXTS,
        FAKE_WARC_RECORD,
        generate_text("long", 50_000),
        *["copy"] * 3,
        *["long copy"] * 30,
    ]
    rows = [(i, f"http://example.org/{i}", html, i) for i, html in enumerate(bodies)]
    write_test_archives(spark, tmp_path, rows, min_revisit_bytes=least, file_bytes=2000)
    actual = collect_by_id(read_archives(spark, str(tmp_path)), "page_id")
    payloads = [(body or "").encode() for body in bodies]
    assert len(actual) == len(rows)
    for i, payload in enumerate(payloads):
        latest_id = max(n for n, other in enumerate(payloads) if other == payload)
        is_revisit = i < latest_id and len(payload) >= least
        expected = (
            ("revisit", latest_id, None) if is_revisit else ("response", None, payload)
        )
        assert (
            actual[i].record_type,
            actual[i].refers_to,
            actual[i].payload,
        ) == expected
        assert actual[i].payload_bytes == len(payload)
        assert (
            base64.b32decode(actual[i].payload_digest) == hashlib.sha1(payload).digest()
        )


def test_record_is_gzip_member_at_offset_and_corruption_is_detected(spark, tmp_path):
    write_test_archives(
        spark,
        tmp_path,
        [(1, "http://a.example/x y\r\nWARC-Type: other", "body", 86_400)],
    )
    capture = read_archives(spark, str(tmp_path)).first()
    archive_bytes = (tmp_path / capture.file).read_bytes()
    record = gzip.decompress(archive_bytes[capture.offset :][: capture.length])
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert record.endswith(b"\r\n\r\nbody\r\n\r\n")
    assert b"WARC-Date: 1970-01-02T00:00:00Z\r\n" in record
    assert capture.url == "http://a.example/x%20y%0D%0AWARC-Type:%20other"
    assert next(read_records(str(tmp_path), capture.file, capture.offset))[1] == b"body"
    # Deliberately corrupted copies: one truncated, and one with an invalid checksum.
    for corrupted in (archive_bytes[:-9], archive_bytes[:-8] + bytes(8)):
        (tmp_path / "damaged").write_bytes(corrupted)
        with pytest.raises(ValueError):
            list(read_records(str(tmp_path), "damaged"))


def test_nulls_and_duplicate_rows(spark, tmp_path):
    write_test_archives(
        spark, tmp_path, [(None, None, None, None), *[(3, "u", "", 1)] * 2]
    )
    actual_df = read_archives(spark, str(tmp_path))[
        "page_id", "url", "timestamp", "refers_to"
    ]
    expected = {
        (None, "about:blank", "19700101000000", 3): 1,
        (3, "u", "19700101000001", None): 2,
    }
    assert row_multiset(actual_df) == expected


def test_captures_are_globally_sorted_when_url_spans_range_partitions(spark, tmp_path):
    rng = random.Random(3)
    urls = ["https://www.hot.example/"] * 60 + [
        f"http://{c}.example/é{c}" for c in "az😀￿" * 10
    ]
    rows = [
        (i, url, f"page {i % 7}", rng.randrange(20))
        for i, url in enumerate([*urls, None])
    ]
    write_test_archives(
        spark, tmp_path / "in", [*rows, rows[0], (None, *rows[1][1:])], file_bytes=5000
    )
    paths = f"{tmp_path}/in", f"{tmp_path}/index"
    index = build_capture_index(spark, *paths, run_size=7, range_size=9)
    captures = index.orderBy("part", "position").collect()
    keys = [
        (c.url_key, c.timestamp, -1 if c.page_id is None else c.page_id)
        for c in captures
    ]
    assert keys == sorted(keys) and len(keys) == len(rows) + 2
    capture_counts = Counter()
    for capture in captures:
        capture_counts[capture.url_key] += 1
        assert capture.capture_no == capture_counts[capture.url_key]
    assert len({c.part for c in captures if c.url_key == "example,hot)/"}) > 3


def test_empty_table(spark, tmp_path):
    write_test_archives(spark, tmp_path / "in", [])
    assert (
        build_capture_index(spark, f"{tmp_path}/in", f"{tmp_path}/index").collect()
        == []
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merge_is_stable(runs):
    tagged_runs = [
        [(key, run_index) for key in run] for run_index, run in enumerate(runs)
    ]
    assert list(merge_runs(tagged_runs, key=lambda item: item[0])) == sorted(
        sum(tagged_runs, [])
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://user@www.Example.org:443/A/?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("Not a URL", "not a url"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key
