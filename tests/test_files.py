"""Test that file sink output round-trips without data loss."""

from __future__ import annotations

import itertools
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from rowtide import FileSink, TableSpec
from rowtide.errors import DefinitionError, SchemaMismatchError
from rowtide.session import create_local_df
from tests.helpers import row_multiset

TABLE = TableSpec("db.t", "id")
FORMATS = ("parquet", "csv", "json")

# Synthetic text fragments that a CSV or JSON reader could misinterpret as syntax.
TEXT_FRAGMENTS = [
    '"',
    "'",
    ",",
    "\\",
    "\n",
    "\r",
    "\t",
    " ",
    "\0",
    "#",
    "NULL",
    "N",
    "😀",
]
TEXT_FRAGMENTS += ["\N{BYTE ORDER MARK}", "\N{LINE SEPARATOR}"]


def assert_reads_back(spark, output_dir, df):
    sink = FileSink(spark, output_dir, FORMATS)
    sink.load(TABLE, df, "load")
    for file_format in FORMATS:
        assert row_multiset(sink.read(TABLE, file_format, df.schema)) == row_multiset(
            df
        ), file_format


def test_edge_case_text_round_trips_in_any_column(spark, tmp_path):
    texts = [None, "x" * 50_000]
    texts += [
        "".join(parts)
        for n in range(4)
        for parts in itertools.product(TEXT_FRAGMENTS, repeat=n)
    ]
    rows = [(text, row_id, text, text) for row_id, text in enumerate(texts)]
    schema = "a string, id long, b string, c string"
    assert_reads_back(spark, tmp_path, create_local_df(spark, rows, schema))


def test_numeric_and_datetime_values_round_trip(spark, tmp_path):
    instant = datetime(2024, 11, 3, 4, 0, 0, 123456, tzinfo=UTC)
    rows = [
        (-(2**63), Decimal("-9999999999.99"), date(1, 1, 1), datetime.min, instant),
        (2**63 - 1, Decimal("0.00"), date(1582, 10, 10), datetime.max, None),
        (0, None, None, datetime(2024, 3, 10, 2, 30, 0, 1), None),
        (None, None, None, None, None),
    ]
    schema = (
        "id long, amount decimal(12,2), day date, wall timestamp_ntz, instant timestamp"
    )
    assert_reads_back(spark, tmp_path, create_local_df(spark, rows, schema))


def test_retry_does_not_create_duplicate_directory(spark, tmp_path):
    sink = FileSink(spark, tmp_path, FORMATS)
    for load_id in ("first", "second", "second"):
        sink.load(TABLE, spark.range(3), load_id)
    for file_format in FORMATS:
        run_dirs = sorted(
            path.name for path in (tmp_path / TABLE.name / file_format).iterdir()
        )
        assert run_dirs == ["first-1", "second-1"]


def test_rejects_unsupported_formats_and_column_types(spark, tmp_path):
    with pytest.raises(DefinitionError):
        FileSink(spark, tmp_path, ["xlsx"])
    with pytest.raises(SchemaMismatchError):
        FileSink(spark, tmp_path, ["csv"]).load(
            TABLE, spark.sql("SELECT X'FF' AS id"), "load"
        )
