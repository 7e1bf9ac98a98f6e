"""Helpers for comparing DataFrames with DuckDB query results on the same Parquet files."""

from __future__ import annotations

from collections import Counter
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.__main__ import Job
from rowtide.session import run_concurrently


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_job_matches_sql(
    spark: SparkSession, job: Job, sql: str, data_dirs: list[str]
) -> None:
    """Run a job on the data directories concurrently and compare each result with DuckDB."""

    def run_and_compare(data_dir: str) -> None:
        assert_matches_sql(job(spark, data_dir), sql, data_dir)

    run_concurrently(
        spark, (partial(run_and_compare, data_dir) for data_dir in data_dirs)
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert equal column names, order and types, and equal rows (with duplicates) in any order."""
    actual = df.toArrow()
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    actual_rows = _row_multiset(actual)
    expected_rows = _row_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"{data_dir}: surplus {unexpected[:3]}, missing {missing[:3]}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _row_multiset(table: pa.Table) -> Counter:
    return Counter(zip(*map(_column_values, table.columns)))


def _column_values(column: pa.ChunkedArray) -> list:
    # Spark and DuckDB sum doubles in different orders, so compare them as 32-bit floats.
    if pa.types.is_float64(column.type):
        return [
            repr(value) for value in column.cast(pa.float32(), safe=False).to_pylist()
        ]
    return column.to_pylist()
