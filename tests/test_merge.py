"""Test schema alignment and row validation for merges."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from rowtide.errors import SchemaMismatchError
from rowtide.operators.validate import align_to_target, check_rows
from rowtide.session import create_local_df
from tests.helpers import row_multiset, values


def test_alignment_uses_target_column_names_order_and_types(spark):
    df = create_local_df(spark, [(1, 2)], "b int, a int")
    target_schema = StructType.fromDDL("A long, only_here date, b string")
    assert align_to_target(df, target_schema).dtypes == [
        ("A", "bigint"),
        ("b", "string"),
    ]


@pytest.mark.parametrize("shape", [align_to_target, check_rows])
def test_column_missing_from_target_raises_schema_mismatch(spark, shape):
    with pytest.raises(SchemaMismatchError, match="extra"):
        shape(
            create_local_df(spark, [(1, 2)], "a int, extra int"),
            StructType.fromDDL("a int"),
        )


def test_only_narrowing_casts_are_validated(spark):
    df = create_local_df(
        spark,
        [
            (1, 5, Decimal("1.50")),
            (2, 2**40, Decimal("1.50")),
            (3, None, Decimal("100.00")),
        ],
        "id int, n long, amount decimal(5,2)",
    )
    wider_schema = StructType.fromDDL("id long, n string, amount decimal(7,3)")
    assert not check_rows(df, wider_schema).fallible
    validation = check_rows(
        df, StructType.fromDDL("id long, n int, amount decimal(5,3)")
    )
    assert values(validation.accepted, "id") == [1]
    flags_df = validation.rejected.select("id", "bad_n", "bad_amount")
    assert set(row_multiset(flags_df)) == {(2, True, False), (3, False, True)}
