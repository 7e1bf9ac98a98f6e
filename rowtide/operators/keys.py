"""Filter a large table by a much smaller set of keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit
from pyspark.sql.types import DataType, IntegralType, StringType

from rowtide.functions.columns import get_field, quoted

# Maximum broadcast size, and the per-row overhead of a broadcast hash table.
BROADCAST_BYTES = 64 * 2**20
BROADCAST_ROW_BYTES = 32

# Maximum number of 64-bit words in a Bloom filter, which keeps it within the broadcast limit.
_BLOOM_FILTER_WORDS = 2**20


@dataclass(frozen=True)
class KeyFilter:
    """A key set with statistics, used to filter a table without shuffling all of it.

    The key range is pushed down to the table scan. A small key set is then broadcast. A large one
    is hashed into a Bloom filter, which drops most non-matching rows before a shuffle join.

    Attributes:
        keys: One or more key columns. May contain duplicates.
        count: Approximate number of distinct keys; 0 only if there are none.
        bounds: Minimum and maximum of the first column, if it is an integer or string.
    """

    keys: DataFrame
    count: int
    are_few: bool
    bounds: tuple[object, object] | None
    has_null: bool

    @classmethod
    def measure(cls, keys: DataFrame) -> KeyFilter:
        """Compute key statistics in one pass. ``are_few`` is false if broadcasting is disabled."""
        names = [quoted(name) for name in keys.columns]
        kind = keys.schema[0].dataType
        key_expr = f"concat_ws(',', {', '.join(names)})"
        first_col = names[0]
        range_expr = (
            first_col
            if isinstance(kind, IntegralType) or kind == StringType()
            else "null"
        )
        # Collect string bounds as bytes, since they may not be valid UTF-8.
        bounds_type = "binary" if kind == StringType() else "bigint"
        count, max_bytes, has_null, *bounds = keys.selectExpr(
            f"approx_count_distinct({key_expr})",
            f"max(octet_length({key_expr}))",
            f"bool_or({first_col} is null)",
            f"{bounds_type}(min({range_expr}))",
            f"{bounds_type}(max({range_expr}))",
        ).first()
        broadcast_disabled = keys.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        can_broadcast = (
            not broadcast_disabled
            and count * ((max_bytes or 0) + BROADCAST_ROW_BYTES) <= BROADCAST_BYTES
        )
        return cls(
            keys,
            count,
            can_broadcast,
            tuple(bounds) if range_expr == first_col else None,
            bool(has_null),
        )

    def hinted(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a narrow, one-row-per-key DataFrame if the key set is small."""
        return broadcast(df) if self.are_few else df

    def candidates(
        self, rows: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Prefilter rows on ``columns`` (default: the key columns) without shuffling them.

        The result may contain false positives.
        """
        columns = columns or self.keys.columns
        data_types = [get_field(rows.schema, name).dataType for name in columns]
        if list(map(_canonical_type, data_types)) != [
            _canonical_type(field.dataType) for field in self.keys.schema
        ]:
            return rows
        if self.bounds:
            first_col = col(quoted(columns[0]))
            in_range = first_col.between(
                *(
                    lit(bound).cast(_canonical_type(data_types[0]))
                    for bound in self.bounds
                )
            )
            rows = rows.filter(
                in_range | first_col.isNull() if self.has_null else in_range
            )
        if self.are_few:
            return rows
        word, mask = _bloom_filter_position(self.keys.columns, data_types)
        bloom_filter = self.keys.groupBy(word.alias("word")).agg(
            bit_or(mask).alias("bits")
        )
        word, mask = _bloom_filter_position(columns, data_types)
        might_contain = (word == bloom_filter["word"]) & (
            bloom_filter["bits"].bitwiseAND(mask) == mask
        )
        return rows.join(broadcast(bloom_filter), might_contain, "left_semi")

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key, using null-safe equality."""
        return _join_keys(
            self.candidates(rows), self.hinted(self.keys.distinct()), "left_semi"
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that :meth:`matching` excludes."""
        return anti_join_keys(rows, self.hinted(self.keys.distinct()))


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` on all columns of ``keys``, using null-safe equality."""
    return _join_keys(rows, keys, "left_anti")


def _join_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    condition = " AND ".join(
        f"kept.{name} <=> wanted.{name}" for name in map(quoted, keys.columns)
    )
    return rows.alias("kept").join(keys.alias("wanted"), expr(condition), how)


def _canonical_type(kind: DataType) -> str:
    """Return the type used for hashing and bounds, widened so that all integer types match."""
    return "bigint" if isinstance(kind, IntegralType) else kind.simpleString()


def _bloom_filter_position(
    columns: Sequence[str], data_types: Sequence[DataType]
) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of its two bits in that word."""
    values = (
        f"CAST({quoted(name)} AS {_canonical_type(kind)})"
        for name, kind in zip(columns, data_types)
    )
    hash_expr = f"xxhash64({', '.join(values)})"
    bits = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (32, 40)
    )
    return expr(f"pmod({hash_expr}, {_BLOOM_FILTER_WORDS})"), expr(" | ".join(bits))
