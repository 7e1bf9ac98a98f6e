"""Convert cursor windows to column filter predicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, lit, timestamp_millis
from pyspark.sql.types import DataType, DateType, TimestampType

from rowtide.functions.columns import get_field, quoted
from rowtide.functions.times import MAX_MILLIS, MILLIS_PER_DAY, TIME_TYPES, from_micros
from rowtide.functions.zones import wall_clock_window
from rowtide.windows import MIN_CURSOR, Window


def in_window(
    df: DataFrame, col_name: str, window: Window, time_zone: str = "UTC"
) -> Column:
    """Build a predicate matching key, version or time values in ``window``. Nulls never match.

    The bounds are literals, so they are pushed down to the Parquet or JDBC scan. Dates and naive
    timestamps are interpreted in ``time_zone``. For dates the lower bound is inclusive, because
    a date cannot show whether an update came before or after a run on the same day.
    """
    if window.is_empty:
        return lit(False)
    col = F.col(quoted(col_name))
    dtype = get_field(df.schema, col_name).dataType
    unbounded = window.lo is None or window.lo < MIN_CURSOR
    lo, hi = _bound_literals(
        MIN_CURSOR if unbounded else window.lo, window.hi, dtype, time_zone
    )
    if unbounded:
        return col <= hi
    return (col >= lo if isinstance(dtype, DateType) else col > lo) & (col <= hi)


def _bound_literals(lo: int, hi: int, dtype: DataType, time_zone: str) -> list[Column]:
    if not isinstance(dtype, TIME_TYPES):
        return [lit(lo), lit(hi)]
    epoch_millis = [max(-MAX_MILLIS, min(cursor, MAX_MILLIS)) for cursor in (lo, hi)]
    if isinstance(dtype, TimestampType):
        return [timestamp_millis(lit(ms)) for ms in epoch_millis]
    local_micros = wall_clock_window(*epoch_millis, time_zone)
    if isinstance(dtype, DateType):
        return [
            date_from_unix_date(lit(us // 1000 // MILLIS_PER_DAY))
            for us in local_micros
        ]
    return [from_micros(lit(us)) for us in local_micros]
