"""Time arithmetic on UTC wall-clock values, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

TIME_TYPES = (TimestampNTZType, TimestampType, DateType)

EPOCH = datetime(1970, 1, 1)
MILLIS_PER_DAY = 86_400_000

# Slightly below the maximum timestamp, which is stored as a 64-bit count of microseconds.
MAX_MILLIS = 9_000_000_000_000_000


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def to_millis(moment: datetime) -> int:
    """Convert a datetime to epoch milliseconds, the unit used to store time cursors."""
    return (as_utc(moment) - EPOCH) // timedelta(milliseconds=1)


def timestamp(moment: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return expr(f"TIMESTAMP_NTZ'{as_utc(moment).isoformat(' ')}'")


def from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to ``timestamp_ntz``."""
    return timestamp(EPOCH) + expr("INTERVAL '0.001' SECOND") * millis


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``."""
    return timestamp(EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed from ``start`` to a later ``end``."""
    return (end - start).cast("long")


def hour_start(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + expr("INTERVAL 1 HOUR") * hour(ts)
