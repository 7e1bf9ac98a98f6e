"""Convert UTC time ranges to local wall-clock ranges, accounting for offset transitions."""

from __future__ import annotations

from bisect import bisect_left
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from rowtide.functions.times import EPOCH, MILLIS_PER_DAY, to_millis

# Offset lookups are clamped to these bounds to stay within Python's datetime range.
_FIRST = to_millis(datetime(2, 1, 1))
_LAST = to_millis(datetime(9998, 1, 1))


def wall_clock_window(lo: int, hi: int, time_zone: str) -> tuple[int, int]:
    """Return the smallest local-time window that covers every instant in ``(lo, hi]``.

    Inputs are epoch milliseconds; outputs are microseconds since 1970 in local wall-clock time.
    Timestamps in a repeated hour (DST fall-back) are ambiguous, so a window spanning the
    transition covers the whole hour. Those rows may be read twice, but are never read late.
    """
    tz = ZoneInfo(time_zone)

    def get_offset(millis: int) -> int:
        utc_dt = EPOCH.replace(tzinfo=UTC) + timedelta(
            milliseconds=max(_FIRST, min(millis, _LAST))
        )
        return utc_dt.astimezone(tz).utcoffset() // timedelta(milliseconds=1)

    def find_transition(start: int, end: int) -> list[int]:
        """Return the last microsecond before a transition, if any, in old and new local time."""
        before, after = get_offset(start), get_offset(end)
        if before == after:
            return []
        transition = start + bisect_left(
            range(start, end), True, key=lambda ms: get_offset(ms) != before
        )
        return [(transition + offset) * 1000 - 1 for offset in (before, after)]

    # Only a transition within a day of a bound can shift a local timestamp past that bound.
    lower = min(
        [
            (lo + get_offset(lo)) * 1000,
            *find_transition(lo, min(hi, lo + MILLIS_PER_DAY)),
        ]
    )
    upper = max(
        [
            (hi + get_offset(hi)) * 1000,
            *find_transition(max(lo, hi - MILLIS_PER_DAY), hi),
        ]
    )
    return lower, upper
