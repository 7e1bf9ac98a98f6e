"""Test UTC-to-local window conversion against converting each timestamp individually."""

from __future__ import annotations

from datetime import UTC, datetime
from itertools import combinations
from zoneinfo import ZoneInfo

import pytest

from rowtide.functions.times import MAX_MILLIS, to_millis
from rowtide.functions.zones import wall_clock_window

TEN_MINUTES_MS = 600_000


@pytest.mark.parametrize(
    ("name", "change"),
    [
        ("America/New_York", datetime(2024, 11, 3, 6)),
        ("America/New_York", datetime(2024, 3, 10, 7)),
        ("Australia/Lord_Howe", datetime(2024, 4, 6, 15)),
        ("Etc/GMT+5", datetime(2024, 1, 1)),
    ],
)
def test_local_window_covers_utc_window_and_adds_only_ambiguous_timestamps(
    name, change
):
    instants = [to_millis(change) + step * TEN_MINUTES_MS for step in range(-15, 16)]
    local_times = [
        datetime.fromtimestamp(ms / 1000, UTC).astimezone(ZoneInfo(name))
        for ms in instants
    ]
    for lo, hi in combinations([-MAX_MILLIS, *instants, MAX_MILLIS], 2):
        local_lo, local_hi = wall_clock_window(lo, hi, name)
        for instant, local in zip(instants, local_times):
            in_window = (
                local_lo < to_millis(local.replace(tzinfo=None)) * 1000 <= local_hi
            )
            is_ambiguous = (
                local.replace(fold=0).utcoffset() != local.replace(fold=1).utcoffset()
            )
            assert in_window == (lo < instant <= hi) or (in_window and is_ambiguous)
