"""Test sketches against exact results, and ML models against held-out runs or injected anomalies."""

from __future__ import annotations

import bisect
import math
import random
import statistics
from collections import Counter
from datetime import datetime, timedelta

import pytest

from rowtide.jobs import monitoring, profiling
from rowtide.jobs.billing import SCHEMAS, Billing
from rowtide.jobs.billing_sql import SOURCES
from rowtide.operators import profile, rhythm, sketches
from rowtide.session import create_local_df
from tests.helpers import row_multiset, get_physical_plan
from tests.oracle import connect

START = datetime(2024, 1, 1)


@pytest.fixture
def folders(data_root, data_dirs):
    """Return the data directories plus the largest sample, as sketches are exact below capacity."""
    return [str(data_root / "sf0.1"), *data_dirs]


def column(data_dir, sql):
    return sorted(row[0] for row in connect(data_dir).sql(sql).fetchall())


def test_key_splits_are_existing_keys_within_rank_tolerance(spark, folders):
    for data_dir in folders:
        splits = sorted(profiling.balanced_key_splits(spark, data_dir).collect())
        for source, table_name in SOURCES.items():
            keys = column(data_dir, f"SELECT {source}_id FROM {source}")
            table_splits = [row for row in splits if row.table_name == table_name]
            assert [row.split_no for row in table_splits] == (
                list(range(1, 16)) if keys else []
            )
            for _, split_no, key in table_splits:
                rank = bisect.bisect_right(keys, key)
                assert keys[rank - 1] == key
                assert abs(rank - len(keys) * split_no / 16) <= 0.002 * len(keys) + 1


def test_update_age_percentiles_are_observed_ages_within_rank_tolerance(spark, folders):
    for data_dir in folders:
        estimates = sorted(profiling.approx_update_age(spark, data_dir).collect())
        for source in ("person", "payment"):
            age_expr = "(epoch_us(date_modified) - epoch_us(date_created)) // 1000000"
            ages = column(
                data_dir,
                f"SELECT {age_expr} FROM {source} WHERE date_modified >= date_created",
            )
            percentiles = [
                row for row in estimates if row.table_name == SOURCES[source]
            ]
            assert [row.pct for row in percentiles] == ([50, 90, 99] if ages else [])
            for _, pct, n_rows, seconds in percentiles:
                assert n_rows == len(ages) and seconds in ages
                assert bisect.bisect_right(ages, seconds) >= (pct - 0.5) / 100 * n_rows
                assert bisect.bisect_left(ages, seconds) <= (pct + 0.5) / 100 * n_rows


def test_finds_all_hot_keys_with_counts_within_tolerance(spark, folders):
    for data_dir in folders:
        estimates = profiling.hot_foreign_keys(spark, data_dir).collect()
        for child, fks in profiling.FOREIGN_KEYS.items():
            for fk in fks:
                counts = Counter(
                    column(data_dir, f"SELECT {fk} FROM {child} WHERE {fk} IS NOT NULL")
                )
                total = counts.total()
                hot_keys = {
                    row.parent_key: row
                    for row in estimates
                    if row.fk_column == f"{child}.{fk}"
                }
                assert {
                    key for key, n in counts.items() if n >= 0.01 * total
                } <= hot_keys.keys()
                for key, row in hot_keys.items():
                    assert row.n_refs == total and counts[key] >= 0.005 * total
                    assert abs(row.approx_rows - counts[key]) <= 0.005 * total


def test_sketches_stay_accurate_when_merged_from_many_tasks(spark):
    n = 1_200_000
    df = spark.range(0, n, 1, 600).selectExpr(
        "id", f"IF(id < {n // 100}, -1, id) AS fk"
    )
    (summary,) = sketches.quantiles(df, df.id, [0.25, 0.99]).collect()
    assert summary.n_rows == n
    assert summary.quantiles == pytest.approx([0.25 * n, 0.99 * n], abs=0.002 * n)
    (hot_key,) = profile.hot_foreign_keys(df, ["id", "fk"], 0.01).collect()
    assert hot_key == ("fk", -1, n, pytest.approx(n // 100, abs=0.001 * n))


def test_approx_distinct_key_counts_are_within_five_percent(spark, folders):
    sql = """SELECT table_name, date_created::DATE AS day, count(*), count(DISTINCT key_value)
             FROM auditlog GROUP BY table_name, ROLLUP (day)"""
    for data_dir in folders:
        exact_counts = {
            row[:2]: row[2:] for row in connect(data_dir).sql(sql).fetchall()
        }
        estimates = monitoring.approx_keys_loaded(spark, data_dir).collect()
        assert Counter(row[:2] for row in estimates) == dict.fromkeys(exact_counts, 1)
        for row in estimates:
            n_rows, n_keys = exact_counts[row[:2]]
            assert row.n_rows == n_rows and abs(row.approx_keys - n_keys) <= max(
                2, 0.05 * n_keys
            )


def test_top_twenty_limit_is_applied_before_shuffle(spark, data_dirs):
    plan = get_physical_plan(monitoring.audit_most_reloaded(spark, data_dirs[0]))
    assert "row_number(), 20, Partial" in plan


def test_forecast_outperforms_last_value_baseline(spark, data_root):
    rows = monitoring.forecast_key_advance(spark, str(data_root / "sf0.1")).collect()

    def mean_abs_log_error(forecast_col):
        residuals = (
            math.log1p(row[forecast_col]) - math.log1p(row.actual_advance)
            for row in rows
        )
        return statistics.mean(map(abs, residuals))

    assert len(rows) >= 500
    assert mean_abs_log_error("predicted_advance") < 0.6 * mean_abs_log_error(
        "baseline_advance"
    )


def test_forecasts_are_finite_and_target_latest_of_at_least_ten_checkpoints(
    spark, data_dirs
):
    sql = """
        WITH steps AS (
            SELECT table_name, date_created,
                   greatest(0, max(cursor_value) - lag(max(cursor_value)) OVER (
                       PARTITION BY table_name ORDER BY date_created)) AS advance
            FROM keylog JOIN table_defs USING (table_name) WHERE cursor_name = pk
            GROUP BY table_name, date_created)
        SELECT table_name, max(date_created), list(advance ORDER BY date_created)[-1],
               list(advance ORDER BY date_created)[-2]
        FROM steps GROUP BY table_name HAVING count(*) >= 10"""
    for data_dir in data_dirs:
        rows = monitoring.forecast_key_advance(spark, data_dir).collect()
        assert sorted(row[:4] for row in rows) == sorted(
            connect(data_dir).sql(sql).fetchall()
        )
        assert all(0 <= row.predicted_advance < math.inf for row in rows)


def write_history(spark, data_dir, runs_by_table, n_files=1):
    """Write checkpoint history and table definitions from (hours elapsed, key advance) runs.

    As noise, each checkpoint also gets a duplicate, a row with a smaller value, and rows
    for another cursor and another table.
    """
    history = []
    for name, runs in runs_by_table.items():
        saved_at, key = START, 0
        for hours, advance in [(0, 0), *runs]:
            saved_at, key = saved_at + timedelta(hours=hours), key + advance
            history += [(name, "id", value, saved_at) for value in (key, key, key - 5)]
            history += [
                (name, "other", key**2, saved_at),
                (name.upper(), "id", key**2, saved_at),
            ]
    table_defs = [(name, "id", *[None] * 5) for name in runs_by_table]
    billing = Billing(spark, data_dir)
    for name, rows in {"keylog": history, "table_defs": table_defs}.items():
        df = create_local_df(spark, rows, SCHEMAS[name]).repartition(n_files)
        df.write.parquet(billing.path(name))
    return str(data_dir)


def make_steady_runs():
    """Generate runs in which table n advances by about 100 * n keys every eight hours."""
    rng = random.Random(6)
    return {
        f"t{n}": [(8, n * rng.randint(90, 110)) for _ in range(40)] for n in range(1, 9)
    }


def test_forecast_is_deterministic_and_has_no_holdout_leakage(spark, tmp_path):
    forecasts = []
    for held_out_advance, n_files in [(0, 1), (10**9, 5)]:
        runs = {
            name: [*history, (8, held_out_advance)]
            for name, history in make_steady_runs().items()
        }
        data_dir = write_history(spark, tmp_path / str(held_out_advance), runs, n_files)
        forecast_df = monitoring.forecast_key_advance(spark, data_dir)
        forecasts.append(
            row_multiset(forecast_df.select("table_name", "predicted_advance"))
        )
    assert forecasts[0] == forecasts[1] and len(forecasts[0]) == 8


def test_next_run_forecast_scales_with_elapsed_time(spark, tmp_path):
    read = Billing(spark, write_history(spark, tmp_path, make_steady_runs())).read
    next_run_at = START + timedelta(hours=40 * 8 + 24)
    forecast_df = rhythm.forecast_next_advance(
        read("keylog"), read("table_defs"), 10, next_run_at
    )
    assert dict(forecast_df.collect()) == pytest.approx(
        {f"t{n}": 300 * n for n in range(1, 9)}, 0.1
    )


def test_flags_exactly_the_injected_anomalies(spark, tmp_path):
    runs = make_steady_runs()
    runs["t1"][20] = (8, 5000)
    runs["t2"][-2:] = [(8, 0), (8, 0)]
    runs["t3"][10] = (80, 3000)
    runs["never_moves"] = [(8, 0)] * 20
    runs["too_young"] = [(8, 1), (8, 1), (8, 5000)]
    flagged_df = monitoring.unusual_runs(spark, write_history(spark, tmp_path, runs))
    assert row_multiset(flagged_df.select("table_name", "finding", "advance")) == {
        ("t1", "bulk_change", 5000): 1,
        ("t2", "stalled_source", 0): 2,
        ("t3", "late_run", 3000): 1,
        ("too_young", "too_little_history", 5000): 1,
    }


def test_flagged_runs_exist_in_history_and_are_unique(spark, data_dirs):
    sql = """SELECT DISTINCT table_name, date_created
             FROM keylog JOIN table_defs USING (table_name) WHERE cursor_name = pk"""
    for data_dir in data_dirs:
        flagged = row_multiset(
            monitoring.unusual_runs(spark, data_dir).select("table_name", "saved_at")
        )
        assert flagged <= Counter(connect(data_dir).sql(sql).fetchall())
