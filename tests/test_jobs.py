"""Test every job with an exact result against its reference SQL, on sample and edge-case data."""

from __future__ import annotations

from functools import partial

import pytest

from rowtide.jobs import __main__ as command
from rowtide.jobs import (
    capture,
    capture_sql,
    checkpoints,
    checkpoints_sql,
    cleaning,
    cleaning_sql,
    loading,
    loading_sql,
    monitoring,
    monitoring_sql,
    profiling,
    profiling_sql,
    replicas,
    replicas_sql,
    runs,
    runs_sql,
)
from rowtide.operators import coverage
from tests.helpers import get_physical_plan
from tests.oracle import assert_job_matches_sql, assert_matches_sql

EXPECTED_SQL = {
    capture.change_set: capture_sql.CHANGE_SET,
    capture.change_set_repeated_keys: capture_sql.CHANGE_SET_REPEATED_KEYS,
    capture.new_rows: capture_sql.NEW_ROWS,
    capture.updated_rows_by_time: capture_sql.UPDATED_ROWS_BY_TIME,
    capture.updated_rows_by_version: capture_sql.UPDATED_ROWS_BY_VERSION,
    capture.related_changes: capture_sql.RELATED_CHANGES,
    capture.related_changes_any_fk: capture_sql.RELATED_CHANGES_ANY_FK,
    capture.related_changes_other_key: capture_sql.RELATED_CHANGES_OTHER_KEY,
    capture.related_changes_capped: capture_sql.RELATED_CHANGES_CAPPED,
    capture.related_changes_transitive: capture_sql.RELATED_CHANGES_TRANSITIVE,
    runs.sync_full_run: runs_sql.SYNC_FULL_RUN,
    runs.sync_append: runs_sql.SYNC_APPEND,
    runs.sync_merge: runs_sql.SYNC_MERGE,
    runs.sync_to_files: runs_sql.SYNC_TO_FILES,
    runs.sync_dry_run: runs_sql.SYNC_DRY_RUN,
    runs.sync_count_only: runs_sql.SYNC_COUNT_ONLY,
    runs.sync_scoped: runs_sql.SYNC_SCOPED,
    runs.sync_custom_query: runs_sql.SYNC_CUSTOM_QUERY,
    runs.sync_capped: runs_sql.SYNC_CAPPED,
    runs.sync_first_run: runs_sql.SYNC_FIRST_RUN,
    runs.sync_restart_after_stop: runs_sql.SYNC_RESTART_AFTER_STOP,
    runs.sync_with_rejects: runs_sql.SYNC_WITH_REJECTS,
    runs.sync_unreadable_text: runs_sql.SYNC_UNREADABLE_TEXT,
    loading.capped_backfill: loading_sql.CAPPED_BACKFILL,
    loading.sweep_updates: loading_sql.SWEEP_UPDATES,
    loading.routed_load: loading_sql.ROUTED_LOAD,
    loading.audit_trail: loading_sql.AUDIT_TRAIL,
    loading.merge_upsert: loading_sql.MERGE_UPSERT,
    checkpoints.latest_checkpoints: checkpoints_sql.LATEST_CHECKPOINTS,
    checkpoints.last_run_per_table: checkpoints_sql.LAST_RUN_PER_TABLE,
    checkpoints.typed_cursors: checkpoints_sql.TYPED_CURSORS,
    checkpoints.check_definitions: checkpoints_sql.CHECK_DEFINITIONS,
    checkpoints.checkpoint_append: checkpoints_sql.CHECKPOINT_APPEND,
    checkpoints.checkpoint_current: checkpoints_sql.CHECKPOINT_CURRENT,
    checkpoints.checkpoint_prune: checkpoints_sql.CHECKPOINT_PRUNE,
    checkpoints.checkpoint_rewind: checkpoints_sql.CHECKPOINT_REWIND,
    checkpoints.edge_checkpoints: checkpoints_sql.EDGE_CHECKPOINTS,
    checkpoints.sweep_advance: checkpoints_sql.SWEEP_ADVANCE,
    cleaning.sync_validated_load: cleaning_sql.SYNC_VALIDATED_LOAD,
    cleaning.reject_bad_rows: cleaning_sql.REJECT_BAD_ROWS,
    cleaning.merge_key_violations: cleaning_sql.MERGE_KEY_VIOLATIONS,
    cleaning.align_to_target: cleaning_sql.ALIGN_TO_TARGET,
    cleaning.repair_text: cleaning_sql.REPAIR_TEXT,
    cleaning.repair_text_other_charset: cleaning_sql.REPAIR_TEXT_OTHER_CHARSET,
    cleaning.fit_text_to_bytes: cleaning_sql.FIT_TEXT_TO_BYTES,
    profiling.high_water_marks: profiling_sql.HIGH_WATER_MARKS,
    profiling.schema_probe: profiling_sql.SCHEMA_PROBE,
    profiling.text_width_profile: profiling_sql.TEXT_WIDTH_PROFILE,
    profiling.late_key_commits: profiling_sql.LATE_KEY_COMMITS,
    replicas.replica_drift: replicas_sql.REPLICA_DRIFT,
    replicas.replica_control_totals: replicas_sql.REPLICA_CONTROL_TOTALS,
    replicas.missed_changes: replicas_sql.MISSED_CHANGES,
    replicas.needless_reloads: replicas_sql.NEEDLESS_RELOADS,
    replicas.replica_repair: replicas_sql.REPLICA_REPAIR,
    replicas.replica_orphans: replicas_sql.REPLICA_ORPHANS,
    replicas.append_compact_latest: replicas_sql.APPEND_COMPACT_LATEST,
    replicas.append_row_history: replicas_sql.APPEND_ROW_HISTORY,
    replicas.append_replay_report: replicas_sql.APPEND_REPLAY_REPORT,
    monitoring.audit_run_volumes: monitoring_sql.AUDIT_RUN_VOLUMES,
    monitoring.audit_most_reloaded: monitoring_sql.AUDIT_MOST_RELOADED,
    monitoring.audit_window_reconcile: monitoring_sql.AUDIT_WINDOW_RECONCILE,
    monitoring.load_latency: monitoring_sql.LOAD_LATENCY,
    monitoring.cursor_regressions: monitoring_sql.CURSOR_REGRESSIONS,
    monitoring.sync_outages: monitoring_sql.SYNC_OUTAGES,
    monitoring.sweep_cycle_times: monitoring_sql.SWEEP_CYCLE_TIMES,
    monitoring.edge_lag: monitoring_sql.EDGE_LAG,
}

# These jobs use approximate algorithms or ML models and are tested separately.
JOBS_WITHOUT_SQL = {
    "approx_keys_loaded",
    "approx_update_age",
    "balanced_key_splits",
    "forecast_key_advance",
    "hot_foreign_keys",
    "unusual_runs",
}


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_job_matches_reference_sql(spark, data_dirs, job):
    def run_with_plan_check(spark, data_dir):
        result_df = job(spark, data_dir)
        plan = get_physical_plan(result_df)
        assert not any(
            node in plan for node in ("EvalPython", "NestedLoop", "CartesianProduct")
        )
        return result_df

    assert_job_matches_sql(spark, run_with_plan_check, EXPECTED_SQL[job], data_dirs)


@pytest.mark.parametrize(
    "job", [monitoring.load_latency, monitoring.audit_window_reconcile]
)
def test_job_matches_reference_sql_with_too_many_checkpoints_to_broadcast(
    spark, data_dirs, monkeypatch, job
):
    monkeypatch.setattr(
        coverage, "least_ahead", partial(coverage.least_ahead, max_answers=0)
    )
    assert_job_matches_sql(spark, job, EXPECTED_SQL[job], data_dirs)


def test_every_listed_job_is_tested(capsys):
    command.main([])
    listed_jobs = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed_jobs == {job.__name__ for job in EXPECTED_SQL} | JOBS_WITHOUT_SQL


def test_job_runs_from_cli(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda: spark)
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "result")
    command.main(["new_rows", data_dir, "--output", output_dir])
    assert_matches_sql(spark.read.parquet(output_dir), capture_sql.NEW_ROWS, data_dir)
