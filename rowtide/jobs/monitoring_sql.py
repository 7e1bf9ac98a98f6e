"""DuckDB SQL reference queries for the monitoring jobs that produce exact results."""

from rowtide.jobs.billing_sql import (
    CURRENT_CHECKPOINT_ROWS,
    RUN_TIME,
    CHECKPOINT_HISTORY,
    union_per_source,
)

# Every checkpoint, with the previous timestamp and value of the same cursor.
_CHECKPOINT_TRANSITIONS = f"""
    SELECT *, lag(date_created) OVER saves AS previous_at,
           lag(cursor_value) OVER saves AS previous_value
    FROM ({CHECKPOINT_HISTORY}) WINDOW saves AS (PARTITION BY table_name, cursor_name ORDER BY date_created)"""

AUDIT_RUN_VOLUMES = """
    SELECT table_name, date_created AS loaded_at, count(*) AS n_rows,
           count(DISTINCT key_value) FILTER (date_created = first_at) AS n_first,
           count(DISTINCT key_value) FILTER (date_created > first_at) AS n_reloaded,
           min(key_value) AS min_key, max(key_value) AS max_key
    FROM (SELECT *, min(date_created) OVER (PARTITION BY table_name, key_value) AS first_at
          FROM auditlog)
    GROUP BY table_name, date_created"""

AUDIT_MOST_RELOADED = """
    SELECT table_name,
           (row_number() OVER (PARTITION BY table_name ORDER BY n_loads DESC, key_value))::INT
               AS place,
           key_value, n_loads, first_loaded_at, last_loaded_at
    FROM (SELECT table_name, key_value, count(DISTINCT date_created) AS n_loads,
                 min(date_created) AS first_loaded_at, max(date_created) AS last_loaded_at
          FROM auditlog GROUP BY ALL)
    QUALIFY place <= 20"""

AUDIT_WINDOW_RECONCILE = union_per_source(
    f"""
    WITH audited AS (SELECT DISTINCT key_value AS k FROM auditlog WHERE table_name = '{{name}}'),
    present AS (SELECT {{key}} AS k FROM {{source}}),
    unaudited AS (FROM present EXCEPT FROM audited),
    vanished AS (FROM audited EXCEPT FROM present),
    windows AS (
        SELECT table_name, date_created AS saved_at, previous_value AS lo, cursor_value AS hi
        FROM ({_CHECKPOINT_TRANSITIONS}) WHERE table_name = '{{name}}' AND cursor_name = '{{key}}')
    SELECT *, (SELECT count(*) FROM present WHERE k > lo AND k <= hi) AS n_source,
           (SELECT count(*) FROM unaudited WHERE k > lo AND k <= hi) AS n_unaudited,
           (SELECT count(*) FROM vanished WHERE k > lo AND k <= hi) AS n_vanished
    FROM windows WHERE lo < hi AND saved_at >= (SELECT min(date_created) FROM auditlog)"""
)

LOAD_LATENCY = union_per_source("""
    WITH saved AS (FROM keylog WHERE table_name = '{name}' AND cursor_name = '{key}'),
    waits AS (
        SELECT date_created::DATE AS created_on,
               epoch_us((SELECT min(date_created) FROM saved WHERE cursor_value >= {key}))
                   - epoch_us(date_created) AS micros
        FROM {source} WHERE date_created IS NOT NULL)
    SELECT '{name}' AS table_name, created_on, count(*) FILTER (micros IS NULL) AS n_pending,
           count(*) FILTER (micros < 0) AS n_passed, count(*) FILTER (micros >= 0) AS n_covered,
           avg(micros) FILTER (micros >= 0) / 1e6 AS mean_wait_seconds,
           max(micros) FILTER (micros >= 0) / 1e6 AS max_wait_seconds
    FROM waits GROUP BY created_on""")

CURSOR_REGRESSIONS = f"""
    SELECT table_name, cursor_name, date_created AS saved_at, cursor_value, previous_at,
           previous_value
    FROM ({_CHECKPOINT_TRANSITIONS})
    WHERE cursor_value < previous_value AND NOT starts_with(cursor_name, 'increment_')"""

SYNC_OUTAGES = f"""
    WITH runs AS (
        SELECT DISTINCT table_name, date_created AS gap_start
        FROM keylog JOIN table_defs USING (table_name)
        WHERE cursor_name = pk AND date_created <= {RUN_TIME}),
    gaps AS (
        SELECT *, lead(gap_start) OVER (PARTITION BY table_name ORDER BY gap_start) AS next_run
        FROM runs)
    SELECT table_name, gap_start, coalesce(next_run, {RUN_TIME}) AS gap_end,
           (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
           next_run IS NULL AS is_ongoing
    FROM gaps WHERE gap_end > gap_start + INTERVAL 48 HOURS"""

SWEEP_CYCLE_TIMES = f"""
    WITH runs AS (
        SELECT *, count(*) FILTER (previous_value IS NULL OR cursor_value <= previous_value)
                  OVER (PARTITION BY table_name, cursor_name ORDER BY date_created) AS sweep_no
        FROM ({_CHECKPOINT_TRANSITIONS}) WHERE starts_with(cursor_name, 'increment_')),
    sweeps AS (
        SELECT table_name, cursor_name, sweep_no::INT AS sweep_no,
               min(date_created) AS first_run_at, max(date_created) AS last_run_at,
               count(*) AS n_runs, arg_max(cursor_value, date_created) AS last_position
        FROM runs GROUP BY ALL)
    SELECT *, (epoch_us(lead(first_run_at) OVER passes) - epoch_us(first_run_at)) // 1000000
              AS cycle_seconds
    FROM sweeps WINDOW passes AS (PARTITION BY table_name, cursor_name ORDER BY sweep_no)"""

EDGE_LAG = f"""
    WITH current AS ({CURRENT_CHECKPOINT_ROWS})
    SELECT DISTINCT parent_table, target_table, edge.cursor_value AS edge_cursor,
           child.cursor_value AS child_cursor, try(child_cursor - edge_cursor) AS key_lag
    FROM table_links JOIN table_defs d ON d.table_name = target_table
    LEFT JOIN current edge
        ON edge.table_name = parent_table AND edge.cursor_name = target_table || '_' || pk
    LEFT JOIN current child ON child.table_name = target_table AND child.cursor_name = pk"""
