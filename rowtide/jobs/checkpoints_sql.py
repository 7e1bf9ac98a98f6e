"""DuckDB SQL reference queries for the checkpoint history jobs."""

from rowtide.jobs.billing_sql import (
    CURRENT_CHECKPOINT_ROWS,
    PAYMENT_RUN_WINDOWS,
    PAYMENT_CURSOR_STATE,
    RUN_MILLIS,
    RUN_TIME,
    CHECKPOINT_HISTORY,
    SOURCES,
    latest_cursor_sql,
    union_per_source,
)

_LOOK_BACK_START = "TIMESTAMP '2025-01-30'"
_RESTORE_POINT = "TIMESTAMP '2025-01-25'"

LATEST_CHECKPOINTS = f"""
    SELECT * FROM ({CURRENT_CHECKPOINT_ROWS}) SEMI JOIN table_defs USING (table_name)
    WHERE date_created > {_LOOK_BACK_START}"""

LAST_RUN_PER_TABLE = f"""
    SELECT table_name, max(date_created) AS last_run_at
    FROM keylog JOIN table_defs USING (table_name)
    GROUP BY table_name HAVING last_run_at > {_LOOK_BACK_START}"""

TYPED_CURSORS = """
    SELECT keylog.*,
           CASE WHEN cursor_name = pk THEN 'key'
                WHEN cursor_name IN (update_column, update_column || '_next') THEN 'update'
                WHEN cursor_name = 'increment_' || update_column || '_' || pk THEN 'sweep'
                ELSE 'other' END AS kind,
           CASE WHEN kind = 'update' AND update_type = 'time'
                 AND cursor_value >= epoch_ms(TIMESTAMP '0001-01-01')
                 AND cursor_value < epoch_ms(TIMESTAMP '10000-01-01')
                THEN make_timestamp(cursor_value * 1000) END AS time_bound
    FROM keylog LEFT JOIN table_defs USING (table_name)"""

CHECK_DEFINITIONS = """
    SELECT table_name,
           CASE WHEN n_queries = 1 THEN 'skipped'
                WHEN table_name IN (
                    SELECT parent_table FROM table_links
                    WHERE n_queries = 2 OR target_table NOT IN (SELECT table_name FROM table_defs))
                THEN 'invalid'
                WHEN n_queries = 2 THEN 'custom' ELSE 'standard' END AS verdict,
           (SELECT count(DISTINCT target_table) FROM table_links WHERE parent_table = d.table_name)
               AS n_children,
           NOT EXISTS (FROM keylog k WHERE k.table_name = d.table_name AND cursor_name = pk)
               AS full_load
    FROM (SELECT *, if(custom_query <> '', 1, 0) + if(key_query <> '', 1, 0) AS n_queries
          FROM table_defs) d"""

_MAX_KEYS = union_per_source(
    "SELECT '{name}' AS name, '{key}' AS pk, max({key}) AS top FROM {source}"
)
CHECKPOINT_APPEND = f"""
    WITH filled AS (SELECT * FROM ({_MAX_KEYS}) WHERE top IS NOT NULL),
    reached AS (
        SELECT name AS table_name, pk AS cursor_name, top FROM filled
        UNION ALL
        SELECT parent, name || '_' || pk, top FROM filled JOIN (
            VALUES ('db1.person', 'db1.person_name'), ('db1.person', 'db2.invoice'),
                   ('db2.invoice', 'db2.payment')) edges(parent, name) USING (name)),
    saved AS (
        SELECT table_name, cursor_name, greatest(top, cursor_value) AS cursor_value
        FROM reached LEFT JOIN ({CURRENT_CHECKPOINT_ROWS}) USING (table_name, cursor_name)
        UNION ALL
        SELECT name, unnest([update_column, update_column || '_next']), bound FROM (
            VALUES ('db1.person', 'date_modified', {RUN_MILLIS}),
                   ('db2.invoice', 'row_version', (SELECT max(row_version) FROM invoice)),
                   ('db2.payment', 'date_modified', {RUN_MILLIS})) u(name, update_column, bound))
    SELECT *, {RUN_TIME} AS date_created FROM saved
    WHERE cursor_value IS NOT NULL AND table_name IN (SELECT name FROM filled)"""

CHECKPOINT_CURRENT = f"""
    SELECT table_name, cursor_name, arg_max(cursor_value, date_created) AS cursor_value,
           min(date_created) AS date_created
    FROM ({CHECKPOINT_HISTORY}) GROUP BY table_name, cursor_name"""

CHECKPOINT_PRUNE = f"""
    SELECT * FROM keylog WHERE date_created > {_LOOK_BACK_START} UNION ({CURRENT_CHECKPOINT_ROWS})"""

CHECKPOINT_REWIND = f"""
    SELECT table_name, cursor_name,
           last(cursor_value ORDER BY date_created, cursor_value) AS current_value,
           last(cursor_value ORDER BY date_created, cursor_value)
               FILTER (date_created <= {_RESTORE_POINT}) AS restored_value,
           count(DISTINCT date_created) FILTER (date_created > {_RESTORE_POINT}) AS n_undone
    FROM keylog GROUP BY table_name, cursor_name HAVING n_undone > 0"""


def _person_edge_sql(child: str) -> str:
    cursor_sql = latest_cursor_sql("person", f"{SOURCES[child]}_{child}_id")
    return f"""
        SELECT 'db1.person', '{SOURCES[child]}', coalesce({cursor_sql}, min({child}_id) - 1),
               greatest({cursor_sql}, max({child}_id))
        FROM {child}"""


_CHILD_KEYS = union_per_source(
    "SELECT '{name}' AS name, {key} AS child_key FROM {source}"
)
EDGE_CHECKPOINTS = f"""
    WITH edges(parent_table, child_table, lo, hi) AS (
        {_person_edge_sql("person_name")}
        UNION ALL {_person_edge_sql("invoice")}
        UNION ALL SELECT 'db2.invoice', 'db2.payment', edge, edge_hi FROM ({PAYMENT_RUN_WINDOWS}))
    SELECT parent_table, child_table, lo::BIGINT AS lo, hi::BIGINT AS hi,
           count(child_key) FILTER (child_key > lo AND child_key <= hi) AS n_children
    FROM edges LEFT JOIN ({_CHILD_KEYS}) ON name = child_table GROUP BY ALL"""

SWEEP_ADVANCE = f"""
    WITH RECURSIVE
    state AS (SELECT * FROM ({PAYMENT_CURSOR_STATE}) WHERE cap IS NOT NULL AND last_key IS NOT NULL),
    runs(run_no, restarted, key_hi, update_lo, update_hi) AS (
        SELECT 0, false, swept, saved_lo, saved_hi FROM state
        UNION ALL
        SELECT run_no + 1, key_hi > last_key, if(key_hi > last_key, start, key_hi) + cap,
               if(key_hi > last_key, update_hi, update_lo),
               if(key_hi > last_key, {RUN_MILLIS} + run_no * 3600000, update_hi)
        FROM runs, state WHERE run_no < 24)
    SELECT run_no, restarted, (key_hi - cap)::BIGINT AS key_lo, key_hi::BIGINT AS key_hi,
           update_lo::BIGINT AS update_lo, update_hi::BIGINT AS update_hi,
           (SELECT count(*) FROM payment
            WHERE payment_id > runs.key_hi - cap AND payment_id <= runs.key_hi
              AND epoch_us(date_modified) > runs.update_lo * 1000
              AND epoch_us(date_modified) <= runs.update_hi * 1000) AS n_rows
    FROM runs, state WHERE run_no > 0"""
