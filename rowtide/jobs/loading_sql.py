"""DuckDB SQL reference queries for the backfill, sweep, routing, audit and merge jobs."""

from rowtide.jobs.billing_sql import (
    INVOICE_NEW_OR_EDITED,
    RUN_TIME,
    is_modified,
    is_new,
    select_keys_where,
    merged_warehouse,
    union_per_source,
)

CAPPED_BACKFILL = """
    WITH span AS (
        SELECT min(invoice_id)::HUGEINT - 1 AS start, max(invoice_id) AS last_key,
               (last_key - start + 7) // 8 AS cap
        FROM invoice),
    runs AS (
        SELECT step::INT + 1 AS run_no, start + step * cap AS lo, least(lo + cap, last_key) AS hi
        FROM span, range(8) steps(step) WHERE lo < last_key)
    SELECT run_no, lo::BIGINT AS lo, hi::BIGINT AS hi,
           count(*) FILTER (invoice_id > lo) AS rows_loaded, count(*) AS destination_rows
    FROM runs JOIN invoice ON invoice_id <= hi GROUP BY ALL"""

_SWEEP_RUN_NO = """(
    SELECT (person.person_id - first_key) // ((last_key - first_key + 4) // 4) + 1
    FROM (SELECT min(person_id)::HUGEINT AS first_key, max(person_id) AS last_key FROM person))"""
SWEEP_UPDATES = merged_warehouse(
    is_modified("person"),
    if_merged=f", {_SWEEP_RUN_NO}::INT",
    if_kept=", NULL::INT AS run_no",
)

_ROUTED_SOURCES = ("person_name", "invoice", "payment")
ROUTED_LOAD = f"""
    SELECT naming, table_name,
           if(naming = 'same', table_name, prefix || split_part(table_name, '.', 2)) AS destination,
           count(key_value) AS n_rows, min(key_value) AS min_key, max(key_value) AS max_key
    FROM ({union_per_source("SELECT '{name}' AS table_name", _ROUTED_SOURCES)})
    LEFT JOIN ({select_keys_where(**{source: is_new(source) for source in _ROUTED_SOURCES})}) USING (table_name),
    (VALUES ('same', ''), ('strip', ''), ('replace', 'dw.')) rules(naming, prefix)
    GROUP BY ALL"""

AUDIT_TRAIL = f"""
    SELECT table_name, col_name, key_value, {RUN_TIME} AS date_created
    FROM ({select_keys_where(invoice=INVOICE_NEW_OR_EDITED)})"""

MERGE_UPSERT = """
    SELECT *, 'kept' AS outcome FROM dw_person ANTI JOIN person USING (person_id)
    UNION ALL BY NAME
    SELECT d.* REPLACE (p.status AS status, p.email AS email, p.credit_limit AS credit_limit),
           'updated' AS outcome
    FROM dw_person d JOIN person p ON p.person_id = d.person_id
    UNION ALL BY NAME
    SELECT person_id, status, email, credit_limit, 'inserted' AS outcome
    FROM person ANTI JOIN dw_person USING (person_id)"""
