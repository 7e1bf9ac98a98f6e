"""DuckDB reference queries for the end-to-end sync jobs."""

from rowtide.jobs.billing_sql import (
    CAPPED_PAYMENTS,
    CHANGED,
    INVOICE_NEW_OR_EDITED,
    PAYMENT_RUN_WINDOWS,
    RUN_MILLIS,
    RUN_TIME,
    SOURCES,
    latest_cursor_sql,
    is_new,
    select_keys_where,
    merged_warehouse,
    union_per_source,
)
from rowtide.jobs.capture_sql import RELATED_CHANGES_CAPPED
from rowtide.jobs.cleaning_sql import RECOVERED_NOTES, REPAIR_TEXT


def _key_window_sql(source: str, cursor_name: str, key_source: str) -> str:
    """Build the SQL for the uncapped window of a cursor over the keys of ``key_source``."""
    return f"""
        SELECT '{SOURCES[source]}', '{cursor_name}', {latest_cursor_sql(source, cursor_name)},
               greatest({latest_cursor_sql(source, cursor_name)}, (SELECT max({key_source}_id) FROM {key_source}))"""


_TABLE_NAMES = union_per_source("SELECT '{name}' AS table_name")

_FULL_RUN_KEYS = select_keys_where(
    person=CHANGED["person"],
    person_name=CHANGED["person_name"],
    invoice=f"""{INVOICE_NEW_OR_EDITED}
        OR invoice_id IN (SELECT invoice_id FROM ({RELATED_CHANGES_CAPPED}))""",
    payment=f"""(SELECT cap IS NULL FROM ({PAYMENT_RUN_WINDOWS})) AND {CHANGED["payment"]}
        OR payment_id IN (SELECT payment_id FROM ({CAPPED_PAYMENTS}) WHERE is_new OR is_swept)""",
)
SYNC_FULL_RUN = f"SELECT table_name, col_name, key_value FROM ({_FULL_RUN_KEYS})"

SYNC_APPEND = f"""
    SELECT split_part(table_name, '.', 2) AS destination, key_value, date_created
    FROM ({select_keys_where(**CHANGED)})"""

SYNC_MERGE = merged_warehouse(CHANGED["person"])

SYNC_TO_FILES = f"""
    SELECT unnest(['parquet', 'csv', 'json']) AS file_format, * FROM invoice
    WHERE {INVOICE_NEW_OR_EDITED}"""

SYNC_DRY_RUN = f"""
    WITH run AS ({PAYMENT_RUN_WINDOWS}),
    always(table_name, cursor_name, lo, hi) AS (
        {_key_window_sql("person", "person_id", "person")}
        UNION ALL {_key_window_sql("person", "db1.person_name_person_name_id", "person_name")}
        UNION ALL {_key_window_sql("person", "db2.invoice_invoice_id", "invoice")}
        UNION ALL {_key_window_sql("person_name", "person_name_id", "person_name")}
        UNION ALL {_key_window_sql("invoice", "invoice_id", "invoice")}
        UNION ALL
        SELECT 'db1.person', 'date_modified', {latest_cursor_sql("person", "date_modified")}, {RUN_MILLIS}
        UNION ALL
        SELECT 'db2.invoice', 'row_version', {latest_cursor_sql("invoice", "row_version")},
               coalesce(max(row_version), {latest_cursor_sql("invoice", "row_version")}) FROM invoice),
    uncapped AS (
        {_key_window_sql("payment", "payment_id", "payment")}
        UNION ALL {_key_window_sql("invoice", "db2.payment_payment_id", "payment")}
        UNION ALL
        SELECT 'db2.payment', 'date_modified', {latest_cursor_sql("payment", "date_modified")}, {RUN_MILLIS}),
    capped AS (
        SELECT 'db2.payment', 'payment_id', own,
               if(last_key IS NULL, own, greatest(own, least(last_key, own + cap))) FROM run
        UNION ALL SELECT 'db2.invoice', 'db2.payment_payment_id', edge, edge_hi FROM run
        UNION ALL SELECT 'db2.payment', 'date_modified', update_lo, update_hi FROM run
        UNION ALL
        SELECT 'db2.payment', 'increment_date_modified_payment_id', sweep_lo, sweep_lo + cap
        FROM run)
    SELECT table_name, cursor_name, lo::BIGINT AS lo, hi::BIGINT AS hi FROM (
        FROM always
        UNION ALL FROM uncapped WHERE (SELECT cap IS NULL FROM run)
        UNION ALL FROM capped WHERE (SELECT cap IS NOT NULL FROM run))"""

SYNC_COUNT_ONLY = f"""
    SELECT table_name, count(key_value) AS n_rows
    FROM ({_TABLE_NAMES}) LEFT JOIN ({select_keys_where(**CHANGED)}) USING (table_name)
    GROUP BY table_name"""

_SCOPED_KEYS = select_keys_where(
    person=CHANGED["person"],
    person_name=CHANGED["person_name"],
    invoice=INVOICE_NEW_OR_EDITED,
)
SYNC_SCOPED = f"""
    WITH saved(table_name, cursor_name, lo, hi) AS (
        {_key_window_sql("person", "person_id", "person")}
        UNION ALL {_key_window_sql("person_name", "person_name_id", "person_name")}
        UNION ALL {_key_window_sql("invoice", "invoice_id", "invoice")}
        UNION ALL SELECT 'db2.payment', 'payment_id', NULL, {latest_cursor_sql("payment", "payment_id")})
    SELECT table_name, count(key_value) AS rows_loaded, hi::BIGINT AS key_cursor
    FROM saved LEFT JOIN ({_SCOPED_KEYS}) USING (table_name) GROUP BY table_name, hi"""

SYNC_CUSTOM_QUERY = f"""
    SELECT invoice_id, customer_id, amount, email, max(invoice_id) OVER () AS saved_cursor
    FROM invoice LEFT JOIN person ON person_id = customer_id
    WHERE invoice.status = 'paid' AND {is_new("invoice")}"""

SYNC_CAPPED = f"SELECT * FROM ({CAPPED_PAYMENTS}) WHERE is_new OR is_swept"

_TABLE_STATS = union_per_source(
    "SELECT '{name}' AS table_name, count(*) AS n, max({key}) AS top FROM {source}"
)
_MODIFIED_NEXT_DAY = union_per_source(
    f"""SELECT '{{name}}' AS table_name, count(*) AS again FROM {{source}}
        WHERE date_modified > {RUN_TIME} AND date_modified <= {RUN_TIME} + INTERVAL 1 DAY""",
    ("person", "payment"),
)
SYNC_FIRST_RUN = f"""
    SELECT 1 AS run_no, table_name, n AS rows_loaded, n AS destination_rows, top AS key_cursor
    FROM ({_TABLE_STATS})
    UNION ALL
    SELECT 2, table_name, coalesce(again, 0), n + coalesce(again, 0), top
    FROM ({_TABLE_STATS}) LEFT JOIN ({_MODIFIED_NEXT_DAY}) USING (table_name)"""

_PENDING_KEYS = select_keys_where(
    person=CHANGED["person"],
    person_name=is_new("person_name"),
    invoice=is_new("invoice"),
)
SYNC_RESTART_AFTER_STOP = (
    f"SELECT table_name, key_value, 1::BIGINT AS copies FROM ({_PENDING_KEYS})"
)


def _load_with_rejects_sql(source: str, overflow_threshold: int) -> str:
    saved_cursor = latest_cursor_sql(source, f"{source}_id")
    return f"""
        SELECT '{SOURCES[source]}' AS table_name, if(bad < 10, total - bad, 0) AS rows_loaded,
               bad AS rows_rejected, bad >= 10 AS failed,
               greatest({saved_cursor}, (SELECT max({source}_id) FROM {source} WHERE bad < 10))::BIGINT
                   AS key_cursor
        FROM (SELECT count(*) AS total, count(*) FILTER (abs(amount) >= {overflow_threshold}) AS bad
              FROM {source} WHERE {CHANGED[source]})"""


SYNC_WITH_REJECTS = f"{_load_with_rejects_sql('invoice', 10_000)} UNION ALL {_load_with_rejects_sql('payment', 1_000)}"

SYNC_UNREADABLE_TEXT = f"""
    SELECT line_id, batch_id, person_id, birth_date, credit_limit,
           if(was_repaired, fitted, decoded.notes) AS notes
    FROM person_raw
    JOIN ({REPAIR_TEXT}) decoded USING (line_id)
    LEFT JOIN ({RECOVERED_NOTES}) USING (line_id)"""
