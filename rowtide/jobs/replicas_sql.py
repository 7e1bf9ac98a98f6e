"""DuckDB reference queries for the replica and feed jobs."""

from rowtide.jobs.billing_sql import CHANGED, CURRENT_IMAGES, PERSON_FIELDS, RUN_TIME
from rowtide.jobs.capture_sql import CHANGE_SET

# Comma-separated names of the columns that differ between source row p and warehouse row d.
_DIFFERING_FIELDS = "concat_ws(',', {})".format(
    ", ".join(
        f"if(p.{c} IS DISTINCT FROM d.{c}, '{c}', NULL)" for c in sorted(PERSON_FIELDS)
    )
)

REPLICA_DRIFT = f"""
    SELECT coalesce(p.person_id, d.person_id) AS person_id,
           CASE WHEN d.person_id IS NULL THEN 'missing' WHEN p.person_id IS NULL THEN 'surplus'
                ELSE 'different' END AS drift,
           if(drift = 'different', {_DIFFERING_FIELDS}, NULL) AS differing_columns
    FROM person p FULL JOIN dw_person d ON p.person_id = d.person_id
    WHERE drift <> 'different' OR differing_columns <> ''"""

_DAILY_TOTALS = """
    SELECT date_created::DATE AS created_on, count(*) AS n, sum(credit_limit) AS credit,
           max(date_modified) AS modified
    FROM {} GROUP BY ALL"""

REPLICA_CONTROL_TOTALS = f"""
    SELECT coalesce(s.created_on, r.created_on) AS created_on,
           coalesce(s.n, 0) AS source_rows, coalesce(r.n, 0) AS replica_rows,
           coalesce(s.credit, 0) AS source_credit, coalesce(r.credit, 0) AS replica_credit,
           s.modified AS source_modified, r.modified AS replica_modified,
           source_rows = replica_rows AND source_credit = replica_credit
               AND source_modified IS NOT DISTINCT FROM replica_modified AS totals_agree
    FROM ({_DAILY_TOTALS.format("person")}) s
    FULL JOIN ({_DAILY_TOTALS.format("dw_person")}) r
        ON s.created_on IS NOT DISTINCT FROM r.created_on"""

MISSED_CHANGES = f"""
    SELECT p.person_id,
           CASE WHEN d.person_id IS NULL THEN 'missed_insert'
                WHEN p.date_modified IS NOT DISTINCT FROM d.date_modified THEN 'silent_update'
                WHEN p.date_modified > {RUN_TIME} THEN 'future_stamp'
                ELSE 'backdated_update' END AS cause
    FROM (SELECT * FROM person WHERE NOT {CHANGED["person"]}) p
    LEFT JOIN dw_person d ON p.person_id = d.person_id
    WHERE d.person_id IS NULL OR {_DIFFERING_FIELDS} <> ''"""

NEEDLESS_RELOADS = f"""
    SELECT is_new, is_updated, by_name, by_invoice, count(*) - count(d.person_id) AS n_absent,
           count(d.person_id) FILTER ({_DIFFERING_FIELDS} <> '') AS n_different,
           count(d.person_id) FILTER ({_DIFFERING_FIELDS} = '') AS n_identical
    FROM ({CHANGE_SET}) p LEFT JOIN dw_person d ON p.person_id = d.person_id GROUP BY ALL"""

REPLICA_REPAIR = f"""
    SELECT * REPLACE (credit_limit::DECIMAL(14, 2) AS credit_limit) FROM (
        SELECT p.person_id, d.tier, {", ".join(f"p.{name}" for name in PERSON_FIELDS)},
               CASE WHEN d.person_id IS NULL THEN 'inserted' WHEN {_DIFFERING_FIELDS} <> '' THEN 'updated'
                    ELSE 'unchanged' END AS outcome
        FROM person p LEFT JOIN dw_person d ON p.person_id = d.person_id)"""

REPLICA_ORPHANS = f"""
    WITH current AS ({CURRENT_IMAGES}),
    named AS (
        SELECT invoice_id, customer_id AS person_id FROM current
        UNION SELECT invoice_id, payer_id FROM current)
    SELECT person_id, count(*) AS n_invoices, min(invoice_id) AS first_invoice_id,
           person_id IN (SELECT person_id FROM person) AS in_source
    FROM named ANTI JOIN dw_person USING (person_id)
    WHERE person_id IS NOT NULL GROUP BY person_id"""

APPEND_COMPACT_LATEST = f"""
    SELECT * FROM ({CURRENT_IMAGES})
    JOIN (SELECT invoice_id, count(*) - 1 AS n_dropped FROM invoice_feed GROUP BY invoice_id)
    USING (invoice_id)"""

_CHANGED_SINCE_LAST_VERSION = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER versions, '{name}', NULL)"
    for name in ("amount", "customer_id", "date_created", "memo", "payer_id", "status")
)

APPEND_ROW_HISTORY = f"""
    SELECT invoice_id, (row_number() OVER versions)::INT AS version_no, row_version,
           lead(row_version) OVER versions AS next_version, landed_at AS first_landed_at,
           status, amount,
           if(version_no > 1, concat_ws(',', {_CHANGED_SINCE_LAST_VERSION}), NULL)
               AS changed_columns
    FROM (SELECT * FROM invoice_feed
          QUALIFY row_number() OVER (PARTITION BY invoice_id, row_version ORDER BY landed_at) = 1)
    WINDOW versions AS (PARTITION BY invoice_id ORDER BY row_version NULLS FIRST)"""

APPEND_REPLAY_REPORT = """
    WITH images AS (
        SELECT *, coalesce(row_version::HUGEINT, -(1::HUGEINT << 100)) AS version
        FROM (SELECT *, count(*) AS copies FROM invoice_feed GROUP BY ALL)),
    compared AS (
        SELECT *, max(version) OVER (
            PARTITION BY invoice_id ORDER BY landed_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS highest
        FROM images)
    SELECT landed_at, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_repeats,
           count(*) FILTER (highest IS NULL) AS n_first,
           count(*) FILTER (version > highest) AS n_newer,
           count(*) FILTER (version = highest) AS n_replayed,
           count(*) FILTER (version < highest) AS n_stale
    FROM compared GROUP BY landed_at"""
