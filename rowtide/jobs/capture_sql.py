"""DuckDB SQL reference queries for the change data capture jobs."""

from rowtide.jobs.billing_sql import (
    BY_INVOICE,
    BY_NAME,
    FLAGGED_PERSONS,
    PAYMENT_RUN_WINDOWS,
    exceeds_cursor,
    is_modified,
    is_new,
    touched,
)

CHANGE_SET = f"""
    SELECT * FROM ({FLAGGED_PERSONS}) WHERE is_new OR is_updated OR by_name OR by_invoice"""

CHANGE_SET_REPEATED_KEYS = """
    WITH loaded AS (SELECT max(l_orderkey)::HUGEINT * 8 AS tenths FROM lineitem)
    SELECT lineitem.* FROM lineitem, loaded WHERE l_orderkey::HUGEINT * 10 > tenths
    UNION
    SELECT * FROM lineitem
    WHERE l_shipdate > TIMESTAMP '2000-01-01' AND l_shipdate <= TIMESTAMP '2001-01-01'"""

NEW_ROWS = f"SELECT * FROM person_name WHERE {is_new('person_name')}"

UPDATED_ROWS_BY_TIME = f"""
    SELECT * FROM payment WHERE NOT {is_new("payment")} AND {is_modified("payment")}"""

UPDATED_ROWS_BY_VERSION = f"""
    SELECT *, (SELECT max(row_version) FROM invoice) AS version_hi FROM invoice
    WHERE NOT {is_new("invoice")} AND {exceeds_cursor("row_version", "invoice", "row_version")}"""

RELATED_CHANGES = f"SELECT * FROM person WHERE {BY_NAME}"

RELATED_CHANGES_ANY_FK = f"""
    SELECT * FROM person WHERE {BY_INVOICE} OR {touched("person", "invoice", "payer_id")}"""

RELATED_CHANGES_OTHER_KEY = f"""
    SELECT * FROM person
    WHERE account_no IN (SELECT account_no FROM payment WHERE {is_new("payment")})"""

RELATED_CHANGES_CAPPED = f"""
    WITH run AS ({PAYMENT_RUN_WINDOWS})
    SELECT invoice.*, edge_hi::BIGINT AS edge_hi FROM invoice, run
    WHERE invoice_id IN (
        SELECT invoice_id FROM payment, run WHERE payment_id > edge AND payment_id <= edge_hi)"""

RELATED_CHANGES_TRANSITIVE = f"""
    WITH RECURSIVE
    paid AS (SELECT * FROM invoice WHERE {touched("invoice", "payment", "invoice_id")}),
    walk AS (
        SELECT person_id, sponsor_id, [person_id] AS path FROM person
        WHERE person_id IN (SELECT customer_id FROM paid)
        UNION ALL
        SELECT person.person_id, person.sponsor_id, list_append(path, person.person_id)
        FROM walk JOIN person ON person.person_id = walk.sponsor_id
        WHERE NOT list_contains(path, person.person_id))
    SELECT 'db2.invoice' AS table_name, invoice_id AS key_value, 1 AS hops FROM paid
    UNION ALL
    SELECT 'db1.person', person_id, (min(len(path)) + 1)::INT FROM walk GROUP BY person_id"""
