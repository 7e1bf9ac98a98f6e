"""Shared DuckDB SQL fragments for the jobs' expected-result queries.

Each rule is expressed directly, using subqueries and 128-bit arithmetic and no library code,
so the queries serve as an independent reference for the library's optimized implementation.
"""

RUN_TIME = "TIMESTAMP '2025-02-01'"
RUN_MILLIS = f"epoch_ms({RUN_TIME})"

# Maps each source to its qualified name in the state tables. The primary key is <source>_id.
SOURCES = {
    "person": "db1.person",
    "person_name": "db1.person_name",
    "invoice": "db2.invoice",
    "payment": "db2.payment",
}

# Non-key columns shared by person and dw_person, in dw_person column order.
PERSON_FIELDS = (
    "email",
    "status",
    "account_no",
    "sponsor_id",
    "credit_limit",
    "birth_date",
    "notes",
    "date_modified",
    "date_created",
)


def latest_cursor_sql(source: str, cursor_name: str) -> str:
    """Build a scalar subquery that returns a cursor's latest value, or null if it has none."""
    return f"""(
        SELECT cursor_value::HUGEINT FROM keylog
        WHERE table_name = '{SOURCES[source]}' AND cursor_name = '{cursor_name}'
        ORDER BY keylog.date_created DESC, cursor_value DESC LIMIT 1)"""


def exceeds_cursor(expr: str, source: str, cursor_name: str, scale: int = 1) -> str:
    """Build a predicate for values above a cursor, or all non-null values if it is missing."""
    return f"coalesce({expr} > {latest_cursor_sql(source, cursor_name)} * {scale}, {expr} IS NOT NULL)"


def is_modified(source: str) -> str:
    """Build a predicate for rows modified after the cursor and no later than the run time."""
    modified_col = f"{source}.date_modified"
    after_cursor = exceeds_cursor(
        f"epoch_us({modified_col})", source, "date_modified", scale=1000
    )
    return f"({after_cursor} AND {modified_col} <= {RUN_TIME})"


def is_new(source: str) -> str:
    """Build a predicate for rows whose primary key exceeds the table's key cursor."""
    return exceeds_cursor(f"{source}.{source}_id", source, f"{source}_id")


def is_new_child(parent: str, child: str) -> str:
    """Build a predicate for child rows (alias ``c``) whose key exceeds the parent's edge cursor."""
    return exceeds_cursor(f"c.{child}_id", parent, f"{SOURCES[child]}_{child}_id")


def touched(parent: str, child: str, fk: str) -> str:
    """Build a predicate for parent rows referenced by a new child row."""
    parent_keys_sql = (
        f"SELECT c.{fk} FROM {child} c WHERE {is_new_child(parent, child)}"
    )
    return f"coalesce({parent}.{parent}_id IN ({parent_keys_sql}), false)"


def union_per_source(template: str, sources: tuple[str, ...] = tuple(SOURCES)) -> str:
    """Render ``{source}``, ``{name}`` and ``{key}`` for each source and UNION ALL the queries."""
    queries = (
        template.format(source=s, name=SOURCES[s], key=f"{s}_id") for s in sources
    )
    return " UNION ALL ".join(f"({query})" for query in queries)


def select_keys_where(**conditions: str) -> str:
    """Build a query for the keys of matching rows, given one condition per source."""
    return " UNION ALL ".join(
        f"""SELECT '{SOURCES[source]}' AS table_name, '{source}_id' AS col_name,
                   {source}_id AS key_value, date_created
            FROM {source} WHERE {condition}"""
        for source, condition in conditions.items()
    )


def as_warehouse_rows(
    condition: str, tier: str = "NULL::VARCHAR", extra_cols: str = ""
) -> str:
    """Build a query that projects matching person rows onto the dw_person schema."""
    columns = ", ".join(f"person.{name}" for name in PERSON_FIELDS) + extra_cols
    return f"SELECT person.person_id, {tier} AS tier, {columns} FROM person WHERE {condition}"


def merged_warehouse(condition: str, if_merged: str = "", if_kept: str = "") -> str:
    """Build a query for dw_person after upserting matching persons, with optional extra columns."""
    tier = "(SELECT tier FROM dw_person d WHERE d.person_id = person.person_id)"
    return f"""
        SELECT *{if_kept} FROM dw_person
        WHERE person_id NOT IN (SELECT person_id FROM person WHERE {condition})
        UNION ALL {as_warehouse_rows(condition, tier, if_merged)}"""


BY_NAME = touched("person", "person_name", "person_id")
BY_INVOICE = touched("person", "invoice", "customer_id")
PERSON_NEW_OR_EDITED = f"({is_new('person')} OR {is_modified('person')})"
INVOICE_NEW_OR_EDITED = f"({is_new('invoice')} OR {exceeds_cursor('row_version', 'invoice', 'row_version')})"

# Per-source predicates for the rows selected by an uncapped run of all four sources.
CHANGED = {
    "person": f"({PERSON_NEW_OR_EDITED} OR {BY_NAME} OR {BY_INVOICE})",
    "person_name": is_new("person_name"),
    "invoice": f"({INVOICE_NEW_OR_EDITED} OR {touched('invoice', 'payment', 'invoice_id')})",
    "payment": f"({is_new('payment')} OR {is_modified('payment')})",
}

FLAGGED_PERSONS = f"""
    SELECT *, {is_new("person")} AS is_new,
           NOT {is_new("person")} AND {is_modified("person")} AS is_updated,
           {BY_NAME} AS by_name, {BY_INVOICE} AS by_invoice
    FROM person"""

# A single row with the payment table's cap, key range and cursors, using capped-run defaults.
PAYMENT_CURSOR_STATE = f"""
    SELECT (SELECT max_record_pull::HUGEINT FROM table_defs
            WHERE table_name = 'db2.payment' AND max_record_pull > 0) AS cap,
           first_key - 1 AS start, last_key,
           coalesce({latest_cursor_sql("payment", "payment_id")}, start) AS own,
           coalesce({latest_cursor_sql("invoice", "db2.payment_payment_id")}, start) AS edge,
           coalesce({latest_cursor_sql("payment", "increment_date_modified_payment_id")}, start) AS swept,
           coalesce({latest_cursor_sql("payment", "date_modified")}, {RUN_MILLIS}) AS saved_lo,
           coalesce({latest_cursor_sql("payment", "date_modified_next")}, {RUN_MILLIS}) AS saved_hi
    FROM (SELECT min(payment_id)::HUGEINT AS first_key, max(payment_id) AS last_key FROM payment)"""

# Adds the next run's sweep bounds and the upper bound of the invoice-to-payment edge cursor.
PAYMENT_RUN_WINDOWS = f"""
    SELECT *, if(swept > last_key, start, swept) AS sweep_lo,
           if(swept > last_key, saved_hi, saved_lo) AS update_lo,
           if(swept > last_key, {RUN_MILLIS}, saved_hi) AS update_hi,
           if(last_key IS NULL, edge, greatest(edge, least(last_key, own + cap, edge + cap)))
               AS edge_hi
    FROM ({PAYMENT_CURSOR_STATE})"""

# Payment rows with the change flags for a capped run.
CAPPED_PAYMENTS = f"""
    SELECT payment.*, payment_id > own AND payment_id <= own + cap AS is_new,
           coalesce(payment_id > sweep_lo AND payment_id <= sweep_lo + cap
                    AND epoch_us(date_modified) > update_lo * 1000
                    AND epoch_us(date_modified) <= update_hi * 1000, false) AS is_swept
    FROM payment, ({PAYMENT_RUN_WINDOWS}) WHERE cap IS NOT NULL"""

# The latest row image for each invoice in the feed.
CURRENT_IMAGES = """
    SELECT * FROM invoice_feed
    QUALIFY row_number() OVER (
        PARTITION BY invoice_id ORDER BY row_version DESC NULLS LAST, landed_at DESC) = 1"""

# Cursor history deduplicated by cursor and timestamp, and the latest row for each cursor.
CHECKPOINT_HISTORY = """
    SELECT table_name, cursor_name, max(cursor_value) AS cursor_value, date_created
    FROM keylog GROUP BY ALL"""
CURRENT_CHECKPOINT_ROWS = f"""
    SELECT * FROM ({CHECKPOINT_HISTORY})
    QUALIFY date_created = max(date_created) OVER (PARTITION BY table_name, cursor_name)"""
