"""Change data capture jobs that find rows changed since the last run, one per detection method."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rowtide.functions.bounds import in_window
from rowtide.functions.times import to_millis
from rowtide.jobs.billing import (
    INVOICE,
    INVOICE_PARTIES,
    PAYMENT,
    PERSON,
    PERSON_NAME,
    Billing,
    build_definitions,
)
from rowtide.operators import detect, related
from rowtide.operators.frames import table_name, union_all
from rowtide.operators.transitive import find_reachable_rows, propagate_to_parents
from rowtide.plans.extraction import resolve_edge_windows
from rowtide.spec import Definitions, Edge, TableSpec
from rowtide.store.folders import materialize
from rowtide.windows import Checkpoint, ChildWindow, build_table_windows

PERSON_FLAGS = {
    related.edge_flag_name(PERSON_NAME): "by_name",
    related.edge_flag_name(INVOICE): "by_invoice",
}

LINE_ITEM = TableSpec("lineitem", "l_orderkey", "l_shipdate", unique_key=False)
LINE_ITEM_PERCENT_LOADED = 80
LINE_ITEM_LAST_RUN = datetime(2000, 1, 1)
LINE_ITEM_RUN_TIME = datetime(2001, 1, 1)


def change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persons to sync, flagged as new, updated, or affected by a name or an invoice.

    Each person appears once, even if several flags apply. Child inserts flag the parent, but
    child updates do not.
    """
    billing = Billing(spark, data_dir)
    windows = billing.windows(PERSON, PERSON_NAME, INVOICE)[PERSON.name]
    changes_df = detect.build_change_set(
        billing.read(PERSON.name), windows, billing.read
    )
    return changes_df.withColumnsRenamed(PERSON_FLAGS)


def change_set_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct new and updated rows of the line item table, whose key is not unique.

    The table has no checkpoint history, so its last run is assumed to have covered 80% of the
    order key range.
    """
    source = Billing(spark, data_dir)
    marks = source.marks([LINE_ITEM])[LINE_ITEM.name]
    cursors = {
        LINE_ITEM.key: (marks.max_key or 0) * LINE_ITEM_PERCENT_LOADED // 100,
        LINE_ITEM.update_column: to_millis(LINE_ITEM_LAST_RUN),
    }
    windows = build_table_windows(
        LINE_ITEM, marks, Checkpoint(cursors), to_millis(LINE_ITEM_RUN_TIME)
    )
    return source.changes(windows)


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person names whose key is greater than the saved cursor.

    The table is insert-only, so the key cursor alone captures all its changes.
    """
    billing = Billing(spark, data_dir)
    windows = billing.windows(PERSON_NAME)[PERSON_NAME.name]
    return detect.new_rows(billing.read(PERSON_NAME.name), windows)


def updated_rows_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previously loaded payments updated between the saved cursor and the run time.

    The window ends at the run time rather than at the latest update, so that a future-dated row
    cannot advance the cursor past updates that have not happened yet.
    """
    billing = Billing(spark, data_dir)
    return detect.get_updated_rows(
        billing.read(PAYMENT.name), billing.windows(PAYMENT)[PAYMENT.name]
    )


def updated_rows_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previously loaded invoices whose version exceeds the cursor, with the next cursor."""
    billing = Billing(spark, data_dir)
    windows = billing.windows(INVOICE)[INVOICE.name]
    updated_df = detect.get_updated_rows(billing.read(INVOICE.name), windows)
    return updated_df.withColumn("version_hi", lit(windows.updates.hi).cast("long"))


def related_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persons who have a new name record."""
    billing = Billing(spark, data_dir)
    name_window = _edge_window(billing, build_definitions(PERSON, PERSON_NAME))
    return related.find_related_changes(
        billing.read(PERSON.name), [name_window], billing.read
    )


def related_changes_any_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persons who are the customer or the payer of a new invoice."""
    billing = Billing(spark, data_dir)
    edge = Edge(PERSON.name, INVOICE.name, INVOICE_PARTIES)
    invoice_window = _edge_window(billing, Definitions([PERSON, INVOICE], [edge]))
    return related.find_related_changes(
        billing.read(PERSON.name), [invoice_window], billing.read
    )


def related_changes_other_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persons with a new payment, using the account number as the join key.

    This edge has no cursor of its own yet, so it starts from the payment table's key cursor.
    """
    billing = Billing(spark, data_dir)
    table_windows = billing.windows(PAYMENT)[PAYMENT.name]
    edge = Edge(PERSON.name, PAYMENT.name, "account_no", parent_key="account_no")
    payment_window = ChildWindow(
        PAYMENT, table_windows.marks, (edge,), table_windows.keys
    )
    return related.find_related_changes(
        billing.read(PERSON.name), [payment_window], billing.read
    )


def related_changes_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices with a payment in the next capped key window, ending at ``edge_hi``.

    The edge window never exceeds the payment table's own cap, so a backlog cannot inflate the run.
    """
    billing = Billing(spark, data_dir)
    payment_window = _edge_window(
        billing, build_definitions(INVOICE, billing.capped(PAYMENT))
    )
    paid_invoices_df = related.find_related_changes(
        billing.read(INVOICE.name), [payment_window], billing.read
    )
    return paid_invoices_df.withColumn(
        "edge_hi", lit(payment_window.keys.hi).cast("long")
    )


def related_changes_transitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices, customers and transitive sponsors of new payments, with ``hops``.

    A sync follows edges for one hop only. This job finds every row whose derived values may be
    stale.
    """
    billing = Billing(spark, data_dir)
    payments_df, invoices_df, persons_df = billing.frames(
        PAYMENT, INVOICE, PERSON
    ).values()
    key_window = _edge_window(billing, build_definitions(INVOICE, PAYMENT)).keys
    new_payments_df = payments_df.filter(
        in_window(payments_df, PAYMENT.key, key_window)
    ).withColumn("hops", lit(0))

    invoice_keys_df = invoices_df.select(INVOICE.key, "customer_id")
    paid_invoices_df = materialize(
        propagate_to_parents(
            new_payments_df, "invoice_id", invoice_keys_df, INVOICE.key
        )
    )
    customers_df = propagate_to_parents(
        paid_invoices_df, "customer_id", persons_df, PERSON.key
    )
    affected_by_table = {
        INVOICE: paid_invoices_df,
        PERSON: find_reachable_rows(customers_df, persons_df, PERSON.key, "sponsor_id"),
    }
    return union_all(
        df.select(table_name(table), col(table.key).alias("key_value"), "hops")
        for table, df in affected_by_table.items()
    )


def _edge_window(billing: Billing, definitions: Definitions) -> ChildWindow:
    ((window,),) = resolve_edge_windows(
        definitions, billing, billing.read("keylog")
    ).values()
    return window
