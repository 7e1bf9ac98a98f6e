"""End-to-end sync jobs for the billing tables, covering each output mode."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from rowtide.errors import TooManyRejectsError
from rowtide.functions.convert import as_varchar
from rowtide.jobs.billing import (
    INVOICE,
    PAYMENT,
    PERSON,
    PERSON_NAME,
    RUN_TIME,
    TABLES,
    Billing,
    read_destination,
    build_definitions,
    get_table_schema,
)
from rowtide.jobs.cleaning import LEGACY_CHARSET, NOTES_BYTES
from rowtide.operators import detect
from rowtide.operators.frames import table_name, union_all
from rowtide.plans.extraction import extract
from rowtide.plans.preview import count_extract_rows, preview_windows
from rowtide.plans.run import Output, incremental_sync
from rowtide.plans.sync import Sync
from rowtide.session import run_concurrently, create_local_df
from rowtide.sinks.base import Naming
from rowtide.sinks.files import FileSink
from rowtide.sinks.tables import AppendSink, MergeSink
from rowtide.sources.tables import FrameSource
from rowtide.spec import Definitions, TableSpec
from rowtide.store.state import StateStore
from rowtide.windows import TableWindows

PAID_INVOICES = TableSpec(
    INVOICE.name,
    INVOICE.key,
    key_query="SELECT max(invoice_id) AS invoice_id FROM {db2.invoice} WHERE status = 'paid'",
    query="""
        SELECT i.invoice_id, i.customer_id, i.amount, p.email
        FROM {db2.invoice} i LEFT JOIN {db1.person} p ON p.person_id = i.customer_id
        WHERE i.status = 'paid'
          AND i.invoice_id > :prev_db2_invoice_invoice_id
          AND i.invoice_id <= :db2_invoice_invoice_id
    """,
)

LEDGER_AMOUNTS = {INVOICE: "decimal(6,2)", PAYMENT: "decimal(5,2)"}

LEGACY_PERSONS = TableSpec("legacy.person_raw", "line_id")


def sync_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled sync of all tables (payments capped and swept) and return the audit log."""
    billing = Billing(spark, data_dir)
    definitions = build_definitions(
        PERSON, PERSON_NAME, INVOICE, billing.capped(PAYMENT)
    )
    output = Output("append", billing.workspace)
    incremental_sync(definitions, billing, output, billing.state.path, RUN_TIME)
    return billing.state.audit.read().select("table_name", "col_name", "key_value")


def sync_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an uncapped sync into tables with no schema prefix and return the appended keys.

    Updated rows are appended again, so these tables retain every delivered row image.
    """
    billing = Billing(spark, data_dir)
    sink = AppendSink(spark, billing.workspace, Naming("strip"))
    billing.sync(sink, *TABLES, audit=True).run(RUN_TIME)
    return union_all(
        read_destination(sink, table).select(
            lit(sink.naming.route(table.name)).alias("destination"),
            col(table.key).alias("key_value"),
            "date_created",
        )
        for table in TABLES
    )


def sync_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the person table and its child tables in merge mode and return the person replica.

    The upsert overwrites all source columns and preserves ``tier``. No rows are deleted.
    """
    billing = Billing(spark, data_dir)
    warehouse = billing.copy_of("dw_person", PERSON.name)
    sink = MergeSink(spark, billing.workspace)
    billing.sync(sink, PERSON, PERSON_NAME, INVOICE, audit=True).run(RUN_TIME)
    return warehouse.read()


def sync_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync invoices to Parquet, CSV and JSON and return the rows read back from each format.

    Nulls, empty strings, quotes and line breaks round-trip unchanged in every format.
    """
    billing = Billing(spark, data_dir)
    sink = FileSink(spark, billing.workspace, ("parquet", "csv", "json"))
    billing.sync(sink, INVOICE).run(RUN_TIME)
    schema = get_table_schema(INVOICE.name)
    return union_all(
        sink.read(INVOICE, file_format, schema).select(
            lit(file_format).alias("file_format"), "*"
        )
        for file_format in sink.formats
    )


def sync_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extraction windows that the scheduled run would read.

    Nothing is written, so cursors can be checked after a definition change or a rewind.
    """
    billing = Billing(spark, data_dir)
    windows = billing.windows(PERSON, PERSON_NAME, INVOICE, billing.capped(PAYMENT))
    return preview_windows(spark, windows.values())


def sync_count_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that an uncapped run would extract from each table.

    Nothing is written. Use the counts to size a run before starting it.
    """
    billing = Billing(spark, data_dir)
    return count_extract_rows(billing, billing.windows(*TABLES).values())


def sync_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync only person and its child tables, and return every table's rows loaded and key cursor.

    The payment table and the edge to it are skipped, as in a manual rerun of a single table.
    """
    billing = Billing(spark, data_dir)
    sync = billing.sync(AppendSink(spark, billing.workspace), *TABLES, audit=True)
    row_counts = {
        name: load.rows_loaded
        for name, load in sync.run(RUN_TIME, only=PERSON.name).items()
    }
    report = [
        (name, row_counts.get(name, 0), cursor)
        for name, cursor in _get_key_cursors(sync).items()
    ]
    return create_local_df(
        spark, report, "table_name string, rows_loaded bigint, key_cursor bigint"
    )


def sync_custom_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync paid invoices using a custom SQL query and return them with the saved cursor."""
    billing = Billing(spark, data_dir)
    sink = AppendSink(spark, billing.workspace)
    sync = billing.sync(sink, PAID_INVOICES)
    windows = sync.run(RUN_TIME)[INVOICE.name].windows
    paid_df = sink.destination_of(PAID_INVOICES).read(extract(billing, windows).schema)
    return paid_df.withColumn(
        "saved_cursor", lit(_get_key_cursors(sync)[INVOICE.name]).cast("long")
    )


def sync_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one capped payment sync and return the appended rows, flagged as new or swept.

    If no cap is configured, the sync is skipped and nothing is loaded.
    """
    billing = Billing(spark, data_dir)
    payment = billing.capped(PAYMENT)
    sink = AppendSink(spark, billing.workspace)
    if not payment.cap:
        return read_destination(sink, payment).selectExpr(
            "*", "false AS is_new", "false AS is_swept"
        )
    windows = billing.sync(sink, payment).run(RUN_TIME)[payment.name].windows
    return detect.flag_changes(read_destination(sink, payment), windows, billing.read)


def sync_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync from empty state, sync again a day later, and return per-table metrics for both runs.

    The initial run loads every row. The second loads only updates timestamped between the runs.
    """
    billing = Billing(spark, data_dir)
    reports = []
    for run_no, as_of in enumerate([RUN_TIME, RUN_TIME + timedelta(days=1)], start=1):
        sink = AppendSink(spark, billing.workspace)
        sync = Sync(
            build_definitions(*TABLES),
            billing,
            sink,
            billing.blank_state(),
            keep_current=False,
        )
        results, key_cursors = sync.run(as_of), _get_key_cursors(sync)
        reports += [
            read_destination(sink, table).agg(
                lit(run_no).alias("run_no"),
                table_name(table),
                lit(results[table.name].rows_loaded).cast("long").alias("rows_loaded"),
                count("*").alias("destination_rows"),
                lit(key_cursors[table.name]).cast("long").alias("key_cursor"),
            )
            for table in TABLES
        ]
    return union_all(reports)


def sync_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between loading and checkpointing ``person_name``, then rerun the sync.

    Returns the number of ``copies`` of each key in the destination tables.
    """
    billing = Billing(spark, data_dir)
    tables = (PERSON, PERSON_NAME, replace(INVOICE, update_column=None))
    first_sync = billing.sync(AppendSink(spark, billing.workspace), *tables, audit=True)
    with suppress(_SimulatedCrashError):
        replace(
            first_sync,
            state=_CrashingStateStore(spark, billing.state.path),
            parallelism=1,
        ).run(RUN_TIME)

    sink = AppendSink(spark, billing.workspace)
    billing.sync(sink, *tables, audit=True).run(RUN_TIME)
    keys = union_all(
        read_destination(sink, table).select(
            table_name(table), col(table.key).alias("key_value")
        )
        for table in tables
    )
    return keys.groupBy("table_name", "key_value").agg(count("*").alias("copies"))


def sync_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync invoices and payments into ledger tables with lower-precision amount columns.

    Up to nine overflowing rows per table are quarantined. Ten or more fail its load and leave its
    cursors unchanged. Returns each table's loaded and rejected row counts and final key cursor.
    """
    billing = Billing(spark, data_dir)
    sink = AppendSink(spark, billing.workspace)
    sync = billing.sync(sink, *LEDGER_AMOUNTS)

    def try_load(windows: TableWindows) -> bool:
        amount = col("amount").cast(LEDGER_AMOUNTS[windows.table])
        ledger = billing.read(windows.table.name).withColumn("amount", amount)
        sink.destination_of(windows.table).create(ledger.schema)
        try:
            sync.load(windows)
        except TooManyRejectsError:
            return False
        return True

    load_tasks = (
        partial(try_load, windows) for windows in sync.windows(RUN_TIME).values()
    )
    results = run_concurrently(spark, load_tasks)
    key_cursors = _get_key_cursors(sync)
    rejects = sync.state.rejects.read()
    report = [
        (
            table.name,
            read_destination(sink, table).count(),
            rejects.filter(col("table_name") == table.name).count(),
            not succeeded,
            key_cursors[table.name],
        )
        for table, succeeded in zip(LEDGER_AMOUNTS, results)
    ]
    columns = "table_name string, rows_loaded bigint, rows_rejected bigint"
    return create_local_df(
        spark, report, f"{columns}, failed boolean, key_cursor bigint"
    )


def sync_unreadable_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of legacy person data containing invalid UTF-8 and return the rows.

    Text columns and their widths come from the source schema. Invalid values are decoded with the
    legacy charset and truncated to the column width, so no rows are lost.
    """
    billing = Billing(spark, data_dir)
    legacy_df = as_varchar(billing.read(LEGACY_PERSONS.name), "notes", NOTES_BYTES)
    source = FrameSource(spark, {LEGACY_PERSONS.name: legacy_df})
    sink = AppendSink(spark, billing.workspace)
    state = billing.blank_state()
    Sync(
        Definitions([LEGACY_PERSONS]), source, sink, state, charset=LEGACY_CHARSET
    ).run(RUN_TIME)
    return sink.destination_of(LEGACY_PERSONS).read(if_missing=legacy_df.schema)


class _SimulatedCrashError(Exception):
    """Raised to interrupt a run when testing crash recovery."""


class _CrashingStateStore(StateStore):
    """A state store that raises instead of saving the ``person_name`` cursor."""

    def save(
        self, cursors_by_table: Mapping[str, Mapping[str, int]], at: int
    ) -> DataFrame:
        if PERSON_NAME.name in cursors_by_table:
            raise _SimulatedCrashError
        return super().save(cursors_by_table, at)


def _get_key_cursors(sync: Sync) -> dict[str, int | None]:
    checkpoints = sync.checkpoints()
    return {
        table.name: checkpoints[table.name].cursors.get(table.key)
        for table in sync.definitions
    }
