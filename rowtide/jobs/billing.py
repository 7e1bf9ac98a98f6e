"""A billing dataset and its sync state, stored as Parquet tables in one directory.

Persons have names and invoices, and invoices have payments. ``dw_person`` is the upserted person
replica, ``invoice_feed`` is an append-only feed of invoice row images, and ``person_raw`` holds
untyped extracts from a legacy system. ``keylog``, ``auditlog``, ``table_defs`` and
``table_links`` hold the cursor history, audit log and definitions, shared with other sites.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rowtide.plans.extraction import resolve_windows
from rowtide.plans.sync import Sync
from rowtide.sinks.base import Sink
from rowtide.sinks.tables import AppendSink
from rowtide.sources.tables import FolderSource
from rowtide.spec import Definitions, Edge, TableSpec, strip_schema
from rowtide.store.folders import scratch_path
from rowtide.store.state import AUDIT_SCHEMA, HISTORY_SCHEMA, StateStore
from rowtide.store.table import StoredTable
from rowtide.windows import TableWindows

RUN_TIME = datetime(2025, 2, 1)

# Lookback period for reports on recent runs. A longer gap without a run counts as an outage.
LOOK_BACK = timedelta(days=2)

PERSON = TableSpec("db1.person", "person_id", "date_modified")
PERSON_NAME = TableSpec("db1.person_name", "person_name_id")
INVOICE = TableSpec("db2.invoice", "invoice_id", "row_version")
PAYMENT = TableSpec("db2.payment", "payment_id", "date_modified")
TABLES = (PERSON, PERSON_NAME, INVOICE, PAYMENT)

EDGES = (
    Edge(PERSON.name, PERSON_NAME.name),
    Edge(PERSON.name, INVOICE.name, "customer_id"),
    Edge(INVOICE.name, PAYMENT.name),
)

# Invoice foreign keys that reference person.
INVOICE_PARTIES = ("customer_id", "payer_id")

_INVOICE_COLUMNS = (
    "invoice_id bigint, customer_id bigint, payer_id bigint, status string,"
    " amount decimal(12,2), memo string, date_created timestamp_ntz, row_version bigint"
)

SCHEMAS = {
    "person": (
        "person_id bigint, account_no string, sponsor_id bigint, status string, email string,"
        " birth_date date, credit_limit decimal(12,2), notes string, date_created timestamp_ntz,"
        " date_modified timestamp_ntz"
    ),
    "person_name": (
        "person_name_id bigint, person_id bigint, name_type string, given_name string,"
        " family_name string, date_created timestamp_ntz"
    ),
    "invoice": _INVOICE_COLUMNS,
    "payment": (
        "payment_id bigint, invoice_id bigint, account_no string, status string,"
        " amount decimal(12,2), date_created timestamp_ntz, date_modified timestamp_ntz"
    ),
    "person_raw": (
        "line_id bigint, batch_id bigint, person_id bigint, birth_date string,"
        " credit_limit string, notes binary"
    ),
    "dw_person": (
        "person_id bigint, tier string, email string, status string, account_no string,"
        " sponsor_id bigint, credit_limit decimal(14,2), birth_date date, notes string,"
        " date_modified timestamp_ntz, date_created timestamp_ntz"
    ),
    "invoice_feed": f"{_INVOICE_COLUMNS}, landed_at timestamp_ntz",
    "keylog": HISTORY_SCHEMA,
    "auditlog": AUDIT_SCHEMA,
    "table_defs": (
        "table_name string, pk string, update_column string, update_type string,"
        " max_record_pull bigint, custom_query string, key_query string"
    ),
    "table_links": "parent_table string, target_table string, parent_key string, fks array<string>",
}


def build_definitions(*tables: TableSpec) -> Definitions:
    """Build definitions for the given tables and the edges between them."""
    names = {table.name for table in tables}
    return Definitions(
        tables, (edge for edge in EDGES if {edge.parent, edge.child} <= names)
    )


def get_table_schema(name: str) -> StructType:
    """Return the schema of a billing table."""
    return StructType.fromDDL(SCHEMAS[strip_schema(name)])


def read_destination(sink: AppendSink, table: TableSpec) -> DataFrame:
    """Read a source table's destination, returning an empty DataFrame if it was never loaded."""
    return sink.destination_of(table).read(if_missing=get_table_schema(table.name))


class Billing(FolderSource):
    """Source for the billing tables in a directory, with a scratch workspace for job output."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        super().__init__(spark, data_dir, SCHEMAS)

    @cached_property
    def workspace(self) -> str:
        """Scratch directory for this job's destination tables and state."""
        return scratch_path(self.spark, "billing")

    @cached_property
    def state(self) -> StateStore:
        """State store with its cursor history seeded from ``keylog``."""
        state = StateStore(self.spark, f"{self.workspace}/state")
        state.history.adopt(self.path("keylog"))
        return state

    def blank_state(self) -> StateStore:
        """Open a separate, initially empty state store in the workspace."""
        return StateStore(self.spark, f"{self.workspace}/blank_state")

    def table(self, name: str, schema: StructType | None = None) -> StoredTable:
        """Return a stored table in the workspace."""
        return StoredTable(self.spark, f"{self.workspace}/{name}", schema)

    def copy_of(self, name: str, destination: str | None = None) -> StoredTable:
        """Create a stored table in the workspace, seeded from the named table."""
        return self.table(destination or name, get_table_schema(name)).adopt(
            self.path(name)
        )

    def frames(self, *tables: TableSpec) -> dict[TableSpec, DataFrame]:
        """Read the given source tables into DataFrames, keyed by table spec."""
        return {table: self.read(table.name) for table in tables}

    def capped(self, table: TableSpec) -> TableSpec:
        """Return a copy of the spec with ``cap`` set from ``table_defs``, or unset if absent."""
        table_def_df = self.read("table_defs").filter(col("table_name") == table.name)
        row = table_def_df.select("max_record_pull").first()
        return replace(table, cap=row.max_record_pull if row else None)

    def windows(self, *tables: TableSpec) -> dict[str, TableWindows]:
        """Resolve the next run's cursor windows for the given tables, resuming from ``keylog``."""
        return resolve_windows(
            build_definitions(*tables), self, self.read("keylog"), RUN_TIME
        )

    def sync(self, sink: Sink, *tables: TableSpec, audit: bool = False) -> Sync:
        """Create a sync for the given tables that resumes from ``keylog``."""
        return Sync(
            build_definitions(*tables),
            self,
            sink,
            self.state,
            audit=audit,
            keep_current=False,
        )
