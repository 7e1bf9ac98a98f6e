"""Load jobs outside the scheduled sync: backfills, sweeps, routing, auditing and upserts."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from rowtide.functions.times import to_millis
from rowtide.jobs.billing import (
    INVOICE,
    PAYMENT,
    PERSON,
    PERSON_NAME,
    RUN_TIME,
    Billing,
    read_destination,
    get_table_schema,
)
from rowtide.operators import detect, merge
from rowtide.operators.frames import table_name, union_all
from rowtide.plans import catchup, loads
from rowtide.plans.sync import Sync
from rowtide.session import run_concurrently, create_local_df
from rowtide.sinks.base import Naming
from rowtide.sinks.tables import AppendSink, MergeSink
from rowtide.sources.tables import FrameSource
from rowtide.spec import Definitions, TableSpec

BACKFILL_RUNS = 8
SWEEP_RUNS = 4

NAMING_STRATEGIES = (Naming("same"), Naming("strip"), Naming("replace", "dw"))


def capped_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the invoices, an eighth of the key range per run, and return a summary of each run.

    Each run is checkpointed, so an initial load too large for one night can span several.
    """
    billing = Billing(spark, data_dir)
    uncapped_table = TableSpec(INVOICE.name, INVOICE.key)
    table = replace(
        uncapped_table,
        cap=billing.marks([uncapped_table])[uncapped_table.name].cap_for(BACKFILL_RUNS),
    )
    sink = AppendSink(spark, billing.workspace)
    sync = Sync(Definitions([table]), billing, sink, billing.blank_state(), audit=False)
    report_schema = (
        "run_no int, lo bigint, hi bigint, rows_loaded bigint, destination_rows bigint"
    )
    reports = [create_local_df(spark, [], report_schema)]
    for run_no, load in enumerate(
        catchup.run_capped_backfill(sync, table.name, RUN_TIME), start=1
    ):
        key_window = load.windows.keys
        reports.append(
            read_destination(sink, table).selectExpr(
                f"{run_no} AS run_no",
                f"{key_window.lo}L AS lo",
                f"{key_window.hi}L AS hi",
                f"{load.rows_loaded}L AS rows_loaded",
                "count(*) AS destination_rows",
            )
        )
    return union_all(reports)


def sweep_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the person table once for updates, a quarter of the key range per run.

    Returns the warehouse person table, with the ``run_no`` that merged each row.
    """
    billing = Billing(spark, data_dir)
    schema = get_table_schema("dw_person").add("run_no", "integer")
    warehouse = billing.table(PERSON.name, schema).adopt(billing.path("dw_person"))
    marks = billing.marks([PERSON])[PERSON.name]
    if marks.is_empty:
        return warehouse.read()
    table = replace(PERSON, cap=marks.cap_for(SWEEP_RUNS))
    sync = billing.sync(MergeSink(spark, billing.workspace), table)
    catchup.start_sweep(sync, table.name, RUN_TIME)
    for run_no in range(1, SWEEP_RUNS + 1):
        source_df = billing.read(table.name).withColumn("run_no", lit(run_no))
        source = FrameSource(spark, {table.name: source_df})
        catchup.sweep_updates(replace(sync, source=source), table.name, RUN_TIME)
    return warehouse.read()


def routed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three tables' new rows under each naming strategy and summarize each destination."""
    billing = Billing(spark, data_dir)
    source_dfs = billing.frames(PERSON_NAME, INVOICE, PAYMENT)
    windows = billing.windows(*source_dfs)
    new_rows_by_table = {
        table: detect.new_rows(df, windows[table.name])
        for table, df in source_dfs.items()
    }
    sinks = [
        AppendSink(spark, billing.workspace, naming) for naming in NAMING_STRATEGIES
    ]
    run_concurrently(
        spark,
        (
            partial(loads.routed_load, new_rows_by_table, sink, str(RUN_TIME))
            for sink in sinks
        ),
    )

    def summarize_destination(sink: AppendSink, table: TableSpec) -> DataFrame:
        destination = sink.naming.route(table.name)
        destination_df = sink.destination(destination).read()
        return destination_df.agg(
            lit(sink.naming.rule).alias("naming"),
            table_name(table),
            lit(destination).alias("destination"),
            count("*").alias("n_rows"),
            F.min(table.key).alias("min_key"),
            F.max(table.key).alias("max_key"),
        )

    return union_all(
        summarize_destination(sink, table)
        for sink in sinks
        for table in new_rows_by_table
    )


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record a load of the changed invoices in the audit log and return the appended rows.

    All rows are timestamped with the run time, which identifies the load.
    """
    billing = Billing(spark, data_dir)
    billing.state.audit.adopt(billing.path("auditlog"))
    changes_df = billing.changes(billing.windows(INVOICE)[INVOICE.name])
    return billing.state.record_audit(INVOICE, changes_df, to_millis(RUN_TIME))


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three person columns into the wider warehouse table, with an ``outcome`` per row."""
    billing = Billing(spark, data_dir)
    changes_df = billing.read(PERSON.name).select(
        PERSON.key, "status", "email", "credit_limit"
    )
    warehouse = billing.copy_of("dw_person")
    merged_df = warehouse.rewrite(
        lambda target_df: merge.merge_upsert(target_df, changes_df, PERSON.key)
    )
    return merged_df.withColumnRenamed(merge.OUTCOME, "outcome")
