"""Reconciliation and maintenance jobs for the person replica and the append-only invoice feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.jobs.billing import INVOICE, INVOICE_PARTIES, PERSON, PERSON_NAME, Billing
from rowtide.jobs.capture import PERSON_FLAGS
from rowtide.operators import images, replica
from rowtide.operators.merge import OUTCOME, latest_images
from rowtide.plans.loads import repair_replica

FEED = images.ImageLogSpec(INVOICE.key, INVOICE.update_column, "landed_at")


def replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return person records that are missing, surplus or different in the warehouse.

    This compares every row, so it detects changes that cursors miss. Use the control totals for
    routine checks.
    """
    read = Billing(spark, data_dir).read
    return replica.find_replica_drift(read(PERSON.name), read("dw_person"), PERSON.key)


def replica_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and warehouse person counts, credit and latest update by creation date."""
    billing = Billing(spark, data_dir)
    credit = col("credit_limit").cast("decimal(38,2)")
    dfs = (
        billing.read(name).withColumn("credit", credit)
        for name in (PERSON.name, "dw_person")
    )
    return replica.compare_control_totals(
        *dfs, "date_created", "credit", PERSON.update_column
    )


def missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sync person records that the next run will not extract, with the cause."""
    billing = Billing(spark, data_dir)
    windows = billing.windows(PERSON, PERSON_NAME, INVOICE)[PERSON.name]
    read = billing.read
    return replica.find_missed_changes(
        read(PERSON.name), read("dw_person"), windows, read
    )


def needless_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the selected person rows that would change the warehouse, per detector combination.

    An edge that mostly reloads identical rows may not be worth its cost.
    """
    billing = Billing(spark, data_dir)
    windows = billing.windows(PERSON, PERSON_NAME, INVOICE)[PERSON.name]
    read = billing.read
    report = replica.count_redundant_reloads(
        read(PERSON.name), read("dw_person"), windows, read
    )
    return report.withColumnsRenamed(PERSON_FLAGS)


def replica_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully resync the person replica, including deletes, and return each row's ``outcome``.

    No cursors are used, so this repairs drift they cannot detect. ``tier`` is preserved.
    """
    billing = Billing(spark, data_dir)
    warehouse = billing.copy_of("dw_person")
    deleted_keys = billing.table("deleted_keys")
    repaired = repair_replica(
        billing.read(PERSON.name), warehouse, PERSON.key, deleted_keys
    )
    return repaired.withColumnRenamed(OUTCOME, "outcome")


def replica_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return person keys referenced by delivered invoices but missing from the warehouse.

    Tables are synced independently, so a child row can arrive before its parent. Keys flagged
    ``in_source`` can still be loaded.
    """
    read = Billing(spark, data_dir).read
    feed = read("invoice_feed").select(FEED.key, *FEED.order, *INVOICE_PARTIES)
    invoices = latest_images(feed, FEED.key, FEED.order)
    missing_parents = replica.find_missing_parents(
        invoices,
        FEED.key,
        INVOICE_PARTIES,
        read("dw_person"),
        read(PERSON.name),
        PERSON.key,
    )
    return missing_parents.toDF(
        PERSON.key, "n_invoices", "first_invoice_id", "in_source"
    )


def append_compact_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the invoice feed to the latest row per invoice and return the written table.

    Rows are ranked by version rather than arrival time because deliveries can be late.
    """
    billing = Billing(spark, data_dir)
    latest = images.compact_latest(billing.read("invoice_feed"), FEED)
    return billing.table("current_invoice").append(latest)


def append_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each delivered invoice, with the columns changed in that version."""
    history = images.build_row_history(
        Billing(spark, data_dir).read("invoice_feed"), FEED
    )
    return history.drop(*INVOICE_PARTIES, "memo", "date_created")


def append_replay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-seen, newer, replayed, stale and duplicate rows per invoice delivery.

    This shows how much of the feed is overhead from at-least-once delivery.
    """
    return images.build_replay_report(
        Billing(spark, data_dir).read("invoice_feed"), FEED
    )
