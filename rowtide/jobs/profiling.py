"""Jobs that profile the billing source tables before loading."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from rowtide.jobs.billing import INVOICE_PARTIES, PAYMENT, PERSON, TABLES, Billing
from rowtide.operators import coverage, profile
from rowtide.operators.frames import Tables, union_all
from rowtide.session import run_concurrently
from rowtide.sources.tables import FolderSource

# A typical VARCHAR column width in many databases.
COMMON_TEXT_BYTES = 255

EXTRACTION_SLICES = 16
AGE_PERCENTILES = (50, 90, 99)

HOT_KEY_FRACTION = 0.01
FOREIGN_KEYS = {
    "person_name": ["person_id"],
    "invoice": INVOICE_PARTIES,
    "payment": ["invoice_id"],
}


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's maximum key and version, the upper bounds of an uncapped run."""
    marks_df = profile.compute_high_water_marks(
        Billing(spark, data_dir).frames(*TABLES)
    )
    return marks_df.select("table_name", "key_column", "max_key", "max_version")


def schema_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's stored schema and whether the table is empty.

    A run takes its schema from the source and skips empty tables.
    """
    return profile.probe_schemas(_load_raw_tables(spark, data_dir))


def text_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each text column's lengths in characters and bytes, to size destination columns."""
    return profile.profile_text_widths(
        _load_raw_tables(spark, data_dir), COMMON_TEXT_BYTES
    )


def balanced_key_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that split each source into 16 equal-size partitions for parallel extraction.

    Equal-width key ranges would be skewed, because the keys have large gaps.
    """
    return profile.balanced_key_splits(
        Billing(spark, data_dir).frames(*TABLES), EXTRACTION_SLICES
    )


def approx_update_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of row age at last update for persons and payments.

    This shows how far back sweeps need to scan.
    """
    source_dfs = Billing(spark, data_dir).frames(PERSON, PAYMENT)
    return profile.approx_update_age_percentiles(
        source_dfs, "date_created", AGE_PERCENTILES
    )


def hot_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of a foreign key column.

    Nearly every run reloads the parent rows they reference.
    """
    read = Billing(spark, data_dir).read

    def find_hot_keys(child: str) -> DataFrame:
        hot_keys_df = profile.hot_foreign_keys(
            read(child), FOREIGN_KEYS[child], HOT_KEY_FRACTION
        )
        return hot_keys_df.withColumn(
            "fk_column", concat(lit(f"{child}."), "fk_column")
        )

    return union_all(map(find_hot_keys, FOREIGN_KEYS))


def late_key_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows committed after a row with a larger key, which a key cursor can miss permanently."""
    return coverage.find_late_key_commits(
        Billing(spark, data_dir).frames(*TABLES), "date_created"
    )


def _load_raw_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the source tables with their file schemas rather than the declared schemas."""
    read_tasks = (
        partial(FolderSource(spark, data_dir).read, table.name) for table in TABLES
    )
    return dict(zip(TABLES, run_concurrently(spark, read_tasks)))
