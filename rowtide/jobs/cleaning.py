"""Jobs that clean and validate untyped legacy extracts for loading into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rowtide.functions.text import count_replacements
from rowtide.jobs.billing import PERSON, Billing, get_table_schema
from rowtide.operators import merge, text, validate
from rowtide.plans.loads import ExtractTargets, load_extracts

TYPED_PERSON = (
    "line_id bigint, batch_id bigint, person_id bigint, birth_date date,"
    " credit_limit decimal(14,2), notes string"
)

# Byte width of the legacy system's notes column, and the charset it used before UTF-8.
NOTES_BYTES = 80
LEGACY_CHARSET = "windows-1252"

# Narrower column widths, in bytes, for previewing how the notes would be truncated.
TRIAL_WIDTHS = (2, 40)


def build_extract_targets(billing: Billing) -> ExtractTargets:
    """Build the load targets for the extracts: the typed table and the quarantine table."""
    typed_table = billing.table("typed_person", StructType.fromDDL(TYPED_PERSON))
    return ExtractTargets(
        typed_table, billing.table("quarantine"), {"notes": NOTES_BYTES}
    )


def sync_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extracts, quarantining invalid rows and failed batches, and return the typed table.

    A batch with ten or more invalid rows is probably corrupt, so none of its rows are loaded.
    """
    billing = Billing(spark, data_dir)
    targets = build_extract_targets(billing)
    load_extracts(
        billing.read("person_raw"), "batch_id", targets, billing.table("failed_batches")
    )
    return targets.typed.read()


def reject_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that cannot be cast to the target schema, and whether their batch failed."""
    raw_df = Billing(spark, data_dir).read("person_raw")
    lines_df = raw_df.select("line_id", "batch_id", "birth_date", "credit_limit")
    return validate.reject_bad_rows(
        lines_df, StructType.fromDDL(TYPED_PERSON), "batch_id"
    )


def merge_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate person keys within each batch, which would make its merge fail."""
    raw_df = Billing(spark, data_dir).read("person_raw")
    first_line_id = F.min("line_id").alias("first_line_id")
    violations_df = merge.merge_key_violations(
        raw_df, "person_id", ["batch_id"], [first_line_id]
    )
    return violations_df.select(
        "batch_id", "person_id", "violation", "n_rows", "first_line_id"
    )


def align_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all person rows to the column order and types of the warehouse table."""
    persons_df = Billing(spark, data_dir).read(PERSON.name)
    return validate.align_to_target(persons_df, get_table_schema("dw_person"))


def repair_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each row's notes as UTF-8, replacing invalid byte sequences with U+FFFD."""
    return text.repair_text(_read_raw_notes(spark, data_dir), "notes")


def repair_text_other_charset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode notes that are not valid UTF-8 with the legacy charset and count unmappable bytes."""
    decoded_df = text.repair_text(
        _read_raw_notes(spark, data_dir), "notes", LEGACY_CHARSET
    )
    n_replaced = count_replacements(col("notes")).alias("n_replaced")
    return decoded_df.filter("was_repaired").select("line_id", "notes", n_replaced)


def fit_text_to_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each row's notes to column widths of 2 and 40 bytes.

    Replacement characters carry no information, so they are dropped first.
    """
    notes_df = text.repair_text(_read_raw_notes(spark, data_dir), "notes")
    truncated_df = text.fit_text_to_bytes(notes_df, "notes", TRIAL_WIDTHS)
    return truncated_df.select("line_id", "byte_width", "fitted", "was_shortened")


def _read_raw_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Billing(spark, data_dir).read("person_raw").select("line_id", "notes")
