"""Sinks that write to tables on cluster storage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rowtide.operators.merge import merge_upsert, require_mergeable
from rowtide.sinks.base import Naming, Sink
from rowtide.spec import TableSpec
from rowtide.store.table import StoredTable


class _StoredSink(Sink):
    """Base class for sinks with one :class:`StoredTable` per destination under a common folder."""

    def __init__(
        self, spark: SparkSession, folder: str, naming: Naming | None = None
    ) -> None:
        super().__init__(naming)
        self._spark = spark
        self._folder = folder
        self._tables: dict[str, StoredTable] = {}

    def destination(self, name: str) -> StoredTable:
        """Return the stored table with the given destination name."""
        if name not in self._tables:
            self._tables[name] = StoredTable(self._spark, f"{self._folder}/{name}")
        return self._tables[name]

    def destination_of(self, table: TableSpec) -> StoredTable:
        """Return the destination table for a source table."""
        return self.destination(self.naming.route(table.name))

    def schema(self, table: TableSpec) -> StructType | None:
        return self.destination_of(table).version().schema


class AppendSink(_StoredSink):
    """Appends every changed row, keeping each version of an updated row. Retries are idempotent."""

    needs_stable_rows = False

    def load(self, table: TableSpec, rows: DataFrame, load_id: str) -> DataFrame:
        return self.destination_of(table).append(rows, load_id)


class MergeSink(_StoredSink):
    """Upserts to keep one row per key: updates matches, inserts new keys and never deletes."""

    def load(self, table: TableSpec, rows: DataFrame, load_id: str) -> DataFrame:
        require_mergeable(rows, table.key)
        merge = partial(merge_upsert, changes=rows, key=table.key)
        self.destination_of(table).upsert(rows, [table.key], merge)
        return rows


class CatalogSink(Sink):
    """Appends to tables in the session catalog. Retries may write duplicate rows."""

    def __init__(self, spark: SparkSession, naming: Naming | None = None) -> None:
        super().__init__(naming)
        self._spark = spark

    def schema(self, table: TableSpec) -> StructType | None:
        name = self.naming.route(table.name)
        return (
            self._spark.table(name).schema
            if self._spark.catalog.tableExists(name)
            else None
        )

    def load(self, table: TableSpec, rows: DataFrame, load_id: str) -> DataFrame:
        source_columns = {column.lower() for column in rows.columns}
        missing_fields = [
            field
            for field in self.schema(table) or ()
            if field.name.lower() not in source_columns
        ]
        padded_df = rows.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        )
        padded_df.write.mode("append").saveAsTable(self.naming.route(table.name))
        return rows
