"""Sources whose tables are read directly by Spark."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.times import timestamp
from rowtide.operators import detect
from rowtide.sources.marks import measure
from rowtide.spec import TableSpec, strip_schema
from rowtide.windows import ScanLowerBound, HighWaterMarks, TableWindows

Parameters = Mapping[str, int | Decimal | datetime]


class Source(ABC):
    """A set of tables to sync from. Subclasses only need to implement :meth:`read`."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read all current rows of a table."""

    def marks(
        self,
        tables: Sequence[TableSpec],
        lower_bounds: Mapping[str, ScanLowerBound] | None = None,
    ) -> dict[str, HighWaterMarks]:
        """Return high-water marks by table. Tables with a lower bound may omit ``min_key``."""
        return measure(
            {table: self.read(table.name) for table in tables}, lower_bounds or {}
        )

    def changes(self, windows: TableWindows) -> DataFrame:
        """Return the changed rows in the given windows, each exactly once."""
        return detect.get_changed_rows(
            self.read(windows.table.name), windows, self.read
        )

    def query(self, sql: str, parameters: Parameters) -> DataFrame:
        """Run user SQL, where ``:name`` is a parameter and ``{db.table}`` is a source table."""
        tables = {}
        if table_names := set(re.findall(r"\{([A-Za-z_][\w.]*)\}", sql)):
            sql = sql.replace("{", "{{").replace("}", "}}")
        for index, name in enumerate(table_names):
            sql = sql.replace("{{" + name + "}}", f"{{table{index}}}")
            tables[f"table{index}"] = self.read(name)
        sql_args = {
            name: timestamp(value) if isinstance(value, datetime) else value
            for name, value in parameters.items()
        }
        return self.spark.sql(sql, sql_args, **tables)


class FrameSource(Source):
    """A source backed by caller-provided DataFrames."""

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame]) -> None:
        super().__init__(spark)
        self._frames = frames

    def read(self, name: str) -> DataFrame:
        return self._frames[name]


class CatalogSource(Source):
    """A source that reads tables and views by name from the session's catalogs."""

    def read(self, name: str) -> DataFrame:
        return self.spark.table(name)


class FolderSource(Source):
    """A folder of Parquet tables, where ``db1.person`` maps to ``person.parquet``.

    Args:
        schemas: Known schemas by unqualified table name, used to skip schema inference.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, str] | None = None
    ) -> None:
        super().__init__(spark)
        self._folder = str(folder).rstrip("/")
        self._schemas = schemas or {}

    def path(self, name: str) -> str:
        """Return the path to a table's Parquet file or folder."""
        return f"{self._folder}/{strip_schema(name)}.parquet"

    def read(self, name: str) -> DataFrame:
        schema = self._schemas.get(strip_schema(name))
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))
