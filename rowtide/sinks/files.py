"""File sink for downstream consumers, with one folder per table, format and run."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructType

from rowtide.errors import ConcurrentWriteError, DefinitionError, SchemaMismatchError
from rowtide.session import run_concurrently, create_local_df
from rowtide.sinks.base import Naming, Sink
from rowtide.spec import TableSpec
from rowtide.store.folders import Folder

# Spark's text formats truncate timestamps to milliseconds by default.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Quotes are escaped by doubling, per RFC 4180. Null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": _TIMESTAMP_OPTIONS | _CSV_OPTIONS,
}


def get_read_options(file_format: str) -> dict[str, str]:
    """Return the reader options that round-trip this sink's files losslessly."""
    options = dict(WRITE_OPTIONS[file_format])
    if file_format == "csv":
        # Any string equal to nullValue is read as null, so use a sentinel that never occurs.
        options |= {"multiLine": "true", "nullValue": uuid.uuid4().hex}
    return options


class FileSink(Sink):
    """Writes each load to ``<folder>/<table>/<format>/<load id>-<attempt>``.

    A folder is published only once it is complete, and is immutable afterwards. A retry adds a
    folder only for rows that earlier attempts did not write.
    """

    needs_stable_rows = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        formats: Sequence[str] = ("parquet",),
        naming: Naming | None = None,
    ) -> None:
        super().__init__(naming)
        if not formats or not set(formats) <= WRITE_OPTIONS.keys():
            raise DefinitionError(
                f"file formats must be among {', '.join(WRITE_OPTIONS)}"
            )
        self._spark = spark
        self._folder = folder
        self.formats = tuple(formats)

    def schema(self, table: TableSpec) -> StructType | None:
        return None

    def load(self, table: TableSpec, rows: DataFrame, load_id: str) -> DataFrame:
        if "csv" in self.formats and any(
            isinstance(f.dataType, BinaryType) for f in rows.schema
        ):
            raise SchemaMismatchError(
                f"CSV cannot hold the binary columns of {table.name}"
            )
        # Copy the other formats from the first, so all contain the same source snapshot.
        first_format, *other_formats = self.formats
        written_df = self._deliver(table, rows, load_id, first_format)
        copy_tasks = (
            partial(self._deliver, table, written_df, load_id, fmt)
            for fmt in other_formats
        )
        run_concurrently(self._spark, copy_tasks)
        return written_df

    def read(
        self,
        table: TableSpec,
        file_format: str,
        schema: StructType,
        load_id: str | None = None,
    ) -> DataFrame:
        """Read the rows written in a format by one load, or by all loads if ``load_id`` is None."""
        folder = self._format_folder(table, file_format)
        paths = [folder / name for name in _list_runs(folder, load_id)]
        if not paths:
            return create_local_df(self._spark, [], schema)
        return self._spark.read.load(
            paths, file_format, schema, **get_read_options(file_format)
        )

    def _deliver(
        self, table: TableSpec, rows: DataFrame, load_id: str, file_format: str
    ) -> DataFrame:
        folder = self._format_folder(table, file_format)
        read_written_rows = partial(self.read, table, file_format, rows.schema, load_id)
        n_attempts = len(_list_runs(folder, load_id))
        missing_df = rows.exceptAll(read_written_rows()) if n_attempts else rows
        if not (n_attempts and missing_df.isEmpty()):
            with folder.draft() as temp_name:
                missing_df.write.save(
                    folder / temp_name, file_format, **WRITE_OPTIONS[file_format]
                )
                if not folder.publish(temp_name, f"{load_id}-{n_attempts + 1}"):
                    raise ConcurrentWriteError(
                        f"another writer is loading {folder.path}"
                    )
        return read_written_rows()

    def _format_folder(self, table: TableSpec, file_format: str) -> Folder:
        return Folder(
            self._spark, f"{self._folder}/{self.naming.route(table.name)}/{file_format}"
        )


def _list_runs(folder: Folder, load_id: str | None) -> list[str]:
    return [
        name for name in folder.entries() if load_id in (None, name.rsplit("-", 1)[0])
    ]
