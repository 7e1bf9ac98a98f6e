"""A versioned Parquet table with atomic writes.

Spark cannot overwrite a Parquet folder that it is reading, and an interrupted overwrite loses
the existing rows. Each write therefore goes to a new folder under ``data/`` and is committed by
a small manifest under ``versions/`` that lists the table's folders and files. Data referenced
by a manifest is never modified or deleted.
"""

from __future__ import annotations

import json
import math
import threading
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from rowtide.errors import ConcurrentWriteError, SchemaMismatchError
from rowtide.functions.columns import get_field, quoted
from rowtide.operators.keys import KeyFilter
from rowtide.session import create_local_df
from rowtide.store.folders import Folder

Transform = Callable[[DataFrame], DataFrame]

# Data folders and files, oldest first, mapped to their sizes in bytes.
Parts = dict[str, int]

FILE_BYTES = 128 * 2**20

# Appends trigger compaction once this many parts are at most 1/8 of the target file size.
MAX_SMALL_PARTS = 16

# Estimated size of an incoming row, used to choose the number of output files for an upsert.
_ROW_BYTES = 64

_publish_lock = threading.Lock()


@dataclass(frozen=True)
class Version:
    """A snapshot of a table.

    Attributes:
        number: Sequential version number; 0 before the first write.
        load_id: Caller-supplied ID of the write that created this version.
        base: The latest version that updated or deleted rows.
        appends: For each writer, the load ID of its latest append and the parts it added.
    """

    number: int = 0
    schema: StructType | None = None
    parts: Parts = field(default_factory=dict)
    load_id: str | None = None
    base: int = 0
    appends: dict[str, list[str]] = field(default_factory=dict)


class StoredTable:
    """A versioned Parquet table, to be written by one application at a time.

    Args:
        schema: Schema to use if the table does not exist yet. Defaults to the schema of the
            first write.
        file_bytes: Target file size in bytes. Does not affect the table's contents.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        file_bytes: int = FILE_BYTES,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")
        self._file_bytes = file_bytes
        self._known = Version(schema=schema)
        self._compacting = threading.Lock()

    def version(self) -> Version:
        """Return the latest version."""
        cached = self._known
        number, step = cached.number, 1
        # Version numbers are contiguous, so an exponential search avoids listing every manifest.
        while step:
            if self._versions.has(_version_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > cached.number:
            self._known = cached = self._load(number)
        return cached

    def read(self, if_missing: StructType | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result.

        A table that was never written reads as empty, provided that its schema is known.
        """
        version = self.version()
        if not (schema := version.schema or if_missing):
            raise FileNotFoundError(f"no table at {self.path}")
        return self._read(version.parts, schema)

    def appended_since(self, version_number: int) -> DataFrame | None:
        """Return the rows appended after a version, or None if older rows have since changed.

        The result also includes any older rows that have been compacted into a newer part.
        """
        version = self.version()
        if not version.base <= version_number <= version.number:
            return None
        previous_parts = self._load(version_number).parts if version_number else {}
        return self._read(version.parts.keys() - previous_parts.keys(), version.schema)

    def create(self, schema: StructType) -> None:
        """Create an empty table with this schema, which later loads are converted to."""
        self._publish(Version(1, schema.toNullable()))

    def adopt(self, path: str) -> StoredTable:
        """Initialize the table from existing Parquet data without modifying that data.

        A single file or flat folder is referenced in place (zero-copy). Table columns that are
        missing from the data are null.
        """
        version = self.version()
        source = Folder(self.spark, path)
        if version.number:
            raise FileExistsError(f"there is already a table at {self.path}")
        schema = version.schema or self.spark.read.parquet(path).schema
        if source.is_flat():
            self._publish(Version(1, schema, {source.path: source.size()}))
        else:
            self.append(self._read([path], schema))
        return self

    def append(
        self, df: DataFrame, load_id: str | None = None, writer: str = ""
    ) -> DataFrame:
        """Append rows, which may omit some of the table's columns, and return them as stored.

        If this ``writer``'s latest append had the same ``load_id``, this call is a retry and
        replaces it, even if other writers have appended since. Otherwise, appending no rows to
        an existing table is a no-op.
        """
        schema = self.version().schema or _normalize_schema(df.schema)
        _check_types(df.schema, schema, df.columns)
        new_parts = self._data.add_parquet(df)
        while True:
            current = self.version()
            last_load_id, *last_parts = current.appends.get(writer, [None])
            replaced_parts = last_parts if load_id == last_load_id else []
            if current.number and not new_parts and not replaced_parts:
                break
            parts = {
                p: n
                for p, n in current.parts.items()
                if self._own_name(p) not in replaced_parts
            }
            latest_append = (
                {writer: [load_id, *map(self._own_name, new_parts)]} if load_id else {}
            )
            number = current.number + 1
            appends = current.appends | latest_append
            base = number if replaced_parts else current.base
            if self._try_publish(
                Version(number, schema, parts | new_parts, load_id, base, appends)
            ):
                self.compact(MAX_SMALL_PARTS)
                break
        return self._read(new_parts, df.schema)

    def rewrite(self, transform: Transform, load_id: str | None = None) -> DataFrame:
        """Overwrite the table with ``transform`` applied to its rows and return the stored result.

        The table schema is unchanged. Columns added by the transform appear only in the result.
        """
        current = self.version()
        return self._swap(
            current, {}, transform(self._read(current.parts, current.schema)), load_id
        )

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        merge_fn: Transform,
        load_id: str | None = None,
    ) -> None:
        """Replace the stored rows whose keys appear in ``df`` with ``merge_fn(matched_rows)``.

        Only files that contain matching rows are rewritten. Rows are written in key order,
        starting with the first load, so that adjacent keys are clustered in few files.
        """
        current = self.version()
        current = replace(
            current, schema=current.schema or _normalize_schema(df.schema)
        )
        key = list(map(quoted, key))
        columns = list(map(quoted, current.schema.names))
        key_filter = KeyFilter.measure(df.select(*key))
        if current.number and not key_filter.count:
            return
        touched_files, untouched_files = self._files_by_keys(current, key_filter)
        existing_df = self._read(touched_files, current.schema)
        upserted_df = merge_fn(key_filter.matching(existing_df))
        _check_types(upserted_df.schema, current.schema, current.schema.names)
        num_files = math.ceil(
            (sum(touched_files.values()) + key_filter.count * _ROW_BYTES)
            / self._file_bytes
        )
        merged_df = key_filter.others(existing_df).union(upserted_df.select(*columns))
        sorted_df = merged_df.repartitionByRange(
            max(1, num_files), *key
        ).sortWithinPartitions(*key)
        self._swap(current, untouched_files, sorted_df, load_id)

    def fold(
        self,
        df: DataFrame,
        key: Sequence[str],
        reduce_fn: Transform,
        load_id: str | None = None,
    ) -> None:
        """Apply ``reduce_fn`` to ``df`` plus the stored rows with its keys, and upsert the result."""
        self.upsert(
            df, key, lambda existing_df: reduce_fn(existing_df.unionByName(df)), load_id
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match the given keys, using null-safe equality."""
        return KeyFilter.measure(keys_df).matching(self.read())

    def compact(self, min_parts: int = 2) -> None:
        """Compact small parts if there are at least ``min_parts`` of them.

        Each writer's latest append is excluded so that a retry can still replace it.
        """
        current = self.version()
        retryable_parts = {
            name for _, *names in current.appends.values() for name in names
        }
        small_parts = {
            part
            for part, size in current.parts.items()
            if size <= self._file_bytes // 8
            and self._own_name(part) not in retryable_parts
        }
        if len(small_parts) < min_parts or not self._compacting.acquire(blocking=False):
            return
        try:
            num_files = math.ceil(
                sum(current.parts[part] for part in small_parts) / self._file_bytes
            )
            new_parts = self._data.add_parquet(
                self._read(small_parts, current.schema).coalesce(num_files)
            )
            # Retry on concurrent appends. Stop once this or another commit has replaced the parts.
            while small_parts <= (current := self.version()).parts.keys():
                retained_parts = {
                    part: size
                    for part, size in current.parts.items()
                    if part not in small_parts
                }
                self._try_publish(
                    replace(
                        current,
                        number=current.number + 1,
                        parts=new_parts | retained_parts,
                    )
                )
        finally:
            self._compacting.release()

    def unused_folders(self) -> list[str]:
        """List the data folders that the latest version does not reference, for cleanup.

        Readers of older snapshots and in-progress writes may still be using them.
        """
        referenced = {
            self._own_name(part).split("/")[0] for part in self.version().parts
        }
        return [
            self._data / name
            for name in sorted(self._data.entries().keys() - referenced)
        ]

    def _files_by_keys(
        self, version: Version, key_filter: KeyFilter
    ) -> tuple[Parts, Parts]:
        """Split files into those with matching keys and the rest. Only key columns are read."""
        files = self._files(version)
        if len(files) <= 1 and sum(files.values()) <= self._file_bytes:
            # Always rewrite a single file within the target size, so new keys are added to it.
            return files, {}
        existing_df = self._read(version.parts, version.schema)
        matched_df = key_filter.matching(
            existing_df.withColumn("_file", col("_metadata.file_name"))
        )
        matched_names = {
            unquote(name) for (name,) in matched_df.select("_file").distinct().collect()
        }
        touched_files, untouched_files = {}, {}
        for path, size in files.items():
            (
                touched_files
                if path.rsplit("/", 1)[1] in matched_names
                else untouched_files
            )[path] = size
        return touched_files, untouched_files

    def _files(self, version: Version) -> Parts:
        """Return a version's parts with each folder expanded into its files."""
        files = {}
        for part, size in version.parts.items():
            is_managed_file = part.startswith(self._data.path) and part.endswith(
                ".parquet"
            )
            files |= (
                {part: size} if is_managed_file else Folder(self.spark, part).files()
            )
        return files

    def _swap(
        self,
        current: Version,
        retained_parts: Parts,
        df: DataFrame,
        load_id: str | None,
    ) -> DataFrame:
        _check_types(df.schema, current.schema, current.schema.names)
        new_parts = self._data.add_parquet(df)
        number = current.number + 1
        self._publish(
            Version(
                number, current.schema, retained_parts | new_parts, load_id, base=number
            )
        )
        return self._read(new_parts, df.schema)

    def _read(self, parts: Iterable[str], schema: StructType) -> DataFrame:
        parts = list(parts)
        if not parts:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*parts)

    def _load(self, version_number: int) -> Version:
        manifest = json.loads(
            self._versions.read_text(_version_file_name(version_number))
        )
        parts = {
            p if ":/" in p else self._data / p: size
            for p, size in manifest["parts"].items()
        }
        return Version(
            **manifest
            | {"schema": StructType.fromJson(manifest["schema"]), "parts": parts}
        )

    def _own_name(self, part: str) -> str:
        """Make a path relative to ``data/`` so the table can be moved. External URIs are kept."""
        return part.removeprefix(f"{self._data.path}/")

    def _publish(self, version: Version) -> None:
        if not self._try_publish(version):
            raise ConcurrentWriteError(f"{self.path} was changed by another writer")

    def _try_publish(self, version: Version) -> bool:
        parts = {self._own_name(part): size for part, size in version.parts.items()}
        manifest_json = json.dumps(
            vars(version) | {"schema": version.schema.jsonValue(), "parts": parts}
        )
        with _publish_lock:
            published = self._versions.publish_file(
                _version_file_name(version.number), manifest_json.encode()
            )
            if published:
                self._known = version
        return published


def _version_file_name(version_number: int) -> str:
    return f"{version_number:012d}.json"


def _normalize_schema(schema: StructType) -> StructType:
    """Keep only names and types, as source length and NOT NULL constraints do not apply here."""
    return StructType(
        [StructField(column.name, column.dataType) for column in schema]
    ).toNullable()


def _check_types(
    actual: StructType, expected: StructType, columns: Iterable[str]
) -> None:
    for name in columns:
        actual_type, expected_type = (
            get_field(s, name).dataType.simpleString() for s in (actual, expected)
        )
        if actual_type != expected_type:
            raise SchemaMismatchError(
                f"column {name} is {actual_type}, but the table has {expected_type}"
            )
