"""Folder operations and scratch storage on any Hadoop-compatible file system."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rowtide.errors import DefinitionError

# Writes a DataFrame to scratch storage and reads it back.
Stage = Callable[[DataFrame], DataFrame]


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._fs.exists(self._at(name))

    def size(self, name: str = "") -> int:
        """Return the size of a file, or the recursive size of a subfolder, in bytes."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def is_flat(self) -> bool:
        """Return whether this folder has no subfolders."""
        return self._fs.getContentSummary(self._at("")).getDirectoryCount() <= 1

    def entries(self, name: str = "") -> dict[str, int]:
        """List entry names and sizes in a subfolder, excluding those Spark treats as hidden."""
        if not self.has(name):
            return {}
        sizes = {
            s.getPath().getName(): s.getLen()
            for s in self._fs.listStatus(self._at(name))
        }
        return {entry: size for entry, size in sizes.items() if entry[0] not in "._"}

    def files(self) -> dict[str, int]:
        """List file paths and sizes in this folder, or just this path if it is a file."""
        if self._fs.getFileStatus(self._at("")).isFile():
            return {self.path: self.size()}
        return {self / name: size for name, size in self.entries().items()}

    def add_parquet(self, rows: DataFrame) -> dict[str, int]:
        """Write rows to a new subfolder and return its path and size. Empty output is deleted."""
        name = uuid.uuid4().hex
        rows.write.parquet(self / name)
        summary = self._fs.getContentSummary(self._at(name))
        # For an empty DataFrame, Spark writes one schema-only file plus the _SUCCESS marker.
        if summary.getFileCount() <= 2 and not any(
            self._count_rows(f"{name}/{file}") for file in self.entries(name)
        ):
            self._fs.delete(self._at(name), True)
            return {}
        return {self / name: summary.getLength()}

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        with closing(self._fs.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_file(self, name: str, content: bytes) -> bool:
        """Create a small file atomically. Return False if it already exists."""
        with self.draft() as temp_name:
            with closing(self._fs.create(self._at(temp_name), False)) as stream:
                stream.write(content)
            return self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> bool:
        """Rename a temporary path to its final name. Return False if that name already exists."""
        renamed = not self.has(name) and self._fs.rename(
            self._at(temp_name), self._at(name)
        )
        if not renamed and not self.has(name):
            raise OSError(f"cannot create {self / name}")
        return renamed

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique, hidden temporary name and delete anything left under it on exit."""
        name = f".draft-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._fs.delete(self._at(name), True)

    def _count_rows(self, name: str) -> int:
        """Read a Parquet file's row count from its footer."""
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(reader_class.open(self._fs.getConf(), self._at(name))) as reader:
            return reader.getRecordCount()

    def _at(self, name: str):
        return self._hadoop_path(self / name)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nothing uses yet, in the shared folder named by ``spark.checkpoint.dir``."""
    return f"{_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to shared scratch storage and read them back.

    This truncates lineage in a way that survives executor loss. It also helps when joining an
    aggregate back to its input: Spark gets its actual size and can broadcast it if it is small,
    or otherwise split skewed partitions, which it cannot do while one side ends in an aggregate.
    """
    return _write_and_read(rows, scratch_path(rows.sparkSession, "rows"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`materialize` whose output is deleted on context exit."""
    root = Folder(spark, _scratch_root(spark))
    with root.draft() as temp_name:
        yield lambda rows: _write_and_read(
            rows, root / f"{temp_name}/{uuid.uuid4().hex}"
        )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a copy of the rows, as with :func:`materialize`, and delete it on context exit."""
    with staging(rows.sparkSession) as stage:
        yield stage(rows)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise DefinitionError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return (root or _local_scratch_root()).rstrip("/")


@cache
def _local_scratch_root() -> str:
    """Return the fallback scratch folder for local mode. It is deleted at process exit."""
    root = tempfile.mkdtemp(prefix="rowtide-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return Path(root).as_uri()
