"""A manifest-based commit protocol for file formats that Spark cannot write natively.

Every task attempt writes to unique file names. Spark then commits a *manifest*, a Parquet table
listing the files from successful attempts, and readers open only those. Orphan files from failed
or speculative tasks are therefore never read.

Tasks access files through pyarrow, so the file system must be supported by both pyarrow and Spark.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from rowtide.llm.cluster import ship_package, get_shuffle_partitions
from rowtide.store.folders import Folder

_MANIFEST = "manifest"


def resolve_output_folder(spark: SparkSession, path: str) -> str:
    """Return the output folder's full URI. Raise FileExistsError if it already has a manifest."""
    ship_package(spark)
    folder = Folder(spark, path)
    if folder.has(_MANIFEST):
        raise FileExistsError(f"{folder.path} has been written already")
    return folder.path


def commit(manifest: DataFrame, folder: str) -> None:
    """Run the write tasks and commit their output rows as the folder's manifest."""
    manifest.write.parquet(f"{folder}/{_MANIFEST}")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder's manifest: one row per file, with its name in the ``file`` column."""
    return spark.read.parquet(f"{path}/{_MANIFEST}")


def load_manifest(folder: str) -> pa.Table:
    """Load the manifest as an Arrow table, without Spark."""
    filesystem, path = _resolve_filesystem(folder)
    return pq.read_table(f"{path}/{_MANIFEST}", filesystem=filesystem)


def distribute_manifest(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Return a folder's full URI and its manifest, repartitioned to read the files in parallel."""
    ship_package(spark)
    manifest = read_manifest(spark, path)
    return Folder(spark, path).path, manifest.repartition(get_shuffle_partitions(spark))


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a shard file and return its name and output stream. Must be called within a task."""
    name = f"shard-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    return name, filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=2**20
    )


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random access. Files on a locally mounted file system are memory-mapped."""
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:") or ":/" not in folder:
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", folder)
    # Hadoop and pyarrow use different URI schemes for S3.
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
