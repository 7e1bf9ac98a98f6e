"""Cluster utilities for shipping code to executors and balancing work across partitions."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from rowtide.store.folders import Folder, Stage, scratch_path, staging

# The minimum input size that justifies a task, and the size at which files split by row group.
_LEAST_TASK_BYTES = 2**19
_SPLITTABLE_BYTES = 2**28

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_to: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. If zipped, ``--py-files`` already shipped it."""
    with _ship_lock:
        if spark.sparkContext in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                relative_path = module.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(relative_path, module.read_bytes())
        folder = Folder(spark, scratch_path(spark, "code"))
        name = f"{_PACKAGE_DIR.name}-modules.zip"
        folder.publish_file(name, buffer.getvalue())
        spark.sparkContext.addPyFile(folder / name)
        _shipped_to.add(spark.sparkContext)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame that has too few input files to use all cores."""
    spark = rows.sparkSession
    paths = rows.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if len(paths) >= num_cores:
        return rows
    total_bytes = sum(Folder(spark, unquote(path)).size() for path in paths)
    num_tasks = min(num_cores, total_bytes // _LEAST_TASK_BYTES)
    return (
        rows.repartition(num_tasks)
        if num_tasks > len(paths) and total_bytes < _SPLITTABLE_BYTES
        else rows
    )


def max_output_files(docs: DataFrame) -> int:
    """Return the maximum number of files for a narrow table derived from ``docs``.

    Uses the input file count, with a minimum of one file per core. Writing one file per shuffle
    partition would produce many small files.
    """
    spark = docs.sparkSession
    num_files = len(docs.inputFiles()) or get_shuffle_partitions(spark)
    return max(num_files, spark.sparkContext.defaultParallelism)


@contextmanager
def side_tables(docs: DataFrame) -> Iterator[Stage]:
    """Yield a function that stages narrow tables derived from ``docs``, and clean up on exit."""
    max_files = max_output_files(docs)
    with staging(docs.sparkSession) as stage:
        yield lambda rows: stage(rows.coalesce(max_files))


def count_partitions(total: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total`` items, with a minimum of one."""
    return max(1, -(-(total or 0) // partition_size))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_text_columns(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Add the columns computed by ``batch_fn`` in an Arrow UDF. Only the text is sent to Python."""
    ship_package(docs.sparkSession)
    return_type = StructType.fromDDL(schema)
    result_col = unique_column_name(docs, "result")

    def compute_struct(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(batch_fn(texts), return_type.names)

    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it a second time.
    struct_udf = arrow_udf(compute_struct, return_type).asNondeterministic()
    computed = docs.withColumn(result_col, struct_udf(col(text_col).cast("string")))
    return computed.withColumns(
        {name: col(result_col)[name] for name in return_type.names}
    ).drop(result_col)


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_by: str,
    keep: Column | None = None,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add per-key aggregates to every row, using salting to handle skewed keys.

    The salt is a hash of the ``salt_by`` column. Partial aggregates are computed per key and salt,
    combined per key, and joined back to the rows on key and salt.

    Args:
        rows: Input DataFrame. Scanned twice, so it should be cheap to read. Keys must not be null.
        keep: Filter on the aggregate columns. Rows in groups that do not match are dropped.
        aggregations: Maps each new column to ``F.min``, ``F.max`` or ``F.sum`` and its input.
    """
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn(
        "salt", pmod(xxhash64(salt_by), lit(num_salts)).cast("int")
    )
    partial_aggs = salted.groupBy(key, "salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    key_window = Window.partitionBy(key)
    totals = partial_aggs.withColumns(
        {
            name: agg_fn(name).over(key_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted.join(
        totals if keep is None else totals.filter(keep), [key, "salt"]
    ).drop("salt")
