"""Helpers for reading file streams and processing them in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rowtide.sinks.files import get_read_options


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame over the files that arrive under a path or glob.

    ``max_batch_bytes`` splits a backlog across multiple micro-batches.
    """
    # By default, Spark skips files more than a week older than the newest one it has seen.
    options = get_read_options(file_format) | {"maxFileAge": "36500d"}
    if max_batch_bytes:
        options["maxBytesPerTrigger"] = str(max_batch_bytes)
    return spark.readStream.load(str(path), file_format, schema, **options)


def for_each_batch(
    stream_df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, str], object]
) -> DataStreamWriter:
    """Call ``handler(batch_df, load_id)`` per micro-batch. Replays reuse the same ``load_id``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    return stream_df.writeStream.option(
        "checkpointLocation", str(checkpoint)
    ).foreachBatch(process_batch)
