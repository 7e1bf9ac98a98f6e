"""Build an index of WARC captures, sorted by URL key and timestamp, with an external merge sort.

Tasks read the archives and write their captures to shared storage as locally sorted *runs*. The
runs are then range-partitioned into partitions of bounded size, and each task merges its segments
of all runs with a loser tree. A URL can span partitions, so a hot URL cannot overload one task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from operator import attrgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from rowtide.llm import arrays, files
from rowtide.llm.cluster import count_partitions
from rowtide.llm.warc import CAPTURE_SCHEMA, read_records
from rowtide.store.folders import staged

T = TypeVar("T")

_SORT_COLUMNS = ("url_key", "timestamp", "page_id", "file", "offset")
_TIE_BREAK_KEY = attrgetter(*_SORT_COLUMNS[1:])
_RUN_SCHEMA = pa.schema(
    [
        ("url_key", pa.string()),
        *CAPTURE_SCHEMA,
        ("run", pa.int64()),
        ("place", pa.int64()),
    ]
)
_MERGE_OUTPUT_COLUMNS = ("part", "position", "capture_no")

_URL_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?(?P<host>[^/?#]*?)(?P<port>:\d*)?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#|$)"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def url_key(url: str) -> str:
    """A URL in the form that archives are sorted by, such as ``org,example)/a?x=1&y=2``.

    The host is reversed so that a site stands together. Case, scheme, user, ``www``, a default
    port, a closing slash, the order of parameters and the fragment make no difference. A text that
    is no such URL is only put in lower case.
    """
    if not (match := _URL_PATTERN.match(url := url.lower())):
        return url
    scheme, host, port, path, query = match.groups("")
    host = ",".join(reversed(host.removeprefix("www.").strip(".").split(".")))
    port = "" if port in (":", _DEFAULT_PORTS.get(scheme)) else port
    query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{host}{port}){path.rstrip('/') or '/'}{query}"


def merge_runs(runs: Sequence[Iterable[T]], key: Callable[[T], object]) -> Iterator[T]:
    """Merge sorted runs with a loser tree. The merge is stable: ties go to the earlier run.

    Each internal node stores the loser of its comparison. When the winning run advances, only the
    comparisons on its path to the root are repeated, one per level.
    """
    if not (num_runs := len(runs)):
        return
    iterators = [iter(run) for run in runs]
    sentinel = object()

    def next_entry(run: int) -> tuple:
        item = next(iterators[run], sentinel)
        return (
            (True, None, run, sentinel)
            if item is sentinel
            else (False, key(item), run, item)
        )

    winners = [None] * num_runs + [next_entry(run) for run in range(num_runs)]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1]
    while not winner[0]:
        yield winner[3]
        node = (num_runs + winner[2]) // 2
        winner = next_entry(winner[2])
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def build_capture_index(
    spark: SparkSession,
    archive_dir: str,
    path: str,
    run_size: int = 50_000,
    range_size: int = 100_000,
) -> DataFrame:
    """Index a folder of archives, write the index to ``path`` and return it.

    Captures with the same URL key and timestamp (to the second) are ordered by ``page_id``, nulls
    first. See :func:`read_capture_index` for the output columns.

    Args:
        run_size: Maximum number of captures that a task sorts in memory at once.
        range_size: Approximate number of captures per merge task.
    """
    folder, manifest = files.distribute_manifest(spark, archive_dir)
    num_records = (
        files.read_manifest(spark, archive_dir).agg(F.sum("n_records")).first()[0]
    )
    num_ranges = max(
        spark.sparkContext.defaultParallelism, count_partitions(num_records, range_size)
    )
    sorted_runs = manifest.mapInArrow(
        lambda batches: _build_sorted_runs(batches, folder, run_size),
        from_arrow_schema(_RUN_SCHEMA),
    )
    with staged(sorted_runs) as runs:
        schema = runs.drop("run", "place").schema
        for name in _MERGE_OUTPUT_COLUMNS:
            schema.add(name, "long")
        partitioned = runs.repartitionByRange(num_ranges, *_SORT_COLUMNS)
        partitioned.mapInArrow(
            _merge_range, schema.add("on_border", "boolean")
        ).write.parquet(path)
    return read_capture_index(spark, path)


def read_capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index, with ``capture_no`` numbering the captures of each ``url_key`` from 1.

    ``part`` and ``position`` define the global sort order. The files follow the same order, so a
    filter on the key skips those that cannot contain it.
    """
    index = spark.read.parquet(path)
    # Only a partition's first and last keys can span partitions, so each adds at most two rows.
    boundary_counts = index.where("on_border").groupBy("url_key", "part").count()
    prior_count = F.sum("count").over(
        Window.partitionBy("url_key").orderBy("part")
    ) - col("count")
    boundary_counts = broadcast(
        boundary_counts.select("url_key", "part", prior_count.alias("earlier"))
    )
    return (
        index.join(boundary_counts, ["url_key", "part"], "left")
        .withColumn("capture_no", col("capture_no") + zeroifnull("earlier"))
        .select(index.drop("on_border").columns)
    )


def _sort_key(
    key: str, timestamp: str, page_id: int | None, file: str, offset: int
) -> tuple:
    """Return a Python sort key that matches Spark's nulls-first ordering of the same columns."""
    return key, timestamp, page_id is not None, page_id, file, offset


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], folder: str, run_size: int
) -> Iterator[pa.RecordBatch]:
    run_id = TaskContext.get().partitionId() << 32
    for filename in (name for batch in batches for name in batch["file"].to_pylist()):
        captures = (capture for capture, _ in read_records(folder, filename))
        while chunk := list(islice(captures, run_size)):
            keys = (_sort_key(url_key(c.url), *_TIE_BREAK_KEY(c)) for c in chunk)
            ordered = enumerate(sorted(zip(keys, chunk)))
            rows = [
                (key[0], *capture, run_id, position)
                for position, (key, capture) in ordered
            ]
            yield arrays.to_record_batch(rows, _RUN_SCHEMA)
            run_id += 1


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    # The shuffle does not preserve row order, so restore each run's segment before merging.
    table = pa.Table.from_batches(batches).sort_by(
        [("run", "ascending"), ("place", "ascending")]
    )
    keys = list(map(_sort_key, *(table[name].to_pylist() for name in _SORT_COLUMNS)))
    segments = zip(*arrays.find_runs(arrays.changes(table["run"].to_numpy())))
    order = list(
        merge_runs([range(start, start + n) for start, n in segments], keys.__getitem__)
    )

    _, key_counts = arrays.find_runs(
        arrays.changes(np.array([keys[i][0] for i in order], object))
    )
    position = np.arange(len(order))
    partition_ids = np.full(len(order), TaskContext.get().partitionId())
    merged = table.drop_columns(["run", "place"]).take(order)
    for name, values in zip(
        _MERGE_OUTPUT_COLUMNS,
        (partition_ids, position, arrays.concat_ranges(1, key_counts)),
    ):
        merged = merged.append_column(name, pa.array(values))
    is_boundary_key = (position < key_counts[0]) | (
        position >= len(order) - key_counts[-1]
    )
    yield from merged.append_column("on_border", pa.array(is_boundary_key)).to_batches(
        10_000
    )
