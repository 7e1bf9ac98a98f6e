"""Entry point for a scheduled sync, given definitions, a source, an output and a state store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.database import BATCH_SIZE, Database
from rowtide.errors import DefinitionError
from rowtide.plans.extraction import resolve_windows
from rowtide.plans.preview import count_extract_rows, preview_windows
from rowtide.plans.sync import Sync
from rowtide.session import create_local_df
from rowtide.sinks.base import Naming, Sink
from rowtide.sinks.files import FileSink
from rowtide.sinks.jdbc import JdbcAppendSink, JdbcMergeSink
from rowtide.sinks.tables import AppendSink, CatalogSink, MergeSink
from rowtide.sources.tables import Source
from rowtide.spec import Definitions
from rowtide.store.state import State, StateStore

_METHODS_WITH_LOCATION = (
    "append",
    "merge",
    "files",
    "jdbc_append",
    "jdbc_insert",
    "jdbc_merge",
)
METHODS = (*_METHODS_WITH_LOCATION, "catalog", "dry_run", "count")


@dataclass(frozen=True)
class Output:
    """Output configuration for a run's changed rows.

    Attributes:
        method: ``append`` or ``merge`` into stored tables; ``files``; ``catalog`` tables;
            ``jdbc_append``, ``jdbc_merge`` or, without a staging table, ``jdbc_insert``;
            or ``dry_run`` and ``count``, which write nothing.
        location: Destination folder or JDBC URL.
        formats: File formats for the ``files`` method.
        properties: JDBC connection properties.
    """

    method: str
    location: str | None = None
    naming: Naming = Naming()
    formats: Sequence[str] = ("parquet",)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = BATCH_SIZE

    def __post_init__(self) -> None:
        if self.method not in METHODS:
            raise DefinitionError(
                f"unknown output method {self.method!r}; use one of {METHODS}"
            )
        if self.method in _METHODS_WITH_LOCATION and not self.location:
            raise DefinitionError(f"the output method {self.method!r} needs a location")

    def sink(self, spark: SparkSession) -> Sink:
        """Create the sink for this output method, raising an error if the method is read-only."""
        database = Database(spark, self.location, self.properties, self.connections)
        match self.method:
            case "append":
                return AppendSink(spark, self.location, self.naming)
            case "merge":
                return MergeSink(spark, self.location, self.naming)
            case "files":
                return FileSink(spark, self.location, self.formats, self.naming)
            case "catalog":
                return CatalogSink(spark, self.naming)
            case "jdbc_append":
                return JdbcAppendSink(database, self.naming, self.batch_size)
            case "jdbc_insert":
                return JdbcAppendSink(
                    database, self.naming, self.batch_size, direct=True
                )
            case "jdbc_merge":
                return JdbcMergeSink(database, self.naming, self.batch_size)
        raise DefinitionError(f"the output method {self.method!r} writes nothing")


def incremental_sync(
    definitions: Definitions,
    source: Source,
    output: Output,
    state: State | str,
    as_of: datetime | None = None,
    only: str | None = None,
    **settings: object,
) -> DataFrame:
    """Run one incremental sync and return its report.

    The report contains the windows for ``dry_run``, the row counts for ``count``, and otherwise
    ``rows_loaded`` and ``rows_rejected`` per table.

    Args:
        state: State store for cursors and audit rows, or the path to its folder.
        as_of: Run timestamp. Defaults to the current time.
        only: Limit the run to this table and its direct children.
        settings: Optional attributes passed to :class:`~rowtide.plans.sync.Sync`.
    """
    spark = source.spark
    as_of = as_of or datetime.now(UTC)
    scope = definitions.scoped(only) if only else definitions
    state = state if isinstance(state, State) else StateStore(spark, state)
    if output.method in ("dry_run", "count"):
        windows = resolve_windows(scope, source, state.cursor_rows(), as_of).values()
        if output.method == "count":
            return count_extract_rows(source, windows)
        return preview_windows(spark, windows)
    loads = Sync(scope, source, output.sink(spark), state, **settings).run(as_of)
    report = [
        (name, load.rows_loaded, load.rows_rejected) for name, load in loads.items()
    ]
    return create_local_df(
        spark, report, "table_name string, rows_loaded bigint, rows_rejected bigint"
    )
