"""Load sync configuration from TOML files (see the README) or from shared metadata tables."""

from __future__ import annotations

import logging
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.database import Database
from rowtide.errors import DefinitionError
from rowtide.plans.run import Output
from rowtide.sinks.base import Naming
from rowtide.sources.jdbc import JdbcSource
from rowtide.sources.tables import CatalogSource, FolderSource, Source
from rowtide.spec import Definitions, Edge, TableSpec
from rowtide.store.database_state import DatabaseState
from rowtide.store.state import State, StateStore

log = logging.getLogger(__name__)

_RUN_SETTINGS = {"audit", "keep_current", "reject_limit", "charset", "parallelism"}


@dataclass(frozen=True, repr=False)
class SourceConfig:
    """Source settings. ``location`` is a JDBC URL, a Parquet directory or unset for the catalog."""

    location: str | None = None
    properties: Mapping[str, str] | None = None
    connections: int = 8
    fetch_size: int | None = None

    def open(self, spark: SparkSession) -> Source:
        """Create the configured source."""
        if not self.location:
            return CatalogSource(spark)
        if not self.location.startswith("jdbc:"):
            return FolderSource(spark, self.location)
        database = Database(spark, self.location, self.properties, self.connections)
        return JdbcSource(database, self.fetch_size)


@dataclass(frozen=True, repr=False)
class StateConfig:
    """State store settings: a directory, or a JDBC URL with ``DatabaseState`` options."""

    location: str
    properties: Mapping[str, str] | None = None
    history: str = "keylog"
    current: str | None = None
    audit: str | None = "auditlog"
    columns: Mapping[str, str] | None = None
    rejects: str | None = None

    def open(self, spark: SparkSession) -> State:
        """Create the configured state store."""
        if not self.location.startswith("jdbc:"):
            return StateStore(spark, self.location)
        database = Database(spark, self.location, self.properties)
        table_names = (self.history, self.current, self.audit)
        return DatabaseState(database, *table_names, self.columns, self.rejects)


@dataclass(frozen=True)
class Config:
    """Arguments for :func:`~rowtide.plans.run.incremental_sync`."""

    definitions: Definitions
    source: SourceConfig
    output: Output
    state: StateConfig
    settings: Mapping[str, Any]


def read_config(paths: Iterable[str | Path]) -> Config:
    """Load and deep-merge TOML files, with later files overriding earlier ones key by key.

    Missing files are skipped, so the same command works on hosts with and without overrides.
    """
    merged: dict[str, Any] = {}
    for path in map(Path, paths):
        if path.exists():
            merged = _deep_merge(
                merged, tomllib.loads(path.read_text(encoding="utf-8"))
            )
        else:
            log.warning("skipping %s: no such file", path)
    try:
        return _build_config(**merged)
    except TypeError as error:
        raise DefinitionError(f"missing or unknown setting: {error}") from error


def read_definitions(
    tables_df: DataFrame, links_df: DataFrame, names: Iterable[str]
) -> Definitions:
    """Load one site's table specs and the edges between them from the shared metadata tables.

    Both DataFrames use the schemas described in :mod:`rowtide.operators.cursors`. ``links_df``
    also has ``parent_key`` and ``fks``. Only rows for the tables in ``names`` are collected.
    """
    names = list(names)
    columns = [
        "table_name",
        "pk",
        "update_column",
        "max_record_pull",
        "custom_query",
        "key_query",
    ]
    spec_rows = (
        tables_df.filter(col("table_name").isin(names)).select(*columns).collect()
    )
    specs = Definitions(TableSpec(*row) for row in spec_rows)
    edges_df = links_df.filter(
        col("parent_table").isin(names) & col("target_table").isin(names)
    )
    edges = (
        Edge(row.parent_table, row.target_table, row.fks or (), row.parent_key)
        for row in edges_df.distinct().collect()
    )
    return Definitions((specs[name] for name in names), edges)


def _build_config(
    state: str | Mapping[str, Any],
    tables: Mapping[str, Mapping[str, Any]],
    output: Mapping[str, Any],
    source: Mapping[str, Any] | None = None,
    edges: Iterable[Mapping[str, Any]] = (),
    time_zone: str = "UTC",
    **settings: Any,
) -> Config:
    if unknown_keys := sorted(settings.keys() - _RUN_SETTINGS):
        raise DefinitionError(f"unknown setting: {', '.join(unknown_keys)}")
    definitions = Definitions(
        (
            TableSpec(name, **{"time_zone": time_zone, **table})
            for name, table in tables.items()
        ),
        (Edge(**edge) for edge in edges),
    )
    output = Output(**{**output, "naming": Naming(**output.get("naming", {}))})
    state = StateConfig(state) if isinstance(state, str) else StateConfig(**state)
    return Config(definitions, SourceConfig(**(source or {})), output, state, settings)


def _deep_merge(
    base: Mapping[str, Any], overrides: Mapping[str, Any]
) -> dict[str, Any]:
    merged = dict(base)
    for key, value in overrides.items():
        is_nested = isinstance(value, dict) and isinstance(base.get(key), dict)
        merged[key] = _deep_merge(base[key], value) if is_nested else value
    return merged
