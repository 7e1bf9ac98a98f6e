"""Incremental change capture and table sync on Spark."""

from rowtide.errors import SyncError
from rowtide.plans.run import Output, incremental_sync
from rowtide.plans.sync import Load, Sync
from rowtide.sinks.base import Naming, Sink
from rowtide.sinks.files import FileSink
from rowtide.sinks.tables import AppendSink, CatalogSink, MergeSink
from rowtide.sources.tables import CatalogSource, FolderSource, FrameSource, Source
from rowtide.spec import Definitions, Edge, TableSpec
from rowtide.store.state import State, StateStore
from rowtide.store.table import StoredTable

__all__ = [
    "AppendSink",
    "CatalogSink",
    "CatalogSource",
    "Definitions",
    "Edge",
    "FileSink",
    "FolderSource",
    "FrameSource",
    "Load",
    "MergeSink",
    "Naming",
    "Output",
    "Sink",
    "Source",
    "State",
    "StateStore",
    "StoredTable",
    "Sync",
    "SyncError",
    "TableSpec",
    "incremental_sync",
]
