"""Sync definitions: tables, their relationships and their cursor names."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from rowtide.errors import DefinitionError

# Affixes for cursor names in the history: <column>_next and increment_<column>_<key>.
FROZEN_SUFFIX = "_next"
SWEEP_PREFIX = "increment_"


def strip_schema(name: str) -> str:
    """Remove the first qualifier from a table name: ``a.b.c`` becomes ``b.c``."""
    return name.split(".", 1)[-1]


@dataclass(frozen=True)
class TableSpec:
    """A source table and its change detection settings.

    Attributes:
        name: Qualified name in the source, such as ``db1.person``.
        key: Integer column that increases as rows are inserted.
        update_column: Last-modified timestamp, or a version number that increases across the
            whole table. The column's type determines which.
        cap: Maximum size of the key range read per run. Non-positive values disable the limit.
        query: SQL that extracts the changes, replacing the built-in change detection.
        key_query: SQL whose first row provides the upper bounds for ``query``.
        unique_key: False for a detail table or view with duplicate keys.
        text_widths: Maximum byte length of each text column after repair, overriding
            the width declared by the source.
        time_zone: Time zone used to interpret a timezone-naive update column.
    """

    name: str
    key: str
    update_column: str | None = None
    cap: int | None = None
    query: str | None = None
    key_query: str | None = None
    unique_key: bool = True
    text_widths: Mapping[str, int] = field(default_factory=dict, hash=False)
    time_zone: str = "UTC"

    def __post_init__(self) -> None:
        if self.cap is not None and self.cap <= 0:
            object.__setattr__(self, "cap", None)
        try:
            ZoneInfo(self.time_zone)
        except (ZoneInfoNotFoundError, ValueError) as error:
            raise DefinitionError(f"unknown time zone {self.time_zone!r}") from error

    @property
    def is_custom(self) -> bool:
        """Whether user SQL replaces the built-in change detection."""
        return bool(self.query and self.key_query)

    @property
    def is_incomplete(self) -> bool:
        """Whether only one of ``query`` and ``key_query`` is set. Runs skip such tables."""
        return bool(self.query) != bool(self.key_query)

    @property
    def is_swept(self) -> bool:
        """Whether the table is scanned for updates one key range per run."""
        return bool(self.cap and self.update_column)

    @property
    def frozen_cursor(self) -> str:
        """Name of the cursor that holds the upper bound of the update window."""
        return f"{self.update_column}{FROZEN_SUFFIX}"

    @property
    def sweep_cursor(self) -> str:
        """Name of the cursor that holds the highest key scanned for updates."""
        return f"{SWEEP_PREFIX}{self.update_column}_{self.key}"

    @property
    def edge_cursor(self) -> str:
        """Name of the cursor that tracks a parent's progress through this table."""
        return f"{self.name}_{self.key}"


@dataclass(frozen=True)
class Edge:
    """A relationship in which a new ``child`` row marks the referenced ``parent`` rows as changed.

    Attributes:
        fks: Foreign key columns in the child, any of which may match. Defaults to the parent's key.
        parent_key: Parent column that the foreign keys reference. Defaults to the parent's key.
    """

    parent: str
    child: str
    fks: Sequence[str] = ()
    parent_key: str | None = None

    def __post_init__(self) -> None:
        fks = (self.fks,) if isinstance(self.fks, str) else tuple(self.fks)
        object.__setattr__(self, "fks", fks)


class Definitions:
    """The tables and relationships of a sync, validated for consistency."""

    def __init__(self, tables: Iterable[TableSpec], edges: Iterable[Edge] = ()) -> None:
        self._tables: dict[str, TableSpec] = {}
        for table in tables:
            if table.name in self._tables:
                raise DefinitionError(f"{table.name} is defined twice")
            self._tables[table.name] = table
        self.edges = tuple(dict.fromkeys(self._complete(edge) for edge in edges))

    def __iter__(self) -> Iterator[TableSpec]:
        return iter(self._tables.values())

    def __getitem__(self, name: str) -> TableSpec:
        if name not in self._tables:
            raise DefinitionError(f"{name} has no definition")
        return self._tables[name]

    def edges_from(self, parent: str) -> dict[str, tuple[Edge, ...]]:
        """Return a parent's edges grouped by child. Edges to the same child share one cursor."""
        edges_by_child: dict[str, tuple[Edge, ...]] = {}
        for edge in self.edges:
            if edge.parent == parent:
                edges_by_child[edge.child] = (*edges_by_child.get(edge.child, ()), edge)
        return edges_by_child

    def cursor_names(self, name: str) -> list[str]:
        """Return the names of all cursors that a run may read or save for this table."""
        table = self[name]
        names = [
            table.key,
            *(self[child].edge_cursor for child in self.edges_from(name)),
        ]
        if table.update_column:
            names += [table.update_column, table.frozen_cursor, table.sweep_cursor]
        return names

    def scoped(self, name: str) -> Definitions:
        """Return definitions for only this table, its direct children and the edges among them."""
        scope = {self[name].name, *self.edges_from(name)}
        return Definitions(
            (table for table in self if table.name in scope),
            (edge for edge in self.edges if {edge.parent, edge.child} <= scope),
        )

    def _complete(self, edge: Edge) -> Edge:
        parent = self[edge.parent]
        child = self[edge.child]
        if parent.is_custom:
            raise DefinitionError(
                f"{parent.name} has its own SQL and cannot follow {child.name}"
            )
        return replace(
            edge, fks=edge.fks or parent.key, parent_key=edge.parent_key or parent.key
        )
