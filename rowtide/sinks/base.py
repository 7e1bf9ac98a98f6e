"""The sink interface and destination table naming rules."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowtide.errors import DefinitionError
from rowtide.spec import TableSpec, strip_schema


@dataclass(frozen=True)
class Naming:
    """Rule for mapping source table names to destination table names.

    ``same`` keeps ``db2.invoice``, ``strip`` maps it to ``invoice``, and ``replace`` with the
    schema ``dw`` maps it to ``dw.invoice``.
    """

    rule: str = "same"
    schema: str | None = None

    def __post_init__(self) -> None:
        if self.rule not in ("same", "strip", "replace"):
            raise DefinitionError(f"unknown naming rule {self.rule!r}")
        if self.rule == "replace" and not self.schema:
            raise DefinitionError("the naming rule 'replace' needs a schema")

    def route(self, name: str) -> str:
        """Return the destination name for a source table."""
        if self.rule == "same":
            return name
        return (
            strip_schema(name)
            if self.rule == "strip"
            else f"{self.schema}.{strip_schema(name)}"
        )


class Sink(ABC):
    """Base class for sinks, which write each source table to its own destination."""

    # Whether a load reads its input more than once or cannot read back its output. If so, the sync
    # passes a staged copy, so concurrent source changes cannot cause inconsistent reads.
    needs_stable_rows: ClassVar[bool] = True

    def __init__(self, naming: Naming | None = None) -> None:
        self.naming = naming or Naming()

    @abstractmethod
    def schema(self, table: TableSpec) -> StructType | None:
        """Return the destination schema, or None if the first load will define it."""

    @abstractmethod
    def load(self, table: TableSpec, rows: DataFrame, load_id: str) -> DataFrame:
        """Write rows already cast to the destination types and return the loaded rows.

        Retrying a load that was never checkpointed reuses the same ``load_id``.
        """
