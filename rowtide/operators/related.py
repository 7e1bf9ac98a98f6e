"""Find the parent rows referenced by new child rows.

Multiple foreign keys are exploded into one column so that the join remains a hash join. Their
values are deduplicated before any shuffle, so a parent with many children does not cause skew.
Key statistics are computed up front so that unreferenced parents are filtered out at the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnull, lit, struct

from rowtide.functions.bounds import in_window
from rowtide.functions.columns import any_of, quoted
from rowtide.operators.frames import union_all
from rowtide.operators.keys import KeyFilter
from rowtide.spec import TableSpec
from rowtide.windows import ChildWindow

# Reads a table by name.
Reader = Callable[[str], DataFrame]

# For each child, the foreign key columns that reference a given parent column.
_ForeignKeys = dict[ChildWindow, list[str]]


def edge_flag_name(child: TableSpec) -> str:
    """Return the flag column name for rows referenced by a child, such as ``by_db2_invoice``."""
    return "by_" + child.name.replace(".", "_")


def find_related_changes(
    parents: DataFrame, children: Sequence[ChildWindow], read_table: Reader
) -> DataFrame:
    """Return the parent rows referenced by at least one new child row, each only once."""
    return (
        NewChildren(children, read_table)
        .touched(parents)
        .select(*map(quoted, parents.columns))
    )


class _ChildJoinSide(NamedTuple):
    """New child rows' foreign key values for one parent column, with a struct of child flags."""

    column: str
    name: str
    flags: list[str]
    wanted: KeyFilter
    values: DataFrame

    def joined(self, parents: DataFrame, how: str) -> DataFrame:
        condition = col(quoted(self.column)) == col("_touched")
        return parents.join(self.values, condition, how).drop("_touched")


class NewChildren:
    """New rows in a table's child tables. References to the same parent column share one join."""

    def __init__(self, children: Sequence[ChildWindow], read_table: Reader) -> None:
        fks_by_column: dict[str, _ForeignKeys] = {}
        for window in children:
            for edge in window.edges:
                fks_by_column.setdefault(edge.parent_key, {}).setdefault(
                    window, []
                ).extend(edge.fks)
        self._flags = [edge_flag_name(window.child) for window in children]
        self._sides = [
            _build_child_join_side(column, f"_through{i}", fks, read_table)
            for i, (column, fks) in enumerate(fks_by_column.items())
        ]

    @property
    def conditions(self) -> dict[str, Column]:
        """Per child flag, whether that child references a row of :meth:`marked` or :meth:`touched`."""
        return {
            flag: any_of(
                col(side.name)[flag] for side in self._sides if flag in side.flags
            )
            for flag in self._flags
        }

    def marked(self, parents: DataFrame) -> DataFrame:
        """Return all parent rows with the helper columns required by :attr:`conditions`."""
        for side in self._sides:
            parents = side.joined(parents, "left")
        return parents

    def touched(self, parents: DataFrame) -> DataFrame:
        """Like :meth:`marked`, but return only the referenced parents, each exactly once."""
        parts = []
        for i, side in enumerate(self._sides):
            matched = side.joined(
                side.wanted.candidates(parents, [side.column]), "inner"
            )
            for earlier_side in self._sides[:i]:
                matched = earlier_side.joined(matched, "left").filter(
                    isnull(earlier_side.name)
                )
            for later_side in self._sides[i + 1 :]:
                matched = later_side.joined(matched, "left")
            parts.append(matched)
        return union_all(parts or [parents.filter(lit(False))])


def _build_child_join_side(
    column: str, name: str, fks_by_child: _ForeignKeys, read_table: Reader
) -> _ChildJoinSide:
    fk_dfs = []
    flags = [edge_flag_name(window.child) for window in fks_by_child]
    for child_index, (window, fks) in enumerate(fks_by_child.items()):
        child = read_table(window.child.name)
        fk_value = (
            explode(array(*map(quoted, fks))) if len(fks) > 1 else col(quoted(fks[0]))
        )
        new_rows = child.filter(in_window(child, window.child.key, window.keys))
        fk_dfs.append(
            new_rows.select(
                fk_value.alias("_touched"), lit(child_index).alias("_child")
            )
        )
    fk_values = union_all(fk_dfs).filter("_touched IS NOT NULL")
    key_filter = KeyFilter.measure(fk_values.select("_touched"))
    flag_exprs = (
        expr(f"bool_or(_child = {i})").alias(flag) for i, flag in enumerate(flags)
    )
    distinct_keys = fk_values.groupBy("_touched").agg(struct(*flag_exprs).alias(name))
    if not key_filter.are_few:
        # Spark cannot apply skew join optimization to the parents when the other side ends in an
        # aggregate. This no-op explode hides that side's partitioning from the optimizer.
        distinct_keys = distinct_keys.withColumn("_touched", explode(array("_touched")))
    return _ChildJoinSide(
        column, name, flags, key_filter, key_filter.hinted(distinct_keys)
    )
