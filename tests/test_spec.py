"""Test table definitions and naming rules."""

import pytest

from rowtide import Definitions, Edge, Naming, TableSpec
from rowtide.errors import DefinitionError

A, B, C = (TableSpec(f"db.{name}", f"{name}_id") for name in "abc")


def test_edge_columns_default_to_parent_key():
    (edge,) = Definitions(
        [A, B], [Edge(A.name, B.name), Edge(A.name, B.name, "a_id")]
    ).edges
    assert (edge.fks, edge.parent_key) == (("a_id",), "a_id")


def test_edges_to_same_child_are_preserved_and_share_cursor():
    definitions = Definitions(
        [A, B], [Edge(A.name, B.name, "x"), Edge(A.name, B.name, ["y", "z"])]
    )
    assert [edge.fks for edge in definitions.edges_from(A.name)[B.name]] == [
        ("x",),
        ("y", "z"),
    ]
    assert definitions.cursor_names(A.name) == ["a_id", "db.b_b_id"]


@pytest.mark.parametrize(
    ("tables", "edges"),
    [
        ([A, A], []),
        ([A], [Edge(A.name, B.name)]),
        (
            [TableSpec("db.a", "a_id", query="q", key_query="k"), B],
            [Edge(A.name, B.name)],
        ),
    ],
    ids=["defined twice", "undefined child", "edge from user SQL"],
)
def test_rejects_invalid_definitions(tables, edges):
    with pytest.raises(DefinitionError):
        Definitions(tables, edges)


def test_scope_includes_only_table_and_direct_children():
    definitions = Definitions([A, B, C], [Edge(A.name, B.name), Edge(B.name, C.name)])
    scope = definitions.scoped(A.name)
    assert list(scope) == [A, B]
    assert [edge.child for edge in scope.edges] == [B.name]
    assert list(definitions.scoped(C.name)) == [C]


@pytest.mark.parametrize("cap", [0, -5, None])
def test_non_positive_or_missing_cap_means_no_limit(cap):
    assert TableSpec("t", "id", cap=cap).cap is None


@pytest.mark.parametrize(
    ("naming", "routed"),
    [
        (Naming(), ["db1.person", "a.b.c", "plain"]),
        (Naming("strip"), ["person", "b.c", "plain"]),
        (Naming("replace", "dw"), ["dw.person", "dw.b.c", "dw.plain"]),
    ],
)
def test_naming_rules(naming, routed):
    assert [naming.route(name) for name in ("db1.person", "a.b.c", "plain")] == routed


@pytest.mark.parametrize("rule", ["replace", "upper"])
def test_rejects_invalid_naming_rules(rule):
    with pytest.raises(DefinitionError):
        Naming(rule)
