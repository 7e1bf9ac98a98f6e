"""Tests for configuration loading and the command-line interface."""

from __future__ import annotations

import re

import pytest

from rowtide import StoredTable
from rowtide import __main__ as command
from rowtide.config import read_config, read_definitions
from rowtide.errors import DefinitionError
from rowtide.jobs.billing import PAYMENT, TABLES, Billing, build_definitions
from tests.helpers import values


@pytest.fixture
def config(spark, tmp_path, monkeypatch):
    """Write a valid base config and return a factory that adds overrides and returns the paths."""
    monkeypatch.setattr(command, "build_session", lambda: spark)
    (tmp_path / "base.toml").write_text(f"""
        state = "{tmp_path}/state"
        source.location = "{tmp_path}"
        output = {{ method = "append", location = "{tmp_path}/out", naming.rule = "strip" }}
        tables."db.a".key = "id"
        tables."db.b".key = "id"
    """)

    def with_overrides(text):
        (tmp_path / "top.toml").write_text(text)
        return [
            str(tmp_path / name) for name in ("base.toml", "absent.toml", "top.toml")
        ]

    return with_overrides


def test_config_precedence_and_single_table_selection(spark, tmp_path, config, capsys):
    spark.range(5).write.parquet(f"{tmp_path}/a.parquet")
    paths = config('audit = false\ntables."db.a".cap = 2')
    for _ in range(2):
        assert (
            command.main(
                ["-c", *paths, "-t", "db.a", "--as-of", "2024-01-01T00:00+01:00"]
            )
            == 0
        )
    assert values(StoredTable(spark, tmp_path / "out/a").read(), "id") == [0, 1, 2, 3]
    assert "db.a" in capsys.readouterr().out
    assert not (tmp_path / "state/audit").exists()


@pytest.mark.parametrize(
    "text", ["audti = false", 'tables."db.a".kye = "id"', 'output.method = "x"']
)
def test_invalid_setting_fails_the_run(config, text):
    with pytest.raises(DefinitionError):
        read_config(config(text))
    assert command.main(["-c", *config(text)]) == 1


def test_reads_site_definitions_from_shared_metadata_tables(spark, data_root):
    billing = Billing(spark, data_root / "sf0.001")
    metadata_dfs = billing.read("table_defs"), billing.read("table_links")
    actual = read_definitions(*metadata_dfs, (table.name for table in TABLES))
    expected = build_definitions(*TABLES[:-1], billing.capped(PAYMENT))
    assert (list(actual), set(actual.edges)) == (list(expected), set(expected.edges))
    with pytest.raises(DefinitionError):
        read_definitions(*metadata_dfs, ["db1.nobody"])
