"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from rowtide.session import build_session
from tests.datasets import VARIANTS, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        # Allow each task one retry, as on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with DST and a half-hour offset to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("rowtide-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(spark_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> list[str]:
    """Return paths to the sample dataset and to small edge-case datasets with the same tables."""
    variant_dirs = [write_dataset(tmp_path_factory.mktemp(v.name), v) for v in VARIANTS]
    return [str(data_dir) for data_dir in (data_root / "sf0.01", *variant_dirs)]
