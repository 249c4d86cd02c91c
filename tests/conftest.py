"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playtally.session import create_local_session
from playtally.sources.parquet import Folder
from tests.tables import write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST; results must not depend on the time zone."""
    session = create_local_session(
        cores=8,
        settings={
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder of sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source_with(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Folder]:
    """Return a factory that builds a source folder from rows keyed by table name."""
    return lambda **tables: Folder(
        spark, write_tables(tmp_path_factory.mktemp("source"), **tables)
    )


@pytest.fixture
def target(spark: SparkSession, tmp_path: Path) -> Folder:
    """Return an output folder that does not exist yet."""
    return Folder(spark, str(tmp_path / "target"))
