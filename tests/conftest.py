"""Shared fixtures for the Spark session, input directories and job output."""

from __future__ import annotations

import inspect
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from highwater.plans.preparation import prepare
from highwater.runtime import build_session
from highwater.sources.workspace import Workspace
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied() -> str:
    """Return the path to the smallest supplied dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write synthetic input tables with missing values, duplicates, ties and skewed keys."""
    return samples.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def sparse(tmp_path_factory) -> str:
    """Write synthetic input tables that are empty or nearly empty."""
    return samples.write_tables(
        tmp_path_factory.mktemp("sparse"), **samples.make_sparse_rows()
    )


@pytest.fixture
def tables(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the synthetic tables, with optional per-table row overrides."""
    return lambda **overrides: samples.write_tables(
        tmp_path_factory.mktemp("tables"), **overrides
    )


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"))
