"""Shared fixtures: one local Spark session, the test tables and a DuckDB engine."""

from __future__ import annotations

import sys
import tempfile
from pathlib import Path

import pytest

sys.path[:0] = [str(Path(__file__).resolve().parents[1]), str(Path(__file__).resolve().parent)]

from compare import data_root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[*]")
        .appName("placelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # spark.checkpoint.dir cannot change in a running session; when it is unset,
    # give the context a fresh folder, which result tables then live under.
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="placelens-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture
def written(monkeypatch):
    """Tables that a module publishes while the test runs, by name: call it with the module."""
    tables: dict = {}

    def watch(module):
        publish = module.publish

        def keep(df, spark, name, *args):
            tables[name] = publish(df, spark, name, *args)
            return tables[name]

        monkeypatch.setattr(module, "publish", keep)
        return tables

    return watch
