"""Shared fixtures for the Spark session and capture directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from foilwake.session import build_session
from tests import awkward
from tests.builders import write_capture
from tests.compare import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so use one with a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that sets Spark SQL config values for the duration of one test."""
    overridden_keys = []

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def written_plans(monkeypatch):
    """Return a function that lists the physical plans of the test's Parquet writes under a directory."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, path, *args, **options):
        writes.append((path, get_physical_plan(writer._df)))
        original_parquet(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return lambda folder: [
        plan for path, plan in writes if path.startswith(str(folder))
    ]


@pytest.fixture(scope="session")
def recorded() -> str:
    """Return the path to a recorded capture with enough rows for model training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the recorded captures sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger(recorded) -> str:
    """Return the path to a recorded capture with enough rows to evaluate accuracy."""
    return os.path.join(os.path.dirname(recorded), "sf0.1")


@pytest.fixture(scope="session")
def awkward_capture(tmp_path_factory) -> str:
    """Write a synthetic capture with threshold values, ties, boundary crossings and malformed data."""
    return write_capture(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_capture(tmp_path_factory) -> str:
    """Write a capture with empty tables."""
    return write_capture(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["recorded", "awkward_capture"])
def any_capture(request) -> str:
    """Parametrize a test over the recorded and edge-case captures."""
    return request.getfixturevalue(request.param)
