"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory containing the sample archives."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests import archives
from tests.plan_checks import assert_scalable
from topicmill.session import BROADCAST_BYTES_KEY, build_session, changed_settings


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # The UTC+05:30 offset exposes any day or hour that isn't computed in UTC.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    # Allow one retry per task, since failed tasks are retried on a cluster.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample archive with a few thousand articles."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small archive of edge cases and return its path."""
    return archives.write_archive(
        tmp_path_factory.mktemp("awkward"), archives.make_edge_case_tables()
    )


@pytest.fixture
def setting(spark):
    """Override a session config value for the duration of a ``with`` block."""
    return lambda name, value: changed_settings(spark, {name: value})


@pytest.fixture
def checked_writes(monkeypatch):
    """Run :func:`assert_scalable` on the plan of every Parquet write during the test."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, path):
        assert_scalable(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)


@pytest.fixture
def tight_memory(setting):
    """Lower the broadcast thresholds so that lookups use the same code path as on a very large corpus."""
    with setting(BROADCAST_BYTES_KEY, 1500), setting(
        "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        yield


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the executed plan of every Parquet write during the test, as a list of strings."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans
