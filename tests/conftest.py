from __future__ import annotations

import os
from contextlib import contextmanager
from unittest import mock

import pytest

from indexmill.runtime import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import add_rows, write_tables

# These options speed up the test suite's many small Spark jobs by about a third.
JVM_OPTIONS = "-Xms6g -XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        # Retry each failed task once to mimic task retries on a cluster.
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "Europe/London",
    }
    session = build_session("indexmill-tests", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of edge-case tables, each split across two files."""
    tables_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_tables(seed=1).items():
        add_rows(tables_dir, name, rows[::2])
        add_rows(tables_dir, name, rows[1::2])
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stop_at():
    """Return a context manager that simulates a crash on the first call to a method and asserts that the job aborts."""

    @contextmanager
    def simulate_crash(target, method_name):
        with mock.patch.object(
            target, method_name, side_effect=InterruptedError
        ), pytest.raises(InterruptedError):
            yield

    return simulate_crash
