"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import chdir

import pytest

from rentalscope.runtime import CHECKPOINT_DIR_KEY, session_settings, start_session
from tests import odd_tables

MAX_TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    test_settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone far from UTC with daylight saving time to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/Santiago",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("checkpoints")),
    }
    # Start outside the repo so Python workers cannot import the package, as on a cluster without it.
    with chdir(tmp_path_factory.mktemp("session")):
        session = start_session(f"local[*,{MAX_TASK_ATTEMPTS}]", test_settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast joins and partition coalescing so small inputs are planned like large ones."""
    large_input_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, large_input_settings):
        yield


@pytest.fixture(scope="session")
def small_dir():
    """Source tables with 1,000 rentals."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Source tables with 10,000 rentals."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """The small tables with many more nulls, duplicates, hot keys and extreme values."""
    output_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_edge_case_tables(small_dir, output_dir)
    return str(output_dir)
