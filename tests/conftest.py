"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from starloom.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "starloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so use one far from UTC.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_datasets(
        tmp_path_factory.mktemp("awkward"), awkward.generate_datasets()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_datasets = {name: [] for name in awkward.SCHEMAS}
    return awkward.write_datasets(tmp_path_factory.mktemp("empty"), empty_datasets)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
