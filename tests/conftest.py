"""Shared fixtures for the Spark session and query test datasets."""

from __future__ import annotations

import os

import pytest

from masthead.runtime import build_session
from masthead.sources.files import Folder
from masthead.sources.store import Store
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session with task retries and a time zone that has a DST transition within the data."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("masthead-tests", "local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(
    scope="session",
    params=os.environ.get("TEST_DATA_SETS", "sf0.001,awkward,empty").split(","),
)
def data_dir(request, tmp_path_factory):
    """Return each dataset's path: a TEST_DATA_DIR subdirectory, handwritten edge cases, or empty tables."""
    if request.param not in ("awkward", "empty"):
        return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    folder = tmp_path_factory.mktemp(request.param)
    awkward_tables.write_tables(
        folder, awkward_tables.ROWS if request.param == "awkward" else {}
    )
    return str(folder)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture
def listed(monkeypatch):
    """Record the directory paths listed through ``Folder.names``."""
    paths, original_names = [], Folder.names

    def names_spy(folder, name=""):
        paths.append(folder.path_of(name))
        return original_names(folder, name)

    monkeypatch.setattr(Folder, "names", names_spy)
    return paths
