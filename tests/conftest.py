import os
from pathlib import Path

import pytest

from tests.awkward import make_edge_case_tables, write_tables
from tracklag.session import local_session
from tracklag.workspace import Workspace


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=3)
    session.sparkContext.setLogLevel("ERROR")
    # Use a time zone with DST to expose results that depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger() -> str:
    """Return the path to a sample dataset large enough to evaluate estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def work(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "work"))
