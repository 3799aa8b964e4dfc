"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tallyhouse.operators import joins, skew
from tallyhouse.session import build_session, scoped_settings, build_local_settings
from tallyhouse.sources.warehouse import Warehouse
from tests import datasets


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with DST; results must not depend on the time zone."""
    settings = build_local_settings(cores=4, memory="3g")
    session = build_session(
        "tests", {**settings, "spark.sql.session.timeZone": "America/New_York"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def small_source():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def large_source():
    """Return the path to a dataset large enough for sketch approximation and model training."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    return datasets.write_source(
        tmp_path_factory.mktemp("awkward"), datasets.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return datasets.write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Force large-data code paths on small inputs: trigger skew handling and disable broadcasts."""
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 12)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MAX_LISTED_VALUES", 1)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
