import os
from pathlib import Path

import pytest

from tablewood.session import create_local_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
        # Use neither UTC nor the city's time zone, to expose any dependence on this setting.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = create_local_session(cores=8, memory="12g", settings=settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session options for one test."""
    original_conf = {}

    def set_options(options):
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(configure, monkeypatch):
    """Disable broadcast joins by treating every lookup table as over the size limit."""
    monkeypatch.setattr("tablewood.operators.joins.BROADCAST_LIMIT_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
