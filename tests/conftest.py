import os
from pathlib import Path

import pytest

from ballotmill import build_session
from tests import awkward
from tests.support import read_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    worker_pythonpath = [
        str(Path(__file__).parent.parent),
        os.environ.get("PYTHONPATH"),
    ]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, worker_pythonpath))
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a fractional-hour UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore them after the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, settings):
    """Return each dataset's directory. Edge-case data disables auto-broadcast to exercise the large-table plans."""
    if request.param == "awkward":
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def tables(data_dir):
    return read_tables(data_dir)
