"""Fixtures shared by all tests."""

import os

import pytest

from meterloom.session import build_session
from meterloom.sinks.outputs import Outputs
from meterloom.streaming.runner import Runner
from tests import awkward_tables
from tests.support import FileTopic, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "meterloom-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "2g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "2",
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset and DST expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def outputs(spark, tmp_path_factory):
    return Outputs(spark, str(tmp_path_factory.mktemp("outputs")))


@pytest.fixture
def runner(outputs):
    return Runner(outputs, interval=None)


@pytest.fixture
def topic(spark, tmp_path_factory):
    return FileTopic(spark, tmp_path_factory.mktemp("topic"))


@pytest.fixture
def tune(spark):
    """Override tuning settings for the duration of one test."""
    overridden_keys = []

    def set_value(setting, value):
        overridden_keys.append(setting.key)
        spark.conf.set(setting.key, str(value))

    yield set_value
    for key in overridden_keys:
        spark.conf.unset(key)
