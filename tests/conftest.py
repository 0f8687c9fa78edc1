"""Shared fixtures. `TEST_DATA_DIR` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from rowguard.session import build_session
from tests.support import awkward
from tests.support.builders import write_tables
from tests.support.model import Model

DATASET_BUILDERS = {"awkward": awkward.tables, "empty": lambda seed: {}}
SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward",
        help=f"what whole jobs are checked on: folders under TEST_DATA_DIR, or {' or '.join(DATASET_BUILDERS)}",
    )
    parser.addoption(
        "--awkward-seed", type=int, default=7, help="which awkward company to build"
    )


def pytest_generate_tests(metafunc):
    if "model" in metafunc.fixturenames:
        metafunc.parametrize(
            "model",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session(
        "rowguard-tests", "local[*,2]", **SPARK_CONF, **warehouse_conf
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def model(request, data_root, tmp_path_factory):
    """Return the reference model for a dataset: its input tables and expected results."""
    if request.param not in DATASET_BUILDERS:
        return Model(data_root / request.param)
    tables = DATASET_BUILDERS[request.param](request.config.getoption("awkward_seed"))
    return Model(write_tables(tmp_path_factory.mktemp(request.param), tables))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark configuration for one test, then restore the original values."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
