import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cohortlake.operators import joins
from cohortlake.session import build_session
from tests import awkward
from tests.builders import Lake

_LARGE_DATA_CONF = {
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.01,awkward-1",
        help="folders under TEST_DATA_DIR to query; awkward-N is generated from seed N",
    )
    parser.addoption(
        "--as-if-large",
        action="store_true",
        help="take the paths meant for large inputs: no broadcasts, and sliced windows",
    )


def pytest_configure(config: pytest.Config) -> None:
    if config.getoption("--as-if-large"):
        joins.MAX_BROADCAST_BYTES = 0


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "tables" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("tables", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(request) -> Iterator[SparkSession]:
    """Provide a session with cross joins disabled and a non-UTC zone to expose time zone bugs."""
    options = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    if request.config.getoption("--as-if-large"):
        options |= _LARGE_DATA_CONF
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request, spark, tmp_path_factory) -> str:
    """Return the path to a landing directory containing every input table."""
    if request.param.startswith("awkward-"):
        lake = Lake(spark, tmp_path_factory.mktemp(request.param))
        awkward.land_all_inputs(lake, seed=int(request.param.removeprefix("awkward-")))
        return lake.landing.root
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    """Force the large-input code paths for one test."""
    configure(_LARGE_DATA_CONF)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
