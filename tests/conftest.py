import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from quoteloom.session import build_session
from quoteloom.settings import BROADCAST_ROWS, PYTHON_TASK_ROWS, ROWS_PER_SLICE
from quoteloom.sources.landing import LandingZone
from quoteloom.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.builders import write_data_dir


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a session in a non-UTC time zone with daylight saving, to catch results that depend on the zone."""
    config = {
        "spark.master": "local[*]",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
    }
    session = build_session("quoteloom tests", **config)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def export_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data folder sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows() -> dict:
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward_rows, tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(spark, awkward_rows, tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward_rows, [])
    )


@pytest.fixture(params=["export_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark) -> Iterator[Callable[..., None]]:
    """Provide a function that overrides a setting for the duration of one test."""
    overridden_keys = []

    def set_value(setting, value: int) -> None:
        overridden_keys.append(setting.key)
        spark.conf.set(setting.key, value)

    yield set_value
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure) -> None:
    """Lower the size thresholds so that small inputs exercise the code paths for large inputs."""
    configure(ROWS_PER_SLICE, 5)
    configure(BROADCAST_ROWS, 1)
    configure(PYTHON_TASK_ROWS, 3)


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request) -> None:
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "landing")
