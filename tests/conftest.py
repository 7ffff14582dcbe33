"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from fleetlens.session import build_session
from fleetlens.sources.schemas import INPUT_SCHEMAS
from tests.support.awkward import edge_case_tables
from tests.support.fleets import write_tables
from tests.support.plans import LARGE_DATA_SETTINGS

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # The data spans a DST transition, so any dependence on the session time zone causes a test failure.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    with pytest.MonkeyPatch.context() as patch:
        # Start workers in an empty directory so they cannot import the package, simulating executors without it.
        patch.chdir(tmp_path_factory.mktemp("workers"))
        session = build_session(settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample fleet data at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_fleet(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_fleet(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture(scope="session")
def awkward_fleet(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_fleet(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{table: [] for table in INPUT_SCHEMAS}
    )
