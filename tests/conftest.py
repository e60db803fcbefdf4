import os
from pathlib import Path

import pytest

from tabrisk.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Stop AQE from coalescing tiny tables into one partition, so that cross-partition logic is tested.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    session = build_session(cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small synthetic tables covering edge cases: nulls, ties, duplicates and adversarial text."""
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), **odd_tables.make_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory with models and settings, but no records, files, requests, log entries or cases."""
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), **odd_tables.make_tables(seed=1, size=0)
    )
