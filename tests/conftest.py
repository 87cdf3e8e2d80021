import os

import pytest

from volgauge.session import session_builder
from volgauge.sources.scratch import scratch_scope


@pytest.fixture(scope="session")
def session():
    spark = (
        session_builder("volgauge-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def spark(session):
    """Yield the shared Spark session and clean up scratch tables after the test."""
    with scratch_scope(session):
        yield session


def sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return sample_data_dir("sf0.01")
