import os
from pathlib import Path

import pytest

from runrate.operators.skew import HOT_KEY_ROWS_SETTING
from runrate.session import create_session
from runrate.sources.scratch import unique_name
from tests import messy_business, small_business
from tests.support import settings, write_tables

# Thousands of tiny, short-lived plans gain nothing from the JVM's optimizing compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    os.environ.setdefault("SPARK_SUBMIT_OPTS", JVM_OPTIONS)
    session = create_session(
        "runrate-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # Results must not depend on the session time zone, so use one far from UTC.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _test_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return _test_data_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    return _test_data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("small"), **small_business.TABLES)


@pytest.fixture(scope="session")
def messy_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **messy_business.generate_tables()
    )


@pytest.fixture
def as_if_huge(spark):
    """Simulate large tables: disable auto-broadcast and coalescing, lower the hot key threshold."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        HOT_KEY_ROWS_SETTING: "25",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test twice: with the default settings, then simulating large tables."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def schema() -> str:
    return unique_name("test")
