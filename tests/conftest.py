"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from candlemill.operators.groups import GROUP_LIMIT_SETTING
from candlemill.session import build_session
from candlemill.sources.tables import SCHEMAS
from tests.odd_tables import TINY_GROUP_LIMIT, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Thousands of small queries share this session, and many generate the same code.
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.fixture
def tiny_groups(spark: SparkSession) -> Iterator[int]:
    """Lower the group size limit so that small groups exercise the hot-key code path."""
    spark.conf.set(GROUP_LIMIT_SETTING, TINY_GROUP_LIMIT)
    yield TINY_GROUP_LIMIT
    spark.conf.unset(GROUP_LIMIT_SETTING)
