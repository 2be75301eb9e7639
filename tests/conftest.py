"""Fixtures shared by all tests."""

import pytest
from pyspark.sql import SparkSession

from tallymesh.sources.database import Database
from tests.support.sessions import LOW_LIMITS_CONFIG, local_session, session_with_config


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session()


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """A session with low thresholds, so that small tables are treated as large and skewed."""
    return session_with_config(spark, LOW_LIMITS_CONFIG)


@pytest.fixture
def database(spark, tmp_path) -> Database:
    """An empty embedded database that runs in the test process."""
    return Database.embedded(spark, tmp_path.name)
