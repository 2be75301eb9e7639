"""Spark sessions and DuckDB connections for tests."""

import os
from collections.abc import Mapping
from pathlib import Path

import duckdb
from pyspark.sql import SparkSession

from tallymesh import settings
from tallymesh.session import build_session
from tallymesh.sources.tables import SCHEMAS, table_path

# These settings make a few dozen rows exercise the code paths meant for billions: keys count as
# skewed and broadcast joins are disabled. The session time zone also has a DST gap on 2025-03-09.
LOW_LIMITS_CONFIG = {
    settings.ROWS_PER_TASK: "64",
    settings.BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/New_York",
}


def local_session() -> SparkSession:
    """Return the local SparkSession shared by the test run."""
    config = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.log.level": "FATAL",
        settings.STORE_BUCKETS: "4",
    }
    return build_session("tests", config)


def session_with_config(spark: SparkSession, config: Mapping[str, str]) -> SparkSession:
    """Create a session that shares the SparkContext but has its own configuration."""
    session = spark.newSession()
    for key, value in config.items():
        session.conf.set(key, value)
    return session


def data_dir(scale: str) -> str:
    """Return the directory of standard tables for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(directory: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each standard table in the directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{table_path(directory, name)}'"
        )
    return connection
