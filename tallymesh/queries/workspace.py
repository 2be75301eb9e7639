"""Temporary paths and tables for a single query run."""

import uuid

from pyspark.sql import SparkSession

from tallymesh.plans.scratch import new_folder
from tallymesh.sources.database import Database
from tallymesh.sources.replay import write_line_files
from tallymesh.sources.tables import load_table


def create_temp_paths(spark: SparkSession, label: str, *names: str) -> list[str]:
    """Return one path per name under a new temporary directory."""
    temp_dir = new_folder(spark, label)
    return [f"{temp_dir}/{name}" for name in names]


def allocate_temp_table(spark: SparkSession, label: str) -> tuple[Database, str]:
    """Return the session's database and a unique table name, so earlier results stay readable."""
    return Database.from_session(spark), f"{label}_{uuid.uuid4().hex[:10]}"


def restore_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Restore a table of archived lines as text files and return their directory."""
    output_dir = new_folder(spark, table)
    write_line_files(load_table(spark, data_dir, table), output_dir)
    return output_dir
