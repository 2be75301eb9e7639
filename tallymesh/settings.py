"""Performance settings read from the Spark session. None of them affects exact results."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.tallymesh.rowsPerTask"
BROADCAST_BYTES = "spark.tallymesh.broadcastBytes"
STORE_BUCKETS = "spark.tallymesh.storeBuckets"
BATCH_BYTES = "spark.tallymesh.batchBytes"
DATABASE_READERS = "spark.tallymesh.databaseReaders"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per task for a single key; larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK, "250000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def store_buckets(spark: SparkSession) -> int:
    """Return the number of hash buckets for a new store. The count is fixed at creation."""
    return int(
        spark.conf.get(
            STORE_BUCKETS, str(max(8, spark.sparkContext.defaultParallelism))
        )
    )


def batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit per micro-batch, in bytes. Defaults to 128 MB per core."""
    return int(
        spark.conf.get(BATCH_BYTES, str(spark.sparkContext.defaultParallelism << 27))
    )


def database_readers(spark: SparkSession) -> int:
    """Return the number of parallel JDBC connections used to read a table."""
    return int(spark.conf.get(DATABASE_READERS, "8"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for streaming state and for shuffles that AQE does not coalesce.

    Uses the session's setting, or the default parallelism if it is unset in local mode. Spark's
    default of 200 would create far more tasks and state stores than one machine has cores.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def unless_set(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    is_unset = spark.conf.get(name, None) is None
    if is_unset:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(name)
