"""SparkSession factory with the default configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state buffers hours of flows, which is too much to keep on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative jobs rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each job uses one session, and codegen is faster without a per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(name: str, config: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session; the master and resources come from ``config`` or ``spark-submit``."""
    settings = {**DEFAULTS, **(config or {})}
    return SparkSession.builder.appName(name).config(map=settings).getOrCreate()
