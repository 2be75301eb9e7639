"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates lineage and survives executor loss. Unlike ``DataFrame.checkpoint``, the
result is also columnar and has accurate size statistics, so later steps can prune columns and Spark
picks join strategies from actual sizes rather than estimates that drift with each loop iteration.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from tallymesh.settings import is_local_mode
from tallymesh.sources.filesystem import FileSystem, TemporaryFolder, replacing

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode has a default."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallymesh-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root for results that outlive the application."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this block on exit. Required for long-running jobs."""
    folder = TemporaryFolder(spark, shared_root(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a scratch table, kept until its scope or the application ends."""
    return measure(df)[0]


def measure(
    df: DataFrame, keep: Column | None = None, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Materialize ``df`` and compute the named aggregate metrics in the same pass.

    If ``keep`` is given, only matching rows are written, but the metrics still cover all rows.
    """
    spark = df.sparkSession
    folder = _scope.get() or _application_folder(spark, shared_root(spark))
    path, cleanup = folder.new_entry()
    stats = _write(df, path, metrics, keep)
    _cleanup_callbacks[table := _read_with_schema(df, path)] = cleanup
    return table, stats


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed, such as those of a previous iteration.

    Only DataFrames returned by :func:`materialize` or :func:`measure` are affected.
    """
    for table in tables:
        if cleanup := _cleanup_callbacks.pop(table, None):
            cleanup()


class StepCheckpointer:
    """Checkpoints the numbered steps of a deterministic loop so a restarted job can resume.

    If a folder is given, steps completed by an earlier attempt are read instead of recomputed. The
    folder must be specific to the loop's input. Without one, steps are ordinary scratch tables.
    """

    def __init__(self, folder: str | None = None):
        self._folder = folder
        self._steps = 0

    def measure(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
        """Materialize or restore the next step and compute its metrics, like :func:`measure`."""
        if self._folder is None:
            return measure(df, **metrics)
        self._steps += 1
        path = f"{self._folder}/step-{self._steps}"
        if FileSystem(df.sparkSession, path).exists(f"{path}/_SUCCESS"):
            table = _read_with_schema(df, path)
            return table, (
                table.agg(*_alias_metrics(metrics)).first() if metrics else Row()
            )
        with replacing(df.sparkSession, path) as folder:
            stats = _write(df, folder, metrics)
        return _read_with_schema(df, path), stats


@functools.cache
def _application_folder(spark: SparkSession, root: str) -> TemporaryFolder:
    return TemporaryFolder(spark, root)


def _write(
    df: DataFrame, path: str, metrics: dict[str, Column], keep: Column | None = None
) -> Row:
    observation = Observation()
    if metrics:
        df = df.observe(observation, *_alias_metrics(metrics))
    if keep is not None:
        df = df.filter(keep)
    df.write.parquet(path, mode="append")
    return Row(**observation.get) if metrics else Row()


def _read_with_schema(template_df: DataFrame, path: str) -> DataFrame:
    return template_df.sparkSession.read.schema(template_df.schema).parquet(path)


def _alias_metrics(metrics: dict[str, Column]) -> list[Column]:
    return [metric.alias(name) for name, metric in metrics.items()]
