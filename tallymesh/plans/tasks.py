"""Helpers for partitioning rows across tasks and running Arrow and NumPy code on bounded chunks."""

import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymesh import settings
from tallymesh.functions import ColumnOrName


def rebalance(df: DataFrame, column: str) -> DataFrame:
    """Partition by ``column``, evening out partition sizes when adaptive execution is enabled.

    Without it, as in a stateful stream, Spark ignores the hint, so ``repartition`` is used instead.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", column)
    return df.repartition(column)


def explode_range(
    df: DataFrame, name: str, start: str, end: str, chunk_size: int = 4096
) -> DataFrame:
    """Explode each row into one row per integer ``name`` from ``start`` to ``end``, inclusive.

    Both bounds are SQL expressions. Long ranges are shuffled in chunks, so no single array or task
    has to hold an entire range.
    """
    chunks = df.withColumn(
        "_from", F.expr(f"explode(sequence({start}, {end}, {chunk_size}))")
    )
    return (
        chunks.repartition(
            settings.shuffle_partitions(df.sparkSession), *chunks.columns
        )
        .withColumn(
            name,
            F.expr(f"explode(sequence(_from, least(_from + {chunk_size - 1}, {end})))"),
        )
        .drop("_from")
    )


def shipped(function: Callable) -> Callable:
    """Pickle the function's module by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def map_chunks(
    df: DataFrame, function: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``function`` to each partition in bounded-size chunks, regardless of partition size."""
    chunk_rows = settings.rows_per_task(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered_rows += batch.num_rows
            if n_buffered_rows >= chunk_rows:
                yield from function(pa.Table.from_batches(buffer)).to_batches()
                buffer, n_buffered_rows = [], 0
        if n_buffered_rows:
            yield from function(pa.Table.from_batches(buffer)).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_ranges(
    df: DataFrame,
    n_partitions: int,
    order: Sequence[ColumnOrName],
    function: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Range-partition by a unique ``order`` and apply ``function`` to each whole partition."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffer := list(batches):
            yield from function(pa.Table.from_batches(buffer)).to_batches()

    return df.repartitionByRange(max(n_partitions, 1), *order).mapInArrow(
        process_partition, schema
    )
