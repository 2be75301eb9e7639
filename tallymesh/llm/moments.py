"""Compute the mean and covariance of a vector column in two scans, without shuffling vectors.

The first scan computes the sums and the second the outer products of the centred vectors. Each task
emits only partial aggregates, whose size depends only on the number of dimensions.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymesh.llm.texts import use_small_batches

# Caps the covariance matrix and the broadcast projection at 128 MB each.
MAX_DIMENSIONS = 4096
# Caps the size of a task's dense matrix, even when many short vectors are padded to a large width.
_MAX_CHUNK_ENTRIES = 1 << 20

BIG_INTEGER_TYPE = pa.decimal128(38, 0)


class QuantizationGrid(NamedTuple):
    """Quantizes each entry to the integer ``floor(steps * entry) + offset``.

    Quantized sums are exact, so the mean is bit-identical under any partitioning. An entry too
    large to quantize into 64 bits is treated as non-finite.
    """

    steps: int
    offset: int = 0


class Moments(NamedTuple):
    """The sums, mean and population covariance (divisor ``n``) of ``n`` vectors."""

    n: int
    totals: list[int] | list[float]
    mean: np.ndarray
    covariance: np.ndarray


class Vectors:
    """The input vectors whose entries are all finite. ``usable`` is their mask over the input."""

    def __init__(self, list_array: pa.ListArray, grid: QuantizationGrid | None):
        lengths = list_array.value_lengths().to_numpy()
        entries = (
            list_array.flatten()
            .to_numpy(zero_copy_only=False)
            .astype(np.float64, copy=False)
        )
        invalid_idx = np.flatnonzero(
            ~(np.abs(entries) < (2.0**62 / grid.steps if grid else np.inf))
        )
        self.usable = np.ones(len(list_array), bool)
        if len(invalid_idx):
            self.usable[np.searchsorted(np.cumsum(lengths), invalid_idx, "right")] = (
                False
            )
            entries = entries[np.repeat(self.usable, lengths)]
        if grid:
            entries = np.floor(grid.steps * entries).astype(np.int64) + grid.offset
        self.lengths = lengths[self.usable]
        self._entries = entries

    def less(self, origin: np.ndarray) -> np.ndarray:
        """Subtract ``origin`` from each vector, truncating or zero-padding rows to its length."""
        lengths = self.lengths
        entries = self._entries
        width = len(origin)
        if (lengths == width).all():
            return entries.reshape(len(lengths), width) - origin
        rows = np.repeat(np.arange(len(lengths)), lengths)
        columns = np.arange(len(entries)) - (np.cumsum(lengths) - lengths)[rows]
        in_bounds = columns < width
        matrix = np.zeros((len(lengths), width), np.result_type(entries, origin))
        matrix[rows[in_bounds], columns[in_bounds]] = (
            entries[in_bounds] - origin[columns[in_bounds]]
        )
        return matrix


def iter_vector_chunks(
    list_array: pa.ListArray, grid: QuantizationGrid | None, width: int
) -> Iterator[Vectors]:
    """Split non-null vectors into chunks whose dense matrices of this ``width`` stay small."""
    step = _MAX_CHUNK_ENTRIES // max(width, 1)
    return (
        Vectors(list_array.slice(start, step), grid)
        for start in range(0, len(list_array) or 1, step)
    )


def vector_moments(
    df: DataFrame, column: str, grid: QuantizationGrid | None = None
) -> Moments:
    """Compute the moments of a vector column, optionally after quantizing it to ``grid``.

    Null vectors and vectors with a null or non-finite entry are skipped. Duplicate rows are counted
    each time. Vectors shorter than the longest, including empty ones, have their missing dimensions
    imputed with the mean.
    """
    use_small_batches(df.sparkSession)
    vectors = df.select(column).filter(F.col(column).isNotNull())
    n, counts, totals = _sum_by_dimension(vectors, grid)
    if len(totals) > MAX_DIMENSIONS:
        raise ValueError(f"Vectors may have at most {MAX_DIMENSIONS} dimensions.")
    mean = np.array([total / count for total, count in zip(totals, counts)], float)
    products = _scatter_matrix(vectors, grid, mean) / max(n, 1)
    # The average of the centred vectors is the rounding error of the mean, so correct for it.
    mean_error = products[-1, :-1]
    covariance = products[:-1, :-1] - np.outer(mean_error, mean_error)
    if not np.isfinite(covariance).all():
        raise OverflowError("The vectors' covariance is beyond double precision.")
    return Moments(n, totals, mean if grid else mean + mean_error, covariance)


def _sum_by_dimension(
    vectors: DataFrame, grid: QuantizationGrid | None
) -> tuple[int, list[int], list]:
    """Return the number of vectors, and the count and sum of the entries in each dimension."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Dimension 0 counts every vector, and the last counts only those over MAX_DIMENSIONS.
        length_counts = np.zeros(MAX_DIMENSIONS + 2, np.int64)
        totals = np.zeros(len(length_counts), object if grid else float)
        for batch in batches:
            width = min(
                int(batch[0].value_lengths().to_numpy().max(initial=0)), MAX_DIMENSIONS
            )
            for chunk in iter_vector_chunks(batch[0], grid, width):
                np.add.at(
                    length_counts, np.minimum(chunk.lengths, MAX_DIMENSIONS + 1), 1
                )
                matrix = chunk.less(np.zeros(width, np.int64))
                totals[1 : width + 1] += (
                    _exact_sums(matrix) if grid else matrix.sum(axis=0)
                )
        counts = np.cumsum(length_counts[::-1])[::-1]
        dimensions = np.flatnonzero(counts)
        sums = pa.array(
            totals[dimensions].tolist(), BIG_INTEGER_TYPE if grid else pa.float64()
        )
        yield pa.record_batch(
            {"dimension": dimensions, "n": counts[dimensions], "total": sums}
        )

    sql_type, python_type = ("DECIMAL(38, 0)", int) if grid else ("DOUBLE", float)
    partial_sums = vectors.mapInArrow(
        sum_partition, f"dimension BIGINT, n BIGINT, total {sql_type}"
    )
    rows = sorted(
        partial_sums.groupBy("dimension").agg(F.sum("n"), F.sum("total")).collect()
    )
    _, counts, totals = zip(*rows or [(0, 0, 0)])
    return counts[0], list(counts[1:]), list(map(python_type, totals[1:]))


def _exact_sums(matrix: np.ndarray) -> np.ndarray:
    """Return column sums as Python ints, adding the 32-bit halves separately to avoid overflow."""
    high, low = (
        half.sum(axis=0).astype(object) for half in (matrix >> 32, matrix & 0xFFFFFFFF)
    )
    return (high << 32) + low


def _scatter_matrix(
    vectors: DataFrame, grid: QuantizationGrid | None, mean: np.ndarray
) -> np.ndarray:
    """Sum the outer products of all centred vectors, each augmented with a trailing 1.

    Each task emits only its upper triangle, row by row. Rows are shuffled and summed as a stream.
    """
    size = len(mean) + 1
    schema = "row BIGINT, products ARRAY<DOUBLE>"

    def to_batches(rows: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        row_ids = list(rows)
        step = _MAX_CHUNK_ENTRIES // size
        for start in range(0, len(row_ids), step):
            batch_ids = row_ids[start : start + step]
            yield pa.record_batch(
                {"row": batch_ids, "products": [rows[row] for row in batch_ids]}
            )

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size))
        for batch in batches:
            for chunk in iter_vector_chunks(batch[0], grid, size):
                centred = np.column_stack(
                    [chunk.less(mean), np.ones(len(chunk.lengths))]
                )
                sums += centred.T @ centred
        return to_batches(
            {row: sums[row, row:] for row in range(size) if sums[row].any()}
        )

    def sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for row, products in zip(batch[0].to_pylist(), batch[1]):
                sums[row] = sums.get(row, 0) + products.values.to_numpy()
        return to_batches(sums)

    summed = (
        vectors.mapInArrow(sum_outer_products, schema)
        .repartition("row")
        .mapInArrow(sum_rows, schema)
    )
    rows, products = summed.toArrow().columns
    upper = np.zeros((size, size))
    for row, row_products in zip(rows.to_pylist(), products):
        upper[row, row:] = row_products.values.to_numpy()
    return upper + np.triu(upper, 1).T
