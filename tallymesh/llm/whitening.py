"""PCA whitening: rotate embeddings onto their principal axes and scale each to unit variance.

Two scans compute the covariance matrix, whose size depends only on the dimension. Its eigenvectors
are found by polar decompositions. The projection is broadcast, so no vector is ever shuffled.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymesh.llm.frames import with_struct_fields
from tallymesh.llm.moments import (
    MAX_DIMENSIONS,
    BIG_INTEGER_TYPE,
    QuantizationGrid,
    Moments,
    Vectors,
    iter_vector_chunks,
    vector_moments,
)
from tallymesh.llm.spectral import EPSILON, leading_eigenpairs
from tallymesh.llm.texts import use_small_batches
from tallymesh.sources.filesystem import FileSystem, replacing

_MODEL_SCHEMA = (
    "dimension BIGINT, mean DOUBLE, covariance ARRAY<DOUBLE>, loadings ARRAY<DOUBLE>"
)
# Spark's readers skip files whose names start with an underscore.
_SUMMARY_FILE = "_whitening.json"


class WhiteningModel(NamedTuple):
    """A covariance matrix's leading unit eigenvectors, as columns, and the variance along each."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray
    grid: QuantizationGrid | None = None

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is 0."""
        return self.variances / (np.trace(self.moments.covariance) or 1.0)


def fit_whitening(
    vectors: DataFrame,
    n_components: int = MAX_DIMENSIONS,
    grid: QuantizationGrid | None = None,
) -> WhiteningModel:
    """Fit a model on ``embedding``, keeping ``n_components`` or one per dimension if that is fewer.

    Null vectors and vectors with a null or non-finite entry are skipped. Duplicate rows are each
    counted. Vectors shorter than the longest, including empty ones, have their missing dimensions
    imputed with the mean. Variances within rounding error of 0 are set to 0. An input with no
    vectors yields no components. With a ``grid``, the model is fitted on the quantized vectors.
    """
    moments = vector_moments(vectors, "embedding", grid)
    variances, components = leading_eigenpairs(moments.covariance, n_components)
    error_scale = np.trace(moments.covariance) + EPSILON * np.square(moments.mean).sum()
    is_significant = variances > 16 * len(moments.mean) * EPSILON * error_scale
    return WhiteningModel(
        moments, np.where(is_significant, variances, 0.0), components, grid
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save a model, so that queries and new vectors can be projected into the same space.

    The output is a Parquet table with one row per dimension. The summary file is written last, so
    a partially written model cannot be loaded. Existing content at ``path`` is moved aside.
    """
    moments = model.moments
    list_type = pa.list_(pa.float64())
    columns = {
        "dimension": np.arange(len(moments.mean)),
        "mean": moments.mean,
        "covariance": pa.array(list(moments.covariance), list_type),
        "loadings": pa.array(list(model.components), list_type),
    }
    summary = dict(
        n=moments.n,
        totals=moments.totals,
        variances=model.variances.tolist(),
        grid=model.grid,
    )
    with replacing(spark, path) as output_dir:
        spark.createDataFrame(pa.table(columns), _MODEL_SCHEMA).write.parquet(
            output_dir, mode="append"
        )
        FileSystem(spark, output_dir).create_text(
            f"{output_dir}/{_SUMMARY_FILE}", json.dumps(summary)
        )


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model saved by :func:`save_whitening`, with no loss of precision."""
    filesystem = FileSystem(spark, path)
    if not filesystem.exists(f"{path}/{_SUMMARY_FILE}"):
        raise FileNotFoundError(f"{path} holds no finished whitening model.")
    summary = json.loads(filesystem.read_text(f"{path}/{_SUMMARY_FILE}"))
    table = (
        spark.read.schema(_MODEL_SCHEMA).parquet(path).toArrow().sort_by("dimension")
    )
    n_dims = len(summary["totals"])
    variances = np.array(summary["variances"], float)

    def read_matrix(column: str, width: int) -> np.ndarray:
        return (
            table[column].combine_chunks().flatten().to_numpy().reshape(n_dims, width)
        )

    mean = table["mean"].to_numpy()
    covariance = read_matrix("covariance", n_dims)
    moments = Moments(summary["n"], summary["totals"], mean, covariance)
    grid = summary["grid"] and QuantizationGrid(*summary["grid"])
    return WhiteningModel(
        moments, variances, read_matrix("loadings", len(variances)), grid
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add the projected ``embedding`` as ``whitened``, dropping rows that a fit would skip.

    The coordinate on a zero-variance component is 0. Entries beyond the model's dimensions are
    ignored. Ids are not used, so null and duplicate ids pass through.

    A model with a grid also adds ``deviation``, the squared distance from the mean times the
    square of the training count ``n``. It is an exact integer, or null if it exceeds 38 digits.
    The new columns replace any existing ones with the same names.
    """
    spark = vectors.sparkSession
    stddevs = np.sqrt(model.variances)
    grid = model.grid
    projection = model.components / np.where(stddevs > 0, stddevs, np.inf)
    moments = model.moments
    broadcast_model = spark.sparkContext.broadcast(
        (projection, moments.mean, moments.n, moments.totals)
    )

    def whiten_chunk(chunk: Vectors) -> pa.Array:
        matrix, mean, n, totals = broadcast_model.value
        offsets = matrix.shape[1] * np.arange(len(chunk.lengths) + 1, dtype=np.int32)
        coordinates = (chunk.less(mean) @ matrix).ravel()
        fields = {"whitened": pa.ListArray.from_arrays(offsets, coordinates)}
        if grid:
            fields["deviation"] = exact_squared_deviations(chunk, n, totals)
        indices = pa.array(np.cumsum(chunk.usable) - 1, mask=~chunk.usable)
        return pa.StructArray.from_arrays(list(fields.values()), list(fields)).take(
            indices
        )

    def project(embeddings: pa.Array) -> pa.Array:
        chunks = iter_vector_chunks(
            embeddings, grid, width=len(broadcast_model.value[0])
        )
        return pa.concat_arrays([whiten_chunk(chunk) for chunk in chunks])

    use_small_batches(spark)
    output_fields = "whitened: ARRAY<DOUBLE>" + (
        ", deviation: DECIMAL(38, 0)" if grid else ""
    )
    output_struct = F.arrow_udf(
        project, f"STRUCT<{output_fields}>"
    ).asNondeterministic()("embedding")
    projected = with_struct_fields(
        vectors.filter(F.col("embedding").isNotNull()), output_struct
    )
    return projected.filter(F.col("whitened").isNotNull())


def exact_squared_deviations(
    points: Vectors, n: int, totals: Sequence[int]
) -> pa.Array:
    """Sum ``(n * x - total) ** 2`` over the dimensions present in each quantized point ``x``.

    With ``total = n * quotient + remainder`` and ``y = x - quotient``, each term equals
    ``(n * y - remainder) ** 2``. The sums of ``y * y`` and ``y * remainder`` are small, so only a
    few operations per point need arbitrary-precision integers.
    """
    quotients = np.array([total // n for total in totals], np.int64)
    remainders = np.array([total % n for total in totals], object)
    centered = points.less(quotients)
    max_abs = int(np.abs(centered).max(initial=0))
    if len(totals) * max_abs * max(max_abs, n) >= 1 << 63:
        centered = centered.astype(object)
    squared_norms = (centered * centered).sum(axis=1).astype(object)
    cross_terms = (centered @ remainders.astype(centered.dtype)).astype(object)
    constant_terms = np.cumsum(np.insert(remainders * remainders, 0, 0))[
        np.minimum(points.lengths, len(totals))
    ]
    deviations = n * n * squared_norms - 2 * n * cross_terms + constant_terms
    return pa.array(
        np.where(deviations < 10**38, deviations, None).tolist(), BIG_INTEGER_TYPE
    )


def identity_error(whitened: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute error of the ``whitened`` covariance against the identity matrix.

    Zero-variance components are compared with 0 instead of 1.
    """
    moments = vector_moments(whitened, "whitened")
    if not moments.n:
        return 0.0
    return float(
        np.abs(moments.covariance - np.diag(model.variances > 0)).max(initial=0)
    )
