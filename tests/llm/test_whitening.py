"""Test the eigensolver and whitening against NumPy's decompositions."""

import math
import pickle

import numpy as np
import pyarrow as pa
import pytest

from tallymesh.llm.moments import (
    MAX_DIMENSIONS,
    QuantizationGrid,
    Vectors,
    iter_vector_chunks,
    vector_moments,
)
from tallymesh.llm.queries import whitened_embeddings
from tallymesh.llm.spectral import leading_eigenpairs, polar_factor
from tallymesh.llm.whitening import (
    exact_squared_deviations,
    fit_whitening,
    identity_error,
    load_whitening,
    save_whitening,
    whiten,
)
from tallymesh.sources.filesystem import FileSystem
from tests.llm.corpora import plan
from tests.support.failures import stopped_at
from tests.support.rows import assert_same_rows, create_df, to_tuples

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, WHITENED STRING, entry STRING"
SPECTRA = {
    "even": np.linspace(-1, 2, 41),
    "graded": 10.0 ** -np.arange(30),
    "repeated": np.repeat([5.0, 1, 0], 11),
    "clustered": 1 + 1e-13 * np.arange(25),
    "one outlier": np.append(np.ones(40), 1e9),
    "rank one": np.append(np.zeros(20), 1e200),
    "zero": np.zeros(5),
    "single": np.array([3.0]),
}


def matrix_with_eigenvalues(values):
    basis = np.linalg.qr(np.random.default_rng(12).normal(size=(len(values),) * 2)).Q
    matrix = basis * values @ basis.T
    return (matrix + matrix.T) / 2


def brute_force(matrix, n_components):
    """Return the whitened rows (up to each column's sign) and the explained variance ratios."""
    centred = matrix - matrix.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(matrix))
    leading = np.argsort(-values)[:n_components]
    return (
        centred @ vectors[:, leading] / np.sqrt(values[leading]),
        values[leading] / values.sum(),
    )


def assert_equal_up_to_sign(actual, expected):
    signs = np.sign((actual * expected).sum(axis=0))
    np.testing.assert_allclose(actual * signs, expected, atol=1e-6)


def test_polar_factor_equals_sign_of_ill_conditioned_matrix():
    values = np.array([-3, -1e-7, 2e-7, 0.5, 40])
    factor = polar_factor(matrix_with_eigenvalues(values))
    np.testing.assert_allclose(
        factor, matrix_with_eigenvalues(np.sign(values)), atol=1e-6
    )
    np.testing.assert_allclose(factor @ factor, np.eye(5), atol=1e-14)


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("count", [3, 100])
def test_eigenpairs_of_edge_case_spectra(name, count):
    matrix = matrix_with_eigenvalues(SPECTRA[name])
    scale = np.abs(SPECTRA[name]).max()
    values, vectors = leading_eigenpairs(matrix, count)
    np.testing.assert_allclose(
        values, np.sort(SPECTRA[name])[::-1][:count], atol=1e-13 * scale
    )
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-12 * scale)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_handles_small_integer_matrices_where_shifts_equal_eigenvalues():
    rng = np.random.default_rng(0)
    for size in rng.integers(2, 8, 500):
        matrix = np.triu(rng.integers(0, 2, (size, size))).astype(float)
        matrix += np.triu(matrix, 1).T
        expected = np.linalg.eigvalsh(matrix)[::-1]
        np.testing.assert_allclose(
            leading_eigenpairs(matrix, 3)[0], expected[:3], atol=1e-13
        )


def test_whitens_correlated_vectors_with_large_mean_and_duplicates(cramped):
    rng = np.random.default_rng(1)
    matrix = 1e7 + rng.normal(size=(900, 12)) @ rng.normal(size=(12, 12))
    matrix[::3] = matrix[0]
    vectors = create_df(cramped, VECTORS_SCHEMA, enumerate(matrix.tolist()))
    model = fit_whitening(vectors.repartition(5), n_components=7)
    result = whiten(vectors, model)
    assert "Exchange" not in plan(result)
    rows = sorted(to_tuples(result.select("vec_id", "whitened")))
    expected, explained = brute_force(matrix, 7)
    assert_equal_up_to_sign(np.array([whitened for _, whitened in rows]), expected)
    assert model.explained == pytest.approx(explained)
    assert (
        identity_error(result, model)
        < 1e-9
        < identity_error(result.filter("vec_id > 9"), model)
    )


def test_drops_invalid_vectors_and_pads_short_vectors_with_mean(spark):
    valid_rows = [
        (1, [1.0, 5.0]),
        (1, [1.0, 5.0]),
        (None, [4.0]),
        (4, []),
        (5, [2.0, 5.0]),
        (6, []),
    ]
    invalid_embeddings = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    vectors = create_df(
        spark, VECTORS_SCHEMA, [*valid_rows, *enumerate(invalid_embeddings, 10)]
    )
    model = fit_whitening(vectors)
    result = whiten(vectors, model)
    assert_same_rows(
        result.selectExpr("vec_id", "whitened[0]", "whitened[1]"),
        [
            (vec_id, value, 0.0)
            for (vec_id, _), value in zip(valid_rows, [-1.0, -1.0, 2.0, 0.0, 0.0, 0.0])
        ],
    )
    assert model.explained.tolist() == [1, 0] and identity_error(result, model) < 1e-12
    longer_result = whiten(
        create_df(spark, VECTORS_SCHEMA, [(7, [3.0, 9.0, 9.0])]), model
    )
    assert longer_result.first().whitened == pytest.approx([1, 0])


@pytest.mark.parametrize("embeddings", [[], [[]], [[0.1, 0.7]], [[0.1, 0.7]] * 999])
def test_zero_variance_vectors_whiten_to_zero(spark, embeddings):
    vectors = create_df(spark, VECTORS_SCHEMA, enumerate(embeddings))
    model = fit_whitening(vectors)
    result = whiten(vectors, model)
    assert [row.whitened for row in result.collect()] == [
        [0] * len(vector) for vector in embeddings
    ]
    assert not model.explained.any() and identity_error(result, model) == 0


def test_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="dimensions"):
        fit_whitening(
            create_df(
                spark, VECTORS_SCHEMA, [(1, []), (2, [1.0] * (MAX_DIMENSIONS + 1))]
            )
        )


@pytest.mark.parametrize("n", [1, 3_000_000, 10**12])
@pytest.mark.parametrize("spread", [1, 1e7, 1e15])
def test_deviations_are_exact_for_any_number_of_vectors(n, spread):
    rng = np.random.default_rng(2)
    embeddings = [
        (spread * rng.uniform(-1, 1, length)).tolist() for length in (6, 6, 3, 0, 9)
    ]
    totals = [
        int(n * 1024 * spread * fraction) + 5 for fraction in rng.uniform(-1, 1, 6)
    ]
    expected = [
        sum(
            (n * (math.floor(1024 * entry) + 7) - total) ** 2
            for entry, total in zip(vector, totals)
        )
        for vector in embeddings
    ]
    actual = exact_squared_deviations(
        Vectors(pa.array(embeddings), QuantizationGrid(1024, 7)), n, totals
    )
    assert actual.to_pylist() == [
        value if value < 10**38 else None for value in expected
    ]


def test_quantized_sums_are_exact_beyond_64_bits(cramped):
    embeddings = [[2.0**51 + i, -(2.0**51) - 3 * i] for i in range(300)]
    vectors = create_df(
        cramped, VECTORS_SCHEMA, enumerate([*embeddings, [2.0**52, 0.0], [None], None])
    )
    moments = vector_moments(
        vectors.repartition(4), "embedding", QuantizationGrid(1024, 1)
    )
    assert moments.totals == [
        sum(1024 * int(entry) + 1 for entry in column) for column in zip(*embeddings)
    ]
    assert moments.n == 300 and moments.totals[0] > 2**64


def test_reports_deviation_that_overflows_64_bits(spark, tmp_path):
    entries = {1: -1e7, 2: 1.0, 3: 1e7}
    rows = [
        *((vec_id, [entry]) for vec_id, entry in entries.items()),
        (4, None),
        (5, [math.nan]),
    ]
    create_df(spark, VECTORS_SCHEMA, rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected = {
        vec_id: (1024 * (3 * int(entry) - 1)) ** 2 for vec_id, entry in entries.items()
    }
    assert_same_rows(
        whitened_embeddings(spark, str(tmp_path)).select(
            "vec_id", "deviation", "wide_deviation"
        ),
        [(1, None, expected[1]), (2, expected[2], expected[2]), (3, None, expected[3])],
    )


def test_chunk_memory_is_bounded_with_skewed_vector_lengths():
    embeddings = pa.array([[1.0]] * 3000 + [[2.0] * MAX_DIMENSIONS])
    chunks = iter_vector_chunks(embeddings, None, MAX_DIMENSIONS)
    matrices = [chunk.less(np.zeros(MAX_DIMENSIONS)) for chunk in chunks]
    assert max(matrix.nbytes for matrix in matrices) <= 8 << 20
    assert sum(matrix.sum() for matrix in matrices) == 3000 + 2 * MAX_DIMENSIONS


def test_executors_can_deserialize_broadcast_without_this_package(spark, monkeypatch):
    vectors = create_df(spark, VECTORS_SCHEMA, [(1, [1.0]), (2, [2.0])])
    model = fit_whitening(vectors, grid=QuantizationGrid(4))
    broadcast_values = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda v: broadcast_values.append(v) or broadcast(v),
    )
    whiten(vectors, model)
    assert broadcast_values and b"tallymesh" not in pickle.dumps(broadcast_values)


@pytest.mark.parametrize(
    ("n", "grid"), [(40, None), (40, QuantizationGrid(1024, 2**61)), (0, None)]
)
def test_loaded_model_matches_fitted_model_on_new_vectors(spark, tmp_path, n, grid):
    rng = np.random.default_rng(3)
    train_df, test_df = (
        create_df(
            spark, VECTORS_SCHEMA, enumerate(rng.normal(0, 1e4, (size, 5)).tolist())
        )
        for size in (n, 6)
    )
    model = fit_whitening(train_df, 3, grid)
    save_whitening(spark, model, str(tmp_path / "model"))
    loaded = load_whitening(spark, str(tmp_path / "model"))
    assert loaded.moments.totals == model.moments.totals and loaded.grid == grid
    assert loaded.explained.tolist() == model.explained.tolist()
    assert loaded.components.tolist() == model.components.tolist()
    for actual, expected in zip(
        *(whiten(test_df, m).collect() for m in (loaded, model)), strict=True
    ):
        assert actual.whitened == pytest.approx(expected.whitened, abs=1e-12)
        assert not grid or actual.deviation == expected.deviation


def test_partially_saved_model_fails_to_load_and_save_can_be_retried(spark, tmp_path):
    model = fit_whitening(create_df(spark, VECTORS_SCHEMA, [(1, [1.0]), (2, [3.0])]))
    path = f"{tmp_path}/m"
    with stopped_at(FileSystem, "create_text"):
        save_whitening(spark, model, path)
    with pytest.raises(FileNotFoundError):
        load_whitening(spark, path)
    save_whitening(spark, model, path)
    assert load_whitening(spark, path).moments.mean.tolist() == [2.0]
