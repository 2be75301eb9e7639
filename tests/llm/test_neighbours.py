"""Test nearest-neighbour search against a brute-force search."""

import math

import numpy as np
import pytest

from tallymesh.llm.kmeans_tree import KMeansTree
from tallymesh.llm.neighbours import VectorIndex, nearest_neighbours
from tests.support.rows import assert_same_rows, create_df, to_tuples

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, leaf STRING, score STRING"


def table(spark, matrix):
    return create_df(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))


def brute_force(matrix, query_ids, k):
    matrix = matrix.astype(np.float32).astype(float)
    for query in query_ids:
        distances = np.sqrt(np.square(matrix - matrix[query]).sum(axis=1))
        order = [
            i
            for i in np.argsort(distances, kind="stable")[: k + 1].tolist()
            if i != query
        ]
        yield from (
            (query, rank, i, float(distances[i])) for rank, i in enumerate(order[:k], 1)
        )


def recall(actual, expected):
    expected = {(query, neighbour) for query, _, neighbour, _ in expected}
    return len(
        {(query, neighbour) for query, _, neighbour, _ in actual} & expected
    ) / len(expected)


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    matrix = np.random.default_rng(0).normal(size=(2000, 5))
    tree = KMeansTree.fit(matrix, branching=4, leaf_size=20)
    for bins, leaf in zip(tree.best_bins(matrix[:30]), tree.assign(matrix[:30])):
        order, distances = zip(*bins)
        assert order[0] == leaf and sorted(order) == list(range(len(tree.leaves)))
        assert list(distances) == sorted(distances)


@pytest.mark.parametrize(("spread", "most_visited"), [(10, 0.2), (0, 1)])
def test_calibration_visits_only_enough_leaves_for_target_recall(
    spark, spread, most_visited
):
    rng = np.random.default_rng(1)
    matrix = spread * rng.choice(rng.normal(size=(40, 24)), 4000) + rng.normal(
        size=(4000, 24)
    )
    vectors = table(spark, matrix)
    index = VectorIndex.build(vectors, 10, max_sample=3000)
    queries = vectors.filter("vec_id % 10 = 0")
    visits = index.calibrate(queries, 0.95, max_probes=100)
    n_leaves = index.rows.select("page", "leaf").distinct().count()
    assert index.rows.count() == 4000 and visits[-1] <= most_visited * n_leaves
    actual = to_tuples(index.search(queries, visits))
    assert len(actual) == 4000
    assert recall(actual, brute_force(matrix, range(0, 4000, 10), 10)) >= 0.93


def test_tree_deepens_and_query_cost_less_than_doubles_with_8x_rows(spark):
    depths, comparison_counts = [], []
    for n_rows in (8000, 64_000):
        rng = np.random.default_rng(7)
        centres = 3 * rng.normal(size=(n_rows // 100, 12))
        matrix = rng.choice(centres, n_rows) + rng.normal(size=(n_rows, 12))
        vectors = table(spark, matrix)
        step = n_rows // 400
        index = VectorIndex.build(vectors, 10, max_sample=1024)
        queries = vectors.filter(f"vec_id % {step} = 0")
        visits = index.calibrate(queries, 0.92, max_probes=200)
        actual = to_tuples(index.search(queries, visits))
        assert recall(actual, brute_force(matrix, range(0, n_rows, step), 10)) >= 0.9
        assert index.rows.groupBy("page").count().filter("count > 1024").isEmpty()
        depths.append(len(index.levels))
        comparison_counts.append(
            index.visited_leaves(queries, visits).groupBy().sum("size").first()[0]
        )
    assert depths[0] < depths[1] and comparison_counts[1] < 2 * comparison_counts[0]


def test_exhaustive_search_is_exact_with_ties_and_duplicate_vectors(cramped):
    matrix = 1e6 + np.random.default_rng(2).integers(0, 4, size=(600, 5))
    matrix[::3] = matrix[0]
    vectors = table(cramped, matrix)
    index = VectorIndex.build(vectors, 5, max_sample=100, leaf_size=8)
    actual = index.search(
        vectors.filter("vec_id % 4 = 0"), [math.inf] * len(index.levels)
    )
    assert_same_rows(actual, brute_force(matrix, range(0, 600, 4), 5))


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [3.0, 0.0]),
        (2, [0.0, 4.0]),
        (2, [0.0, 4.0]),
        (2, [9.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    other_dim_rows = [(3, [1.0, 1.0, 1.0]), (4, [1.0, 1.0, 3.0]), (5, [7.0])]
    vectors = create_df(
        spark, VECTORS_SCHEMA, [*rows, *other_dim_rows, *enumerate(invalid_vectors, 10)]
    )
    assert_same_rows(
        nearest_neighbours(vectors, vectors),
        [(1, 1, 2, 5.0), (2, 1, 1, 5.0), (3, 1, 4, 2.0), (4, 1, 3, 2.0)],
    )


@pytest.mark.parametrize("queried", ["true", "false"])
def test_single_vector_has_no_neighbours(spark, queried):
    vectors = create_df(spark, VECTORS_SCHEMA, [(1, [1.0])])
    assert nearest_neighbours(vectors, vectors.filter(queried)).isEmpty()
