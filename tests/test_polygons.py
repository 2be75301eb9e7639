"""Check ring decomposition and triangulation invariants on inputs that span many partitions."""

import itertools
import math
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymesh.operators.graph.rings import decompose_into_rings
from tallymesh.operators.mesh.delaunay import triangulate
from tallymesh.operators.mesh.insertion import delaunay_triangles
from tallymesh.operators.mesh.outlines import mesh_polygon_export
from tallymesh.settings import ROWS_PER_TASK
from tests.support import figures
from tests.support.properties import (
    assert_delaunay,
    assert_valid_rings,
    is_delaunay_triangle,
)
from tests.support.rows import assert_same_rows, create_df, to_tuples
from tests.support.scratch import scratch_writes
from tests.support.sessions import session_with_config

EDGES_SCHEMA = "edge BIGINT, a BIGINT, b BIGINT, near_a BIGINT, near_b BIGINT"
POINTS_SCHEMA = "x BIGINT, y BIGINT"


def check_rings_and_count_levels(spark, edges, rows_per_task):
    """Validate a graph's ring decomposition and return the number of levels it required."""
    session = session_with_config(spark, {ROWS_PER_TASK: str(rows_per_task)})
    edges_df = create_df(
        session, EDGES_SCHEMA, [(i, *edge, *edge) for i, edge in enumerate(edges)]
    )
    with scratch_writes() as tables:
        rows = to_tuples(decompose_into_rings(edges_df))
    assert sorted(edge_id for edge_id, _, _ in rows) == list(range(len(edges)))
    assert_valid_rings(
        (ring_id, position, *edges[edge_id]) for edge_id, ring_id, position in rows
    )
    return sum("fused" in table.columns for table in tables)


def test_long_ring_chained_rings_and_rings_sharing_a_vertex_take_few_levels(spark):
    rng = Random(1)
    edges = [(i, (i + 1) % 1300) for i in range(1300)]
    for v in range(7000, 7200, 2):
        edges += [*itertools.combinations([v, v + 1, v + 2], 2)]
        edges += [*itertools.combinations([0, v + 3000, v + 3001], 2)]
    assert (
        3
        <= check_rings_and_count_levels(
            spark, [rng.sample(edge, 2) for edge in edges], 30
        )
        <= 4
    )


def test_ring_decomposition_terminates_on_random_graph_without_locality(spark):
    rng, edges = Random(2), set()
    for _ in range(3):
        cycle = rng.sample(range(150), 150)
        edges ^= {tuple(sorted(edge)) for edge in zip(cycle, cycle[1:] + cycle[:1])}
    check_rings_and_count_levels(spark, sorted(edges), 60)


def test_open_path_raises(spark):
    with pytest.raises(ValueError, match="odd degree"):
        check_rings_and_count_levels(spark, [(1, 2), (2, 3)], 60)


def test_hole_is_exported_as_separate_ring(spark):
    triangles = [
        triangle
        for i, triangle in enumerate(figures.triangulated_grid(3, 3))
        if i // 2 != 4
    ]
    mesh = create_df(spark, "mesh", figures.mesh_rows(triangles + triangles[:3]))
    vertices = create_df(
        spark, "mesh_vertices", [(v, v % 4, v // 4) for v in range(16)]
    )
    rings = mesh_polygon_export(mesh, vertices).groupBy("ring_id").max("place")
    assert_same_rows(rings.drop("ring_id"), [(12,), (4,)])


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-2, 2), st.integers(-2, 2)), unique=True, max_size=16
    ),
    st.sampled_from([1, 499_979]),
)
def test_delaunay_matches_brute_force_on_collinear_and_cocircular_points(points, scale):
    points = [(scale * x, scale * y) for x, y in points]
    result = [
        tuple(sorted(points[i] for i in triangle))
        for triangle in delaunay_triangles(points)
    ]
    triples = itertools.combinations(sorted(points), 3)
    assert sorted(result) == [
        triple for triple in triples if is_delaunay_triangle(points, *triple)
    ]


def test_triangulates_lattices_circles_clusters_and_outliers_across_partitions(spark):
    rng = Random(3)
    points = list(itertools.product(range(-30, 30), repeat=2))
    points += [(rng.randrange(2000), rng.randrange(2000)) for _ in range(5000)]
    points += [
        (round(rng.gauss(9e5, 20)), round(rng.gauss(-9e5, 20))) for _ in range(1500)
    ]
    circle = [(x, math.isqrt(1105**2 - x * x)) for x in range(-1105, 1106)]
    points += [
        (x - 5000, sign * y)
        for x, y in circle
        for sign in (1, -1)
        if x * x + y * y == 1105**2
    ]
    points += [(-(10**6), 10**6 - 7 * i) for i in range(300)]
    session = session_with_config(spark, {ROWS_PER_TASK: "8000"})
    with scratch_writes() as tables:
        rows = to_tuples(
            triangulate(
                create_df(session, POINTS_SCHEMA, [*points, *points[:99], (None, 1)])
            )
        )
    assert_delaunay(rows, set(points))
    rows_per_pass = [table.n_rows for table in tables if "is_open" in table.columns]
    assert 3 <= len(rows_per_pass) <= 6 and rows_per_pass[-1] <= len(points) / 5


def test_collinear_points_produce_no_triangles(cramped):
    assert triangulate(
        create_df(cramped, POINTS_SCHEMA, [(3 * i, -2 * i) for i in range(600)])
    ).isEmpty()
