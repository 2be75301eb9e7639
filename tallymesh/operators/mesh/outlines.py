"""Dissolve triangles with the same paint into polygons, represented by their boundary rings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymesh.functions.geometry import z_order
from tallymesh.operators.graph.rings import decompose_into_rings
from tallymesh.operators.mesh.topology import valid_triangles, with_positions
from tallymesh.plans.joins import materialize_with_hot_keys
from tallymesh.plans.scratch import materialize, release

_GROUP_KEYS = ("figure_id", "paint")
_SIDE_COLUMNS = ("a", "b", "xa", "ya", "xb", "yb")


def mesh_polygon_export(mesh: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the boundary sides ``a < b`` of each figure and paint, grouped into rings.

    Each row has the side's endpoint coordinates, ``ring_id`` and ``place``. A side is on the
    boundary if it belongs to an odd number of the group's triangles, so holes also produce rings.
    A ring never repeats a vertex, and ``place`` is the side's 1-based index in traversal order.
    Triangles with the same vertices are deduplicated, and those with a missing vertex position are
    dropped. A null figure or paint is treated as a regular group key.
    """
    sides = materialize(_outline_sides(mesh, vertices))
    # Assign each vertex a separate node ID for every group whose boundary includes it.
    nodes, hot_keys = materialize_with_hot_keys(
        sides.selectExpr(*_GROUP_KEYS, "stack(2, a, b) AS vertex")
        .groupBy(*_GROUP_KEYS, "vertex")
        .count()
        .withColumn("node", F.monotonically_increasing_id()),
        [*_GROUP_KEYS, "vertex"],
        "count",
    )
    edges = sides
    for endpoint in "ab":
        node_ids = nodes.drop("count").toDF(*_GROUP_KEYS, endpoint, f"node_{endpoint}")
        edges = hot_keys.join(edges, node_ids, [*_GROUP_KEYS, endpoint], null_safe=True)
    edges = materialize(edges.withColumn("edge", F.monotonically_increasing_id()))
    release(sides, nodes)
    locality_keys = (
        F.struct(*_GROUP_KEYS, z_order(f"x{end}", f"y{end}").alias("z")) for end in "ab"
    )
    graph = edges.select("edge", "node_a", "node_b", *locality_keys)
    graph = graph.toDF("edge", "a", "b", "near_a", "near_b")
    ring_edges = edges.join(decompose_into_rings(graph), "edge")
    return ring_edges.select(
        *_GROUP_KEYS, *_SIDE_COLUMNS, F.col("ring").alias("ring_id"), "place"
    )


def _outline_sides(mesh: DataFrame, vertices: DataFrame) -> DataFrame:
    median_vertex = "greatest(least(a, b), least(greatest(a, b), c)) AS b"
    sorted_vertices = "least(a, b, c) AS a", median_vertex, "greatest(a, b, c) AS c"
    triangles = materialize(
        valid_triangles(mesh).selectExpr(*_GROUP_KEYS, *sorted_vertices).distinct()
    )
    stack_args = "a, b, x1, y1, x2, y2, a, c, x1, y1, x3, y3, b, c, x2, y2, x3, y3"
    return (
        with_positions(triangles, vertices)
        .selectExpr(
            *_GROUP_KEYS, f"stack(3, {stack_args}) AS ({', '.join(_SIDE_COLUMNS)})"
        )
        .groupBy(*_GROUP_KEYS, *_SIDE_COLUMNS)
        .count()
        .filter("count % 2 = 1")
        .drop("count")
    )
