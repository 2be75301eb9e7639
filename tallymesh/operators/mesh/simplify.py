"""Mesh simplification by vertex clustering (Rossignac and Borrel, 1993).

Whether a triangle is retained depends only on the grid cells of its vertices. Triangles are
therefore filtered first, and only the retained ones are joined to the merged vertices.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymesh.operators.mesh.topology import valid_triangles, with_positions
from tallymesh.plans.joins import HotKeys
from tallymesh.plans.scratch import materialize, release

_TRIANGLE_COLUMNS = ("tri_id", "figure_id", "paint")
_CELL_KEYS = ("figure_id", "cell_x", "cell_y")


class CoarseMesh(NamedTuple):
    """Simplified mesh, stored as a triangle table and a vertex table.

    ``triangles`` has columns ``tri_id, figure_id, paint, a, b, c`` with ``a < b < c``, and
    ``vertices`` has ``figure_id, vertex_id, x, y``. A vertex shared by two figures may be merged
    differently in each, so the vertex key includes ``figure_id``.
    """

    triangles: DataFrame
    vertices: DataFrame

    def placed(self) -> DataFrame:
        """Return the triangles with their vertex coordinates ``xa, ya, xb, yb, xc, yc``."""
        with_coords = with_positions(
            self.triangles, self.vertices, within=["figure_id"]
        )
        coord_aliases = (
            f"{axis}{n} AS {axis}{corner}"
            for n, corner in zip("123", "abc")
            for axis in "xy"
        )
        return with_coords.selectExpr(*_TRIANGLE_COLUMNS, *"abc", *coord_aliases)


def simplify_mesh(mesh: DataFrame, vertices: DataFrame, spacing: int = 8) -> CoarseMesh:
    """Merge each figure's vertices by grid cell and drop the triangles that collapse.

    A merged vertex takes the minimum ID and mean position of its cluster. Triangles with the same
    three merged vertices are deduplicated, keeping the smallest ``tri_id``. Invalid triangles and
    those with a missing vertex position are ignored. A null ``figure_id`` is a separate figure.
    """
    if spacing < 1:
        raise ValueError("The grid spacing must be at least 1.")
    triangles = valid_triangles(mesh).select(*_TRIANGLE_COLUMNS, *"abc")
    with_coords = materialize(with_positions(triangles, vertices))
    retained = materialize(_retained_corners(with_coords, spacing))
    hot_keys = HotKeys.from_sample(retained, _CELL_KEYS)
    corners = materialize(
        hot_keys.join(
            retained,
            _merge_cell_vertices(with_coords, spacing),
            _CELL_KEYS,
            null_safe=True,
        )
    )
    release(with_coords, retained)
    vertex_ids = F.sort_array(F.collect_list("vertex_id"))
    return CoarseMesh(
        corners.groupBy(*_TRIANGLE_COLUMNS).agg(
            *(vertex_ids[i].alias(name) for i, name in enumerate("abc"))
        ),
        corners.select("figure_id", "vertex_id", "x", "y").distinct(),
    )


def _grid_cell(x: str, y: str, spacing: int) -> list[Column]:
    """Return the minimum coordinates of the grid cell containing a point."""
    return [
        (F.col(coord) - F.pmod(coord, spacing)).alias(name)
        for coord, name in zip((x, y), _CELL_KEYS[1:])
    ]


def _retained_corners(triangles: DataFrame, spacing: int) -> DataFrame:
    """Return three rows per retained triangle, one for each corner's grid cell."""
    cells = F.array(*(F.struct(*_grid_cell(f"x{n}", f"y{n}", spacing)) for n in "123"))
    return (
        triangles.withColumn("cells", F.sort_array(cells))
        .filter("cells[0] <> cells[1] AND cells[1] <> cells[2]")
        .groupBy("figure_id", "cells")
        .agg(
            F.min("tri_id").alias("tri_id"), F.min_by("paint", "tri_id").alias("paint")
        )
        .select(*_TRIANGLE_COLUMNS, F.inline("cells"))
    )


def _merge_cell_vertices(triangles: DataFrame, spacing: int) -> DataFrame:
    """Return one merged vertex per figure and grid cell, counting each distinct vertex once."""
    vertices = triangles.selectExpr(
        "figure_id", "stack(3, a, x1, y1, b, x2, y2, c, x3, y3) AS (vertex_id, x, y)"
    ).distinct()
    return vertices.groupBy("figure_id", *_grid_cell("x", "y", spacing)).agg(
        F.min("vertex_id").alias("vertex_id"),
        F.avg("x").alias("x"),
        F.avg("y").alias("y"),
    )
