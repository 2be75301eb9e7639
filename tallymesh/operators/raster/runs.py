"""Scanline rasterization of triangles into horizontal runs of cells.

A triangle covers a cell if the cell's centre is inside it or on one of its left edges, so
triangles that tile an area cover each cell exactly once. Run endpoints are computed analytically,
so the cost of a sliver is proportional to its height rather than its bounding box area.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymesh.functions import geometry
from tallymesh.operators.mesh.coloring import color_triangles
from tallymesh.operators.mesh.topology import with_positions
from tallymesh.plans.tasks import explode_range

# Triangles are shuffled in bands of this many scanlines to spread large ones across tasks.
_BAND_ROWS = 32


def defect_reason() -> Column:
    """Return the reason a shape covers no cells at any resolution, or null if it is valid."""
    area = geometry.twice_area()
    return F.when(area.isNull(), "null_coordinate").when(area == 0, "zero_area")


def valid_shapes(shapes: DataFrame) -> DataFrame:
    """Keep shapes with non-zero area and order their vertices from top to bottom."""
    return shapes.filter(geometry.twice_area() > 0).withColumns(
        geometry.corners_top_down()
    )


def covered_runs(shapes: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns``, ``x_from`` and ``x_to`` for each shape and scanline ``y`` it covers."""
    crossing_a, crossing_b = geometry.side_crossings("y")
    triangles = valid_shapes(shapes).select(*columns, *geometry.COORDINATES)
    return (
        explode_range(triangles, "y", "y1", "y3 - 1", _BAND_ROWS)
        .select(*columns, "y", crossing_a.alias("one"), crossing_b.alias("other"))
        .filter("one <> other")
        .selectExpr(
            "*", "least(one, other) AS x_from", "greatest(one, other) - 1 AS x_to"
        )
        .drop("one", "other")
    )


def mesh_color_and_render(mesh: DataFrame, vertices: DataFrame) -> DataFrame:
    """Colour a mesh so that neighbours differ, then rasterize positioned triangles into runs."""
    colored = color_triangles(mesh.select("tri_id", "figure_id", "a", "b", "c"))
    runs = covered_runs(
        with_positions(colored, vertices), "tri_id", "figure_id", "color"
    )
    return runs.select("tri_id", "figure_id", "y", "x_from", "x_to", "color")
