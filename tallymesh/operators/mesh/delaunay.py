"""Exact distributed Delaunay triangulation.

Each pass range-partitions the open (unfinished) points along a Z-order curve and triangulates each
partition in one task. A triangle is final if its circumcircle lies within the partition's range,
since no other task has a point there. A point is finished once final triangles surround it. The
remaining points lie along partition boundaries and carry their final triangles into the next pass,
which shifts the curve to move the boundaries. That pass uses the carried triangles to detect and
discard new triangles that overlap finished regions.
"""

import logging
import math
import random
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymesh import settings
from tallymesh.functions.geometry import Z_ORIGIN, z_order
from tallymesh.operators.mesh.coloring import color_triangles
from tallymesh.operators.mesh.insertion import Point, delaunay_triangles, orientation
from tallymesh.plans.scratch import measure, release
from tallymesh.plans.tasks import map_ranges, shipped

CORNERS = ("xa", "ya", "xb", "yb", "xc", "yc")

# When sizing tasks, one point costs as much as this many ordinary rows.
_ROWS_PER_POINT = 8
_MIN_TASK_POINTS = 256
# If a pass leaves more than this fraction of its points open, the next pass uses larger tasks.
_MAX_REMAINING_RATIO = 0.7
# `final` holds the other two vertices of each final triangle at an open point, as four coordinates.
# `found` holds the same for triangles finalized in this pass, stored at their smallest vertex.
_PASS_SCHEMA = "x BIGINT, y BIGINT, is_open BOOLEAN, final ARRAY<BIGINT>, found ARRAY<ARRAY<BIGINT>>"

_log = logging.getLogger(__name__)


class _CurveBounds(NamedTuple):
    """The bounding box of all points, and the offset a pass applies before Z-ordering them."""

    left: int
    right: int
    top: int
    bottom: int
    dx: int = 0
    dy: int = 0

    def place(self, x: float, y: float) -> int:
        """Return the :func:`z_order` index of a position, clamped to the box and then offset."""
        x = math.floor(min(max(x, self.left), self.right)) + self.dx + Z_ORIGIN
        y = math.floor(min(max(y, self.top), self.bottom)) + self.dy + Z_ORIGIN
        return 2 * int(f"{x:b}", 4) + int(f"{y:b}", 4)


def triangulate(points: DataFrame) -> DataFrame:
    """Return the Delaunay triangles of points ``x, y`` as ``CORNERS``, ordered by x and then y.

    Cocircular points on an empty circle are all connected to the smallest of them. Points are
    deduplicated, and those with a null coordinate are dropped. Collinear input produces no rows.
    """
    spark = points.sparkSession
    points, metrics = measure(
        points.selectExpr("bigint(x)", "bigint(y)").dropna().distinct(),
        n=F.count("*"),
        **dict(
            zip(_CurveBounds._fields, [F.min("x"), F.max("x"), F.min("y"), F.max("y")])
        ),
    )
    bounds = _CurveBounds(*(metrics[name] or 0 for name in _CurveBounds._fields[:4]))
    if max(map(abs, bounds)) >= Z_ORIGIN // 2:
        raise ValueError(f"Coordinates must lie within {Z_ORIGIN // 2} of the origin.")
    points_per_task = min(
        settings.rows_per_task(spark) // _ROWS_PER_POINT,
        math.ceil(metrics.n / settings.shuffle_partitions(spark)),
    )
    points_per_task = max(points_per_task, _MIN_TASK_POINTS)
    n_open = metrics.n
    materialized = [points]
    points = points.withColumn("final", F.array().cast("array<bigint>"))
    rng = random.Random(0)
    while n_open or len(materialized) == 1:
        dx, dy = (rng.randrange(Z_ORIGIN // 2) for _ in range(2))
        n_tasks = math.ceil(n_open / points_per_task)
        triangulate_partition = partial(
            _triangulate_range, bounds._replace(dx=dx, dy=dy), n_tasks == 1
        )
        z_indexed = points.withColumn(
            "place", z_order(F.col("x") + dx, F.col("y") + dy)
        )
        pass_result = map_ranges(
            z_indexed, n_tasks, ["place"], triangulate_partition, _PASS_SCHEMA
        )
        pass_result, metrics = measure(pass_result, n=F.count_if("is_open"))
        _log.info("%d tasks leave %d of %d points open", n_tasks, metrics.n, n_open)
        if metrics.n > _MAX_REMAINING_RATIO * n_open:
            points_per_task *= 2
        points_per_task = max(
            points_per_task, settings.rows_per_task(spark) // _ROWS_PER_POINT
        )
        points = pass_result.filter("is_open").select("x", "y", "final")
        n_open = metrics.n
        materialized.append(pass_result)
    release(materialized.pop(0))
    triangles = reduce(DataFrame.union, materialized).select(
        "x", "y", F.explode("found").alias("others")
    )
    return triangles.select("x", "y", *(F.col("others")[i] for i in range(4))).toDF(
        *CORNERS
    )


def triangulate_and_color(points: DataFrame) -> DataFrame:
    """Run :func:`triangulate` and add a ``color`` from 0 to 3 that differs between neighbours."""
    vertex_id_exprs = (
        f"shiftleft(x{corner}, 32) + y{corner} AS {corner}" for corner in "abc"
    )
    mesh = triangulate(points).selectExpr(
        "monotonically_increasing_id() AS tri_id", *vertex_id_exprs, "*"
    )
    mesh, metrics = measure(mesh, n=F.count("*"))
    return color_triangles(mesh, n_valid=metrics.n).select(*CORNERS, "color")


@shipped
def _triangulate_range(plane: _CurveBounds, has_all: bool, rows: pa.Table) -> pa.Table:
    """Triangulate one Z-order range and return its points with their final triangles."""
    rows = rows.sort_by("place")
    z_min = rows["place"][0].as_py()
    z_max = rows["place"][-1].as_py()
    points = list(zip(rows["x"].to_pylist(), rows["y"].to_pylist()))
    previous_fans = [
        list(zip(zip(coords[0::4], coords[1::4]), zip(coords[2::4], coords[3::4])))
        for coords in rows["final"].to_pylist()
    ]
    fans = [list(fan) for fan in previous_fans]
    new_triangles = [[] for _ in points]
    for i, j, k in delaunay_triangles(points):
        a, b, c = points[i], points[j], points[k]
        vertex_idx, next_vertex = min(
            (i, b), (j, c), (k, a), key=lambda pair: len(previous_fans[pair[0]])
        )
        vertex = points[vertex_idx]
        if any(
            orientation(vertex, q, next_vertex)
            >= 0
            > orientation(vertex, r, next_vertex)
            for q, r in previous_fans[vertex_idx]
        ):
            continue
        x, y, radius = _circumcircle(a, b, c)
        if has_all or (
            z_min <= plane.place(x - radius, y - radius)
            and plane.place(x + radius, y + radius) <= z_max
        ):
            new_triangles[i].append([*min(b, c), *max(b, c)])
            for vertex_idx, opposite_side in (i, (b, c)), (j, (c, a)), (k, (a, b)):
                fans[vertex_idx].append(opposite_side)
    is_open = [not (has_all or _is_closed_fan(fan)) for fan in fans]
    open_fan_coords = [
        [v for q, r in fan if still_open for v in q + r]
        for fan, still_open in zip(fans, is_open)
    ]
    coords_type = pa.list_(pa.int64())
    columns = (
        is_open,
        pa.array(open_fan_coords, coords_type),
        pa.array(new_triangles, pa.list_(coords_type)),
    )
    return pa.table(
        [rows["x"], rows["y"], *columns], ["x", "y", "is_open", "final", "found"]
    )


def _is_closed_fan(triangles: list[tuple[Point, Point]]) -> bool:
    """Return whether a point's triangles, each given by its other two vertices, surround it."""
    return bool(triangles) and {q for q, _ in triangles} == {r for _, r in triangles}


def _circumcircle(a: Point, b: Point, c: Point) -> tuple[float, float, float]:
    """Return the circumcentre and circumradius, with the radius padded against rounding error."""
    bx = b[0] - a[0]
    by = b[1] - a[1]
    cx = c[0] - a[0]
    cy = c[1] - a[1]
    ab_squared = bx * bx + by * by
    ac_squared = cx * cx + cy * cy
    denominator = 2 * (bx * cy - cx * by)
    x = (cy * ab_squared - by * ac_squared) / denominator
    y = (bx * ac_squared - cx * ab_squared) / denominator
    return a[0] + x, a[1] + y, math.hypot(x, y) * (1 + 1e-12) + 1e-3
