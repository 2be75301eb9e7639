"""In-memory Delaunay triangulation by incremental insertion (Bowyer, 1981; Watson, 1981).

All predicates use exact integer arithmetic. For four cocircular points, the diagonal through the
smallest point is chosen. This tie-break does not depend on other points, so all tasks agree.
"""

import random
from collections.abc import Sequence

from tallymesh.plans.tasks import shipped

Point = tuple[int, int]

# The third vertex of the ghost triangle outside each side of the convex hull.
_GHOST_VERTEX = -1


def orientation(p: Point, q: Point, r: Point) -> int:
    """Return twice the signed area of a triangle, which is positive if it is positively oriented."""
    return (q[0] - p[0]) * (r[1] - p[1]) - (r[0] - p[0]) * (q[1] - p[1])


@shipped
def delaunay_triangles(points: Sequence[Point]) -> list[tuple[int, int, int]]:
    """Return the Delaunay triangles of distinct points as index triples.

    Each triangle is positively oriented and starts at its smallest point. Runs fastest when the
    input order preserves spatial locality.
    """
    # Biased randomized insertion order: increasingly dense random subsets avoid worst-case inputs.
    expovariate = random.Random(0).expovariate
    order = sorted(range(len(points)), key=lambda _: -int(expovariate(1.5)))
    first_two = order[:2]
    third = next(
        (
            i
            for i in order[2:]
            if orientation(*(points[j] for j in first_two), points[i])
        ),
        None,
    )
    if third is None:
        return []
    a, b = (
        first_two
        if orientation(*(points[j] for j in first_two), points[third]) > 0
        else first_two[::-1]
    )
    # Maps each directed side to the third vertex of its triangle.
    apex: dict[tuple[int, int], int] = {}
    for u, v, w in (
        (a, b, third),
        (b, a, _GHOST_VERTEX),
        (third, b, _GHOST_VERTEX),
        (a, third, _GHOST_VERTEX),
    ):
        apex[u, v], apex[v, w], apex[w, u] = w, u, v
    for new_idx in order[2:]:
        if new_idx != third:
            a, b = _insert_point(
                points,
                apex,
                new_idx,
                *_locate_point(points, apex, points[new_idx], a, b),
            )
    return [
        (u, v, w)
        for (u, v), w in apex.items()
        if _GHOST_VERTEX not in (u, v, w) and points[v] > points[u] < points[w]
    ]


def _locate_point(
    points: Sequence[Point], apex: dict, point: Point, u: int, v: int
) -> tuple[int, int]:
    """Walk from ``(u, v)`` to a side of the point's containing triangle, or a visible hull side."""
    if apex[u, v] == _GHOST_VERTEX:
        u, v = v, u
    if orientation(points[u], points[v], point) < 0:
        u, v = v, u
    while (w := apex[u, v]) != _GHOST_VERTEX:
        if orientation(points[v], points[w], point) < 0:
            u = w
        elif orientation(points[w], points[u], point) < 0:
            v = w
        else:
            break
    return u, v


def _insert_point(
    points: Sequence[Point], apex: dict, new_idx: int, u: int, v: int
) -> tuple[int, int]:
    """Retriangulate a new point's cavity as a fan around it, and return one of the fan's sides."""
    w = apex.pop((u, v))
    del apex[v, w], apex[w, u]
    stack = [(u, v), (v, w), (w, u)]
    cavity_boundary = []
    while stack:
        u, v = stack.pop()
        w = apex[v, u]
        if _in_circumcircle(points, new_idx, v, u, w):
            del apex[v, u], apex[u, w], apex[w, v]
            stack += (u, w), (w, v)
        else:
            cavity_boundary.append((u, v))
    for u, v in cavity_boundary:
        apex[u, v], apex[v, new_idx], apex[new_idx, u] = new_idx, u, v
    return new_idx, max(u, v)


def _in_circumcircle(
    points: Sequence[Point], new_idx: int, u: int, v: int, w: int
) -> bool:
    """Return whether a point is in a triangle's circumcircle (a half-plane for ghost triangles)."""
    point = points[new_idx]
    if _GHOST_VERTEX in (u, v, w):
        u, v = (
            (u, v) if w == _GHOST_VERTEX else (v, w) if u == _GHOST_VERTEX else (w, u)
        )
        area = orientation(points[u], points[v], point)
        return area > 0 if area else (points[u] < point) == (point < points[v])
    (x, y), a, b, c = point, points[u], points[v], points[w]
    ax = a[0] - x
    ay = a[1] - y
    bx = b[0] - x
    by = b[1] - y
    cx = c[0] - x
    cy = c[1] - y
    determinant = (
        (ax * ax + ay * ay) * (bx * cy - cx * by)
        + (bx * bx + by * by) * (cx * ay - ax * cy)
        + (cx * cx + cy * cy) * (ax * by - bx * ay)
    )
    if determinant:
        return determinant > 0
    smallest, *opposite_side = min((a, b, c), (b, c, a), (c, a, b))
    return point < smallest or orientation(*opposite_side, point) < 0
