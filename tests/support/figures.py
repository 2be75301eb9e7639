"""Builders for triangle meshes of known topology, each represented as a list of vertex triples."""

import itertools
import random

Corners = tuple[int, int, int]


def strip(n: int) -> list[Corners]:
    """Return a triangle strip in which each triangle is adjacent to the next."""
    return [(i, i + 1, i + 2) for i in range(n)]


def wheel(n: int, centre: int = -1) -> list[Corners]:
    """Return a closed triangle fan around one vertex, which is 2-colourable if ``n`` is even."""
    return [(centre, i, (i + 1) % n) for i in range(n)]


def bipyramid(n: int) -> list[Corners]:
    """Return a closed mesh in which every triangle has three neighbours."""
    return wheel(n) + wheel(n, centre=-2)


def tetrahedron() -> list[Corners]:
    """Return four mutually adjacent triangles."""
    return list(itertools.combinations(range(4), 3))


def book(n: int) -> list[Corners]:
    """Return ``n`` triangles that all share one edge."""
    return [(-2, -1, i) for i in range(n)]


def triangulated_grid(width: int, height: int, seed: int = 0) -> list[Corners]:
    """Return a grid of squares, each split along a random diagonal."""
    rng, triangles = random.Random(seed), []
    for x, y in itertools.product(range(width), range(height)):
        p, q, r, s = (x + dx + (y + dy) * (width + 1) for dy in (0, 1) for dx in (0, 1))
        triangles += rng.choice([[(p, q, r), (q, r, s)], [(p, q, s), (p, r, s)]])
    return triangles


def mesh_rows(*meshes: list[Corners], scattered: bool = False) -> list[tuple]:
    """Return ``tri_id, figure_id, a, b, c`` rows for disjoint meshes.

    Triangle ids are consecutive, or randomly sampled if ``scattered`` is set.
    """
    triangles = [
        (figure_id, *(vertex + 10_000 * figure_id for vertex in vertices))
        for figure_id, mesh in enumerate(meshes)
        for vertices in mesh
    ]
    ids = range(-5, len(triangles))
    if scattered:
        ids = random.Random(1).sample(range(-(2**40), 2**40), len(triangles))
    return [(tri_id, *triangle) for tri_id, triangle in zip(ids, triangles)]
