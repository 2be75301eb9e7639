"""DuckDB reference SQL for the raster queries, using brute-force per-cell and pairwise checks."""

_SIDES = ((1, 2), (2, 3), (3, 1))


def _with_winding(relation: str) -> str:
    return f"""
    SELECT *, sign((x2 - x1) * (y3 - y1) - (x3 - x1) * (y2 - y1)) AS winding
    FROM {relation} WHERE winding <> 0
    """


def covered_cells(relation: str) -> str:
    """Build SQL for one row per shape and covered cell, testing every cell in the bounding box."""
    inside_predicate = " AND ".join(f"""[winding * ((x{j} - x{i}) * (2 * (y - y{i}) + 1)
                        - (y{j} - y{i}) * (2 * (x - x{i}) + 1)),
             winding * (y{i} - y{j})] > [0, 0]""" for i, j in _SIDES)
    return f"""
    FROM (SELECT *, unnest(range(least(x1, x2, x3), greatest(x1, x2, x3))) AS x
          FROM (SELECT *, unnest(range(least(y1, y2, y3), greatest(y1, y2, y3))) AS y
                FROM ({_with_winding(relation)})))
    WHERE {inside_predicate}
    """


def _has_separating_edge(alias: str, other_alias: str) -> str:
    """Build a SQL predicate for the separating axis test between two triangles.

    It is true if all vertices of `other_alias` lie on or outside the line through one edge of
    `alias`.
    """
    return " OR ".join(
        " AND ".join(
            f"""{alias}.winding * (({alias}.x{j} - {alias}.x{i}) * ({other_alias}.y{k} - {alias}.y{i})
                - ({alias}.y{j} - {alias}.y{i}) * ({other_alias}.x{k} - {alias}.x{i})) <= 0"""
            for k in (1, 2, 3)
        )
        for i, j in _SIDES
    )


PAINTED_CELLS = f"""
SELECT x, y, tri_id, color FROM ({covered_cells("shapes")})
QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY tri_id DESC) = 1
"""

SHAPE_VISIBILITY = f"""
SELECT tri_id, coalesce(covered, 0) AS n_covered, coalesce(visible, 0) AS n_visible,
       n_covered > 0 AND n_visible = 0 AS hidden
FROM shapes
LEFT JOIN (SELECT tri_id, count(*) AS covered FROM ({covered_cells("shapes")}) GROUP BY ALL)
    USING (tri_id)
LEFT JOIN (SELECT tri_id, count(*) AS visible FROM ({PAINTED_CELLS}) GROUP BY ALL) USING (tri_id)
"""

TILE_PYRAMID = f"""
SELECT tile_size, tile_x, tile_y, sum(n)::BIGINT AS n_cells,
       first(color ORDER BY color IS NULL, n DESC, color) AS color
FROM (SELECT tile_size, floor(x / tile_size)::BIGINT AS tile_x,
             floor(y / tile_size)::BIGINT AS tile_y, color, count(*) AS n
      FROM (SELECT *, unnest([4, 16, 64, 256]) AS tile_size FROM ({PAINTED_CELLS})) GROUP BY ALL)
GROUP BY tile_size, tile_x, tile_y
"""

OVERLAPPING_SHAPES = f"""
WITH boxed AS MATERIALIZED (
    SELECT *, least(x1, x2, x3) AS x_low, greatest(x1, x2, x3) AS x_high,
           least(y1, y2, y3) AS y_low, greatest(y1, y2, y3) AS y_high
    FROM ({_with_winding("shapes")}))
SELECT p.tri_id AS t1, q.tri_id AS t2, p.color = q.color AS same_color
FROM boxed p JOIN boxed q
  ON p.x_low < q.x_high AND q.x_low < p.x_high AND p.y_low < q.y_high AND q.y_low < p.y_high
WHERE p.tri_id < q.tri_id AND NOT ({_has_separating_edge("p", "q")} OR {_has_separating_edge("q", "p")})
"""
