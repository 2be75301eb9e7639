"""DuckDB reference SQL for the mesh queries that have a unique expected result."""

VALID_TRIANGLES = "SELECT * FROM mesh WHERE a <> b AND b <> c AND a <> c"

_SIDES = f"""
SELECT *, unnest([list_sort([a, b]), list_sort([b, c]), list_sort([a, c])]) AS side
FROM ({VALID_TRIANGLES})
"""

_NEIGHBORS = f"""
SELECT DISTINCT x.tri_id, y.tri_id AS other, x.paint = y.paint AS same_paint
FROM ({_SIDES}) x JOIN ({_SIDES}) y USING (side) WHERE x.tri_id <> y.tri_id
"""


def _reachability_sql(adjacency_sql: str) -> str:
    """Build SQL for each triangle's minimum reachable ID and the length of a path from that ID."""
    return f"""
    WITH RECURSIVE links AS MATERIALIZED ({adjacency_sql}),
    reach(tri_id, smallest, steps) USING KEY (tri_id) AS (
        SELECT tri_id, tri_id, 0 FROM ({VALID_TRIANGLES})
        UNION ALL
        SELECT links.other, min(reach.smallest), arg_min(reach.steps, reach.smallest) + 1
        FROM reach JOIN links USING (tri_id) JOIN recurring.reach known ON known.tri_id = other
        WHERE reach.smallest < known.smallest GROUP BY links.other)
    FROM reach
    """


ADJACENT_TRIANGLES = (
    f"SELECT tri_id AS t1, other AS t2 FROM ({_NEIGHBORS}) WHERE t1 < t2"
)

FIGURE_QUALITY = f"""
WITH placed AS (SELECT vertex_id FROM mesh_vertices WHERE x IS NOT NULL AND y IS NOT NULL),
triangles AS ({VALID_TRIANGLES}),
side_sizes AS (SELECT figure_id, side, count(*) AS size FROM ({_SIDES}) GROUP BY ALL)
SELECT id AS figure_id, n_rows,
       n_rows - (SELECT count(*) FROM triangles WHERE figure_id IS NOT DISTINCT FROM id)
           AS n_invalid,
       (SELECT count(*) - count(DISTINCT list_sort([a, b, c])) FROM triangles
        WHERE figure_id IS NOT DISTINCT FROM id) AS n_copies,
       (SELECT count(*) FROM triangles WHERE figure_id IS NOT DISTINCT FROM id
        AND NOT (a IN (FROM placed) AND b IN (FROM placed) AND c IN (FROM placed))) AS n_unplaced,
       (SELECT count(*) FROM side_sizes WHERE figure_id IS NOT DISTINCT FROM id AND size = 1)
           AS n_border_sides,
       (SELECT count(*) FROM side_sizes WHERE figure_id IS NOT DISTINCT FROM id AND size > 2)
           AS n_crowded_sides
FROM (SELECT figure_id AS id, count(*) AS n_rows FROM mesh GROUP BY ALL)
"""

PAINT_CLASHES = f"""
SELECT *, n_unpainted = 0 AND n_clashing = 0 AS proper
FROM (SELECT figure_id, count(*) AS n_triangles, count(*) - count(paint) AS n_unpainted,
             count(*) FILTER (tri_id IN (SELECT tri_id FROM ({_NEIGHBORS}) WHERE same_paint))
                 AS n_clashing,
             count(DISTINCT paint) AS n_colors
      FROM ({VALID_TRIANGLES}) GROUP BY figure_id)
"""

PLACED_TRIANGLES = f"""
SELECT tri_id, figure_id, paint, p.x AS x1, p.y AS y1, q.x AS x2, q.y AS y2, r.x AS x3, r.y AS y3
FROM ({VALID_TRIANGLES}) JOIN mesh_vertices p ON p.vertex_id = a
JOIN mesh_vertices q ON q.vertex_id = b JOIN mesh_vertices r ON r.vertex_id = c
WHERE p.x + p.y + q.x + q.y + r.x + r.y IS NOT NULL
"""

PAINTED_AREAS = f"""
SELECT figure_id, paint, count(*) AS n, sum(area) AS total_area, avg(area) AS mean_area
FROM (SELECT *, abs(x1 * (y2 - y3) + x2 * (y3 - y1) + x3 * (y1 - y2)) / 2 AS area
      FROM ({PLACED_TRIANGLES}))
GROUP BY ALL
"""

PAINT_REGIONS = f"""
SELECT smallest AS region_id, paint, count(DISTINCT tri_id) AS n_triangles,
       count(*) FILTER (n_on_side = 1) AS n_outline_sides
FROM (SELECT *, count(*) OVER (PARTITION BY smallest, side) AS n_on_side
      FROM ({_reachability_sql(f"FROM ({_NEIGHBORS}) WHERE same_paint")}) JOIN ({_SIDES}) USING (tri_id)
      WHERE paint IS NOT NULL)
GROUP BY ALL
"""

CHESSBOARD_COLORS = f"""
WITH patches AS MATERIALIZED ({_reachability_sql(_NEIGHBORS)}),
clashing AS (SELECT x.smallest
             FROM ({_NEIGHBORS}) JOIN patches x USING (tri_id) JOIN patches y ON y.tri_id = other
             WHERE x.steps % 2 = y.steps % 2)
SELECT * EXCLUDE (steps), if(two_colorable, steps % 2, NULL)::INT AS color
FROM (SELECT tri_id, smallest AS patch_id, smallest NOT IN (FROM clashing) AS two_colorable, steps
      FROM patches)
"""

COARSE_TRIANGLES = f"""
WITH corners AS (
    SELECT * FROM (SELECT *, unnest([a, b, c]) AS vertex_id FROM ({VALID_TRIANGLES}))
    JOIN mesh_vertices USING (vertex_id) WHERE x IS NOT NULL AND y IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY tri_id) = 3),
merged AS (
    SELECT figure_id, vertex_id, struct_pack(
        id := min(vertex_id) OVER cell, x := avg(x) OVER cell, y := avg(y) OVER cell) AS vertex
    FROM (SELECT DISTINCT figure_id, vertex_id, x, y FROM corners)
    WINDOW cell AS (PARTITION BY figure_id, floor(x / 8), floor(y / 8))),
survivors AS (
    SELECT tri_id, c.figure_id, paint, list(vertex ORDER BY vertex.id) AS v
    FROM corners c JOIN merged m
        ON c.vertex_id = m.vertex_id AND c.figure_id IS NOT DISTINCT FROM m.figure_id
    GROUP BY ALL HAVING count(DISTINCT vertex.id) = 3)
SELECT tri_id, figure_id, paint, v[1].id AS a, v[2].id AS b, v[3].id AS c,
       v[1].x AS xa, v[1].y AS ya, v[2].x AS xb, v[2].y AS yb, v[3].x AS xc, v[3].y AS yc
FROM survivors QUALIFY tri_id = min(tri_id) OVER (PARTITION BY figure_id, a, b, c)
"""
