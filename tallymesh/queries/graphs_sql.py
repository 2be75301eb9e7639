"""DuckDB reference SQL for the graph queries that have a unique expected result."""

EDGES = """
SELECT least(src, dst) AS a, greatest(src, dst) AS b, min(color) AS color,
       min(added_at) AS added_at
FROM graph_edges WHERE src <> dst GROUP BY ALL
"""

DEGREES = f"""
SELECT id, count(*) AS degree FROM (SELECT unnest([a, b]) AS id FROM ({EDGES})) GROUP BY ALL
"""

DESCRIBED_TRIANGLES = f"""
WITH edges AS ({EDGES})
SELECT x.a, x.b, y.b AS c, [x.color, y.color, z.color] AS colors,
       greatest(x.added_at, y.added_at, z.added_at) AS closed_at
FROM edges x JOIN edges y ON x.b = y.a JOIN edges z ON z.a = x.a AND z.b = y.b
"""

TRIANGLES = f"SELECT a, b, c FROM ({DESCRIBED_TRIANGLES})"

CORNER_COLOR_COUNTS = f"""
SELECT a, b, c, count(DISTINCT color)::INT AS n_colors
FROM (SELECT *, unnest([a, b, c]) AS id FROM ({TRIANGLES}))
JOIN (SELECT id, min(color) AS color FROM vertex_colors GROUP BY id) USING (id)
GROUP BY a, b, c HAVING count(color) = 3
"""

SIDE_COLOR_COUNTS = f"""
SELECT a, b, c, list_unique(colors)::INT AS n_colors
FROM ({DESCRIBED_TRIANGLES}) WHERE list_count(colors) = 3
"""

VERTEX_CLUSTERING = f"""
SELECT id, degree, count(corner) AS n_triangles,
       if(degree = 1, 0, count(corner) / (degree * (degree - 1) / 2)) AS clustering
FROM ({DEGREES}) LEFT JOIN (SELECT unnest([a, b, c]) AS corner FROM ({TRIANGLES})) ON corner = id
GROUP BY id, degree
"""

EDGE_SUPPORTS = f"""
SELECT a, b, count(side) AS n_triangles
FROM ({EDGES})
LEFT JOIN (SELECT unnest([[a, b], [a, c], [b, c]]) AS side FROM ({TRIANGLES})) ON side = [a, b]
GROUP BY a, b
"""

TRIPLES_BY_RED_SIDES = f"""
WITH degrees AS ({DEGREES}),
thirds AS (SELECT n_triangles AS to_both, x.degree + y.degree - 2 - 2 * n_triangles AS to_one
           FROM ({EDGE_SUPPORTS}) JOIN degrees x ON x.id = a JOIN degrees y ON y.id = b),
sums AS (SELECT (SELECT count(*)::HUGEINT FROM degrees) AS v, count(*) AS n_edges,
                coalesce(sum(to_both), 0) AS to_both, coalesce(sum(to_one), 0) AS to_one
         FROM thirds),
census AS (SELECT v, n_edges * (v - 2) - to_both - to_one AS one, to_one // 2 AS two,
                  to_both // 3 AS three
           FROM sums)
SELECT unnest([0, 1, 2, 3]) AS n_red,
       unnest([v * (v - 1) * (v - 2) // 6 - one - two - three, one, two, three])::DECIMAL(38, 0)
           AS n_triangles
FROM census
"""

CORE_EDGES = f"""
WITH RECURSIVE peeling(step, corners, side, n_before) AS (
    SELECT 0, [a, b, c], unnest([[a, b], [a, c], [b, c]]), NULL::BIGINT FROM ({TRIANGLES})
    UNION ALL
    SELECT step + 1, corners, side, n_now
    FROM (SELECT *, count(*) OVER (PARTITION BY side) AS support, count(*) OVER () AS n_now
          FROM peeling)
    WHERE n_now IS DISTINCT FROM n_before
    QUALIFY min(support) OVER (PARTITION BY corners) >= 2)
SELECT side[1] AS a, side[2] AS b, count(*) AS support
FROM (FROM peeling QUALIFY count(*) OVER (PARTITION BY step) = n_before) GROUP BY ALL
"""
