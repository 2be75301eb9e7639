"""Brute-force property checks for queries that have more than one valid result.

Each check is named after its query, and takes the query's result rows and a function that runs SQL
against the same input tables.
"""

import bisect
import itertools
import math
import statistics
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from ipaddress import IPv4Address

import numpy as np
import pytest

from tallymesh.queries import graphs_sql, means_sql, meshes_sql, pairs_sql, pictures_sql
from tests.support.rows import assert_same_rows

SqlRunner = Callable[[str], list[tuple]]
Neighbors = Mapping[int, set[int]]


def group_by_key(pairs: Iterable[tuple]) -> dict:
    """Group ``(key, value)`` pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def graph_neighbors(edges: Iterable[Sequence]) -> Neighbors:
    """Build undirected adjacency sets from edge rows whose first two values are the endpoints."""
    neighbors = defaultdict(set)
    for a, b, *_ in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    return neighbors


def mesh_neighbors(triangles: Iterable[Sequence]) -> Neighbors:
    """Map each triangle to those it shares an edge with. Rows begin ``tri_id, figure_id, a, b, c``."""
    triangles_by_edge = group_by_key(
        (edge, row[0])
        for row in triangles
        for edge in itertools.combinations(sorted(row[2:5]), 2)
    )
    neighbors = defaultdict(set)
    for tri_ids in triangles_by_edge.values():
        for tri_id in tri_ids:
            neighbors[tri_id] |= set(tri_ids) - {tri_id}
    return neighbors


def find_connected_components(neighbors: Neighbors) -> list[set[int]]:
    """Find connected components by breadth-first search from each unvisited vertex."""
    components, visited = [], set()
    for start in neighbors:
        if start not in visited:
            component, frontier = {start}, {start}
            while (
                frontier := set().union(*(neighbors[vertex] for vertex in frontier))
                - component
            ):
                component |= frontier
            components.append(component)
            visited |= component
    return components


def assert_proper_coloring(
    rows: Sequence[Sequence], neighbors: Neighbors
) -> dict[int, int]:
    """Assert that ``(id, ..., color)`` rows form a proper coloring, and return the color by id."""
    colors = {row[0]: row[-1] for row in rows}
    assert len(rows) == len(colors) and colors.keys() == neighbors.keys()
    for vertex, color in colors.items():
        assert color >= 0 and all(
            colors[other] != color for other in neighbors[vertex]
        ), vertex
    return colors


def assert_first_fit_coloring(
    rows: Sequence[Sequence], neighbors: Neighbors, given: Iterable[int] = ()
) -> None:
    """Assert a proper coloring where each id not in ``given`` has neighbors of every smaller color."""
    colors = assert_proper_coloring(rows, neighbors)
    for vertex in colors.keys() - set(given):
        assert {colors[other] for other in neighbors[vertex]} >= set(
            range(colors[vertex])
        ), vertex


def reference_page_rank(edges: Sequence[tuple]) -> dict:
    """Compute PageRank over weighted edges by solving the linear system directly."""
    ids = sorted({endpoint for edge in edges for endpoint in edge[:2]})
    index = {vertex: i for i, vertex in enumerate(ids)}
    weights = np.zeros((len(ids), len(ids)))
    for src, dst, weight in edges:
        weights[index[dst], index[src]] = weight
    transitions = 0.85 * weights / np.maximum(weights.sum(axis=0), 1)
    scores = np.linalg.solve(np.eye(len(ids)) - transitions, np.ones(len(ids)))
    return dict(zip(ids, scores / scores.sum()))


def roc_auc(positives: Sequence[float], negatives: Sequence[float]) -> float:
    """Return the fraction of (positive, negative) pairs ranked correctly; ties count as half."""
    n_below, n_at_or_below = (
        np.searchsorted(np.sort(negatives), positives, s) for s in ("left", "right")
    )
    return (n_below + n_at_or_below).mean() / 2 / len(negatives)


def ip_rank(rows: list[tuple], sql: SqlRunner) -> None:
    expected = reference_page_rank(
        sql(f"FROM ({pairs_sql.FLOW_PAIR_COUNTS}) WHERE src_ip <> dst_ip")
    )
    assert len(rows) == len(expected)
    assert dict(rows) == pytest.approx(expected, rel=0.005)
    assert sum(score for _, score in rows) == pytest.approx(sum(expected.values()))


def approx_distinct_pairs(rows: list[tuple], sql: SqlRunner) -> None:
    flows = sql(
        f"SELECT started_at::DATE, src_ip, dst_ip FROM ({pairs_sql.TIMED_FLOWS})"
    )
    pairs_by_day = group_by_key((day, (src, dst)) for day, src, dst in flows)
    assert sorted(row[0] for row in rows) == sorted(pairs_by_day)
    seen_pairs = set()
    for day, n, pairs_day, pairs_to_date in sorted(rows):
        seen_pairs.update(pairs_by_day[day])
        assert n == len(pairs_by_day[day])
        assert pairs_day == pytest.approx(len(set(pairs_by_day[day])), rel=0.05, abs=2)
        assert pairs_to_date == pytest.approx(len(seen_pairs), rel=0.05, abs=2)


def approx_heavy_pairs(rows: list[tuple], sql: SqlRunner) -> None:
    counts = {(src, dst): n for src, dst, n in sql(pairs_sql.FLOW_PAIR_COUNTS)}
    total = sum(counts.values())
    assert {row[:2] for row in rows} >= {
        pair for pair, n in counts.items() if n >= total / 1000
    }
    for src, dst, n_estimate, n_all in rows:
        assert n_all == total
        assert 0 <= counts[src, dst] - n_estimate <= total / 2000 <= counts[src, dst]


def approx_similar_sources(rows: list[tuple], sql: SqlRunner) -> None:
    assert_same_rows(rows, sql(pairs_sql.SIMILAR_SOURCES))


def approx_mean_from_sample(rows: list[tuple], sql: SqlRunner) -> None:
    values = group_by_key(sql(f"SELECT metric, val FROM ({means_sql.FINITE_READINGS})"))
    assert_same_rows(
        [row[:2] for row in rows], [(key, len(v)) for key, v in values.items()]
    )
    for metric, n, n_sampled, estimate, std_error in rows:
        mean = statistics.fmean(values[metric])
        stddev = statistics.pstdev(values[metric])
        if n <= 2000:
            assert (n_sampled, estimate, std_error) == (n, pytest.approx(mean), 0)
        else:
            assert 1500 <= n_sampled <= 2500 and std_error > 0
            assert abs(estimate - mean) <= 5 * stddev / math.sqrt(n_sampled)


def approx_quantiles_with_mean(rows: list[tuple], sql: SqlRunner) -> None:
    readings = sql(
        f"SELECT metric, measured_at::DATE, val FROM ({means_sql.TIMED_READINGS})"
    )
    daily_values = group_by_key(((metric, day), val) for metric, day, val in readings)
    expected = [
        (*key, len(values), statistics.fmean(values))
        for key, values in daily_values.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for metric, day, n, _, *quantiles in rows:
        values = sorted(daily_values[metric, day])
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(values)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert bisect.bisect_left(values, value) <= (probability + 0.005) * n
            assert bisect.bisect_right(values, value) >= (probability - 0.005) * n


def color_triangles(rows: list[tuple], sql: SqlRunner) -> None:
    triangles = sql(meshes_sql.VALID_TRIANGLES)
    assert_same_rows([row[:2] for row in rows], [row[:2] for row in triangles])
    assert_first_fit_coloring(rows, mesh_neighbors(triangles))


def mesh_recolor_after_edits(rows: list[tuple], sql: SqlRunner) -> None:
    old_neighbors = mesh_neighbors(sql(meshes_sql.VALID_TRIANGLES))
    mesh = {row[0]: (*row[:5], False) for row in sql(meshes_sql.VALID_TRIANGLES)}
    edits = sql("FROM mesh_edits ORDER BY edited_at, edit_id")
    for _, tri_id, _, kind, figure_id, *vertices in edits:
        mesh.pop(tri_id, None)
        if kind == "put" and len(set(vertices) - {None}) == 3:
            mesh[tri_id] = (tri_id, figure_id, *vertices, True)
    assert_same_rows([row[:6] for row in rows], mesh.values())
    unedited_ids = [tri_id for tri_id, row in mesh.items() if not row[5]]
    assert_first_fit_coloring(rows, mesh_neighbors(mesh.values()), given=unedited_ids)
    old_colors = {row[0]: row[6] for row in rows}
    for tri_id, *_, edited, old_color, color in rows:
        assert edited or color == old_color
        assert (old_color is not None) == (tri_id in old_neighbors)
        if tri_id in old_neighbors:
            assert old_color <= len(old_neighbors[tri_id])
            assert old_color not in map(old_colors.get, old_neighbors[tri_id])


def mesh_color_and_render(rows: list[tuple], sql: SqlRunner) -> None:
    cells_query = pictures_sql.covered_cells(f"({meshes_sql.PLACED_TRIANGLES})")
    runs = sql(
        f"SELECT tri_id, figure_id, y, min(x), max(x) FROM ({cells_query}) GROUP BY ALL"
    )
    assert_same_rows([row[:5] for row in rows], runs)
    neighbors = mesh_neighbors(sql(meshes_sql.VALID_TRIANGLES))
    colors = {row[0]: row[-1] for row in rows}
    for tri_id, *_, color in rows:
        assert 0 <= color == colors[tri_id] <= len(neighbors[tri_id])
        assert color not in map(colors.get, neighbors[tri_id])


def mesh_paint_repair(rows: list[tuple], sql: SqlRunner) -> None:
    triangles = sql(meshes_sql.VALID_TRIANGLES)
    neighbors = mesh_neighbors(triangles)
    paints = {row[0]: row[5] for row in triangles}
    for tri_id, kept, color in rows:
        paint = paints[tri_id]
        lower_id_paints = [
            paints[other] for other in neighbors[tri_id] if other < tri_id
        ]
        assert kept == (
            paint is not None and paint >= 0 and paint not in lower_id_paints
        )
        assert not kept or color == paint
    assert_first_fit_coloring(
        rows, neighbors, given=[tri_id for tri_id, kept, _ in rows if kept]
    )


def mesh_three_coloring(rows: list[tuple], sql: SqlRunner) -> None:
    assert_three_colored(rows, mesh_neighbors(sql(meshes_sql.VALID_TRIANGLES)))


def assert_three_colored(rows: list[tuple], neighbors: Neighbors) -> None:
    """Assert that ``tri_id, ordinary, color`` rows form a proper coloring.

    An ordinary component (maximum degree at most 3, and not K4) must use at most three colors.
    """
    colors = assert_proper_coloring(rows, neighbors)
    ordinary_flags = {row[0]: row[1] for row in rows}
    for component in find_connected_components(neighbors):
        degrees = [len(neighbors[tri_id]) for tri_id in component]
        is_ordinary = max(degrees) <= 3 and degrees != [3, 3, 3, 3]
        for tri_id in component:
            assert ordinary_flags[tri_id] == is_ordinary
            assert colors[tri_id] <= (2 if is_ordinary else len(neighbors[tri_id]))


def mesh_corner_coloring(rows: list[tuple], sql: SqlRunner) -> None:
    triangles = sql(meshes_sql.VALID_TRIANGLES)
    edges = (edge for row in triangles for edge in itertools.combinations(row[2:5], 2))
    assert_first_fit_coloring(rows, graph_neighbors(edges))


def graph_vertex_coloring(rows: list[tuple], sql: SqlRunner) -> None:
    neighbors = graph_neighbors(sql(graphs_sql.EDGES))
    assert_first_fit_coloring(rows, neighbors)
    assert all(degree == len(neighbors[vertex]) for vertex, degree, _ in rows)


def edge_coloring_few_monochrome(rows: list[tuple], sql: SqlRunner) -> None:
    assert_same_rows([row[:3] for row in rows], sql(graphs_sql.EDGE_SUPPORTS))
    colors = {(a, b): color for a, b, _, color in rows}
    assert set(colors.values()) <= {0, 1}
    triangles = sql(graphs_sql.TRIANGLES)
    flip_gains = Counter()
    n_monochrome = 0
    for vertices in triangles:
        edges = list(itertools.combinations(vertices, 2))
        edge_colors = [colors[edge] for edge in edges]
        n_monochrome += len(set(edge_colors)) == 1
        for edge, color in zip(edges, edge_colors):
            flip_gains[edge] += edge_colors.count(color) - 2
    assert n_monochrome <= len(triangles) / 4
    assert sum(gain > 0 for gain in flip_gains.values()) <= len(rows) / 100


def approx_triangle_count(rows: list[tuple], sql: SqlRunner) -> None:
    [(n_edges, n_wedges, estimate, transitivity)] = rows
    assert n_edges == len(sql(graphs_sql.EDGES))
    assert n_wedges == sum(
        math.comb(degree, 2) for _, degree in sql(graphs_sql.DEGREES)
    )
    assert estimate == pytest.approx(len(sql(graphs_sql.TRIANGLES)), rel=0.1, abs=50)
    assert transitivity == (
        pytest.approx(3 * estimate / n_wedges) if n_wedges else None
    )


def source_clusters(rows: list[tuple], sql: SqlRunner) -> None:
    features_query = f"""
    SELECT src_ip, ln(1 + count(*)), ln(1 + count(DISTINCT dst_ip)),
           ln(1 + coalesce(avg(n_bytes), 0))
    FROM ({pairs_sql.VALID_FLOWS}) GROUP BY src_ip
    """
    assert_same_rows([row[:4] for row in rows], sql(features_query))
    if not rows:
        return
    points = np.array([row[1:4] for row in rows])
    cluster_ids, assignments = np.unique([row[4] for row in rows], return_inverse=True)
    assert set(cluster_ids) <= set(range(8))
    centroids = np.array(
        [points[assignments == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), assignments]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def hostile_flow_scores(rows: list[tuple], sql: SqlRunner) -> None:
    recent_flows = sql(f"""
    SELECT DISTINCT flow_id, hostile FROM ({pairs_sql.VALID_FLOWS})
    WHERE received_at >= (SELECT max(received_at) - INTERVAL 96 HOUR FROM flows)
    """)
    assert sorted(row[0] for row in rows) == sorted(row[0] for row in recent_flows)
    scores = dict(rows)
    assert all(0 <= score <= 1 for score in scores.values())
    scores_by_label = group_by_key(
        (label, scores[flow_id]) for flow_id, label in recent_flows
    )
    n_minority = min(len(scores_by_label[0]), len(scores_by_label[1]))
    if n_minority >= 30:
        assert roc_auc(scores_by_label[1], scores_by_label[0]) >= (
            0.9 if n_minority >= 300 else 0.85
        )


def reading_forecast(rows: list[tuple], sql: SqlRunner) -> None:
    holdout_query = f"""
    WITH used AS (
        SELECT *, measured_at < (SELECT max(received_at) - INTERVAL 72 HOUR FROM readings) AS old
        FROM ({means_sql.DISTINCT_TIMED_READINGS})
        WHERE probe_id IS NOT NULL AND metric IS NOT NULL)
    SELECT reading_id, val, avg(val) FILTER (old) OVER series
    FROM used WINDOW series AS (PARTITION BY probe_id, metric)
    QUALIFY NOT old AND count(*) FILTER (old) OVER series >= 30
    """
    assert_same_rows([row[:3] for row in rows], sql(holdout_query))
    assert all(math.isfinite(row[3]) for row in rows)


def triangle_closure_prediction(rows: list[tuple], sql: SqlRunner) -> None:
    is_old = "added_at < (SELECT max(added_at) - INTERVAL 96 HOUR FROM graph_edges)"
    train_graph = graph_neighbors(sql(f"FROM ({graphs_sql.EDGES}) WHERE {is_old}"))
    test_graph = graph_neighbors(sql(f"FROM ({graphs_sql.EDGES}) WHERE NOT {is_old}"))
    predictions = group_by_key(
        (vertex, (rank, other)) for vertex, rank, other in sorted(rows)
    )
    assert predictions.keys() <= train_graph.keys()
    hits = []
    for vertex, neighbors in train_graph.items():
        candidates = (
            set().union(*(train_graph[other] for other in neighbors))
            - neighbors
            - {vertex}
        )
        ranks = [row[0] for row in predictions[vertex]]
        predicted_ids = {row[1] for row in predictions[vertex]}
        assert predicted_ids <= candidates and len(predicted_ids) == min(
            3, len(candidates)
        )
        assert ranks == list(range(1, len(predicted_ids) + 1))
        if candidates & test_graph[vertex]:
            hits.append(bool(predicted_ids & test_graph[vertex]))
    assert len(hits) < 500 or statistics.fmean(hits) >= 0.3


def ip_pair_anomaly_scores(rows: list[tuple], sql: SqlRunner) -> None:
    new_pairs_query = f"""
    SELECT src_ip, dst_ip, min(received_at) AS first_seen, count(*)
    FROM ({pairs_sql.VALID_FLOWS}) GROUP BY src_ip, dst_ip
    HAVING first_seen >= (SELECT max(received_at) - INTERVAL 96 HOUR FROM flows)
    """
    assert_same_rows([row[:4] for row in rows], sql(new_pairs_query))
    assert all(0 < row[4] < math.inf for row in rows)


def ip_communities(rows: list[tuple], sql: SqlRunner) -> None:
    weights = defaultdict(Counter)
    for src, dst, n in sql(
        f"FROM ({pairs_sql.FLOW_PAIR_COUNTS}) WHERE src_ip <> dst_ip"
    ):
        a = int(IPv4Address(src))
        b = int(IPv4Address(dst))
        weights[a][b] += n
        weights[b][a] += n
    numeric_rows = [
        (int(IPv4Address(ip)), int(IPv4Address(label)), n) for ip, label, n in rows
    ]
    assert_good_communities(numeric_rows, weights, max_restless=0.02)


def assert_good_communities(
    rows: list[tuple], weights: Mapping[int, Counter], max_restless: float
) -> None:
    """Assert that the communities are close to a local modularity optimum and match or beat a baseline.

    At most a ``max_restless`` fraction of vertices can raise modularity by moving to a neighboring
    community. The baseline groups each vertex with its highest-weight neighbor.
    """
    assert sorted(row[0] for row in rows) == sorted(weights)
    communities = {
        label: set(members)
        for label, members in group_by_key((row[1], row[0]) for row in rows).items()
    }
    assert all(
        (label, n) == (min(communities[label]), len(communities[label]))
        for _, label, n in rows
    )
    degree = {vertex: peers.total() for vertex, peers in weights.items()}
    total_degree = sum(degree.values())

    def modularity(groups: Iterable[set[int]]) -> Fraction:
        return sum(
            Fraction(
                sum(
                    n for v in group for peer, n in weights[v].items() if peer in group
                ),
                total_degree,
            )
            - Fraction(sum(map(degree.get, group)), total_degree) ** 2
            for group in groups
        )

    heaviest_edges = [
        (vertex, max(sorted(peers), key=peers.get)) for vertex, peers in weights.items()
    ]
    assert modularity(communities.values()) >= modularity(
        find_connected_components(graph_neighbors(heaviest_edges))
    )
    label_by_vertex = {vertex: label for vertex, label, _ in rows}
    volume = {
        label: sum(map(degree.get, members)) for label, members in communities.items()
    }
    n_improvable = 0
    for vertex, current in label_by_vertex.items():
        weight_to = Counter()
        for peer, n in weights[vertex].items():
            weight_to[label_by_vertex[peer]] += n
        remaining_volume = volume[current] - degree[vertex]
        n_improvable += any(
            total_degree * (weight_to[other] - weight_to[current])
            > degree[vertex] * (volume[other] - remaining_volume)
            for other in weight_to.keys() - {current}
        )
    assert n_improvable <= max_restless * len(rows)


def ip_pair_pseudonymized_export(rows: list[tuple], sql: SqlRunner) -> None:
    assert_same_rows(
        [(*row[:2], row[4]) for row in rows], sql(pairs_sql.FLOW_PAIR_COUNTS)
    )
    aliases = {
        tuple(int(IPv4Address(ip)) for ip in row[i:4:2]) for row in rows for i in (0, 1)
    }
    for prefix_len in range(32):
        flips = {
            (ip >> (32 - prefix_len), (ip ^ alias) >> (31 - prefix_len) & 1)
            for ip, alias in aliases
        }
        assert len(flips) == len(
            dict(flips)
        ), "One prefix both flips and keeps its next bit."
        if len(flips) >= 200:
            assert 0.3 <= statistics.mean(flip for _, flip in flips) <= 0.7


def assert_valid_rings(ring_edges: Iterable[tuple]) -> None:
    """Assert that ``ring, position, a, b`` rows traverse each ring once with no repeated vertex."""
    for edges in group_by_key(
        (ring, (position, {a, b})) for ring, position, a, b in ring_edges
    ).values():
        positions, endpoints = zip(*sorted(edges))
        assert positions == tuple(range(1, len(edges) + 1))
        shared_vertices = [
            edge & next_edge
            for edge, next_edge in zip(endpoints, endpoints[1:] + endpoints[:1])
        ]
        assert all(len(shared) == 1 for shared in shared_vertices) and len(
            set().union(*shared_vertices)
        ) == len(edges)


def mesh_polygon_export(rows: list[tuple], sql: SqlRunner) -> None:
    coords = {
        v: (x, y) for v, x, y in sql("FROM mesh_vertices WHERE x + y IS NOT NULL")
    }
    triangles = {
        (figure_id, paint, *sorted(vertices))
        for figure_id, paint, *vertices in sql(
            "SELECT figure_id, paint, a, b, c FROM mesh"
        )
        if len(coords.keys() & vertices) == 3
    }
    edge_counts = Counter(
        t[:2] + edge for t in triangles for edge in itertools.combinations(t[2:], 2)
    )
    boundary_edges = [
        (*edge, *coords[edge[2]], *coords[edge[3]])
        for edge, n in edge_counts.items()
        if n % 2
    ]
    assert_same_rows([row[:8] for row in rows], boundary_edges)
    assert_valid_rings(((*row[:2], row[8]), row[9], *row[2:4]) for row in rows)


def is_delaunay_triangle(points: Sequence[tuple], a: tuple, b: tuple, c: tuple) -> bool:
    """Return whether triangle ``a < b < c`` is non-degenerate and has an empty circumcircle.

    Ties between cocircular points are broken by fan triangulation from the smallest point.
    """

    def orientation(p, q, r):
        return (q[0] - p[0]) * (r[1] - p[1]) - (r[0] - p[0]) * (q[1] - p[1])

    def sq_distance(p):
        return (p[0] - a[0]) ** 2 + (p[1] - a[1]) ** 2

    area = orientation(a, b, c)
    for p in points:
        power = area * (
            area * sq_distance(p)
            - orientation(a, p, c) * sq_distance(b)
            - orientation(a, b, p) * sq_distance(c)
        )
        if power < 0 or (power == 0 and (p < a or orientation(b, c, p) * area < 0)):
            return False
    return area != 0


def assert_delaunay(rows: Sequence[Sequence], points: set[tuple]) -> None:
    """Assert that the triangles tile the points' convex hull and are locally Delaunay."""
    apexes = {}
    for row in rows:
        a, b, c = vertices = list(zip(row[0:6:2], row[1:6:2]))
        assert a < b < c
        if (b[0] - a[0]) * (c[1] - a[1]) < (c[0] - a[0]) * (b[1] - a[1]):
            vertices.reverse()
        apexes |= {(vertices[i - 2], vertices[i - 1]): vertices[i] for i in range(3)}
    assert len(apexes) == 3 * len(rows) and set(apexes.values()) == points
    all_points = np.array(list(points))
    hull = [(p, q) for p, q in apexes if (q, p) not in apexes]
    assert all(
        ((all_points - p) @ [p[1] - q[1], q[0] - p[0]] >= 0).all() for p, q in hull
    )
    assert not points or len(rows) == 2 * len(points) - len(hull) - 2
    for (p, q), r in apexes.items():
        assert is_delaunay_triangle([apexes.get((q, p), r)], *sorted([p, q, r]))


def triangulate_and_color(rows: list[tuple], sql: SqlRunner) -> None:
    vertices = sql("SELECT unnest([x1, x2, x3]), unnest([y1, y2, y3]) FROM shapes")
    assert_delaunay(rows, {point for point in vertices if None not in point})
    mesh = [(i, 0, row[0:2], row[2:4], row[4:6], row[6]) for i, row in enumerate(rows)]
    assert set(assert_proper_coloring(mesh, mesh_neighbors(mesh)).values()) <= {
        0,
        1,
        2,
        3,
    }
