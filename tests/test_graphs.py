"""Tests that compare graph operators with brute-force results on hubs, cliques and long chains."""

import itertools
import math
from collections import Counter
from random import Random

import pytest

from tallymesh import settings
from tallymesh.operators.graph import (
    components,
    estimates,
    rank,
    triangles,
    truss,
    vertex_coloring,
)
from tallymesh.operators.graph.edge_coloring import edge_coloring_few_monochrome
from tallymesh.operators.graph.simple import Graph
from tests.support.properties import (
    assert_first_fit_coloring,
    graph_neighbors,
    reference_page_rank,
)
from tests.support.rows import assert_same_rows, create_df, to_tuples
from tests.support.scratch import scratch_writes
from tests.support.sessions import session_with_config
from tests.support.shuffles import shuffled_bytes


def clique(vertices):
    return list(itertools.combinations(vertices, 2))


def random_links(n_vertices, n_links):
    return Random(0).sample(clique(range(n_vertices)), n_links)


def test_degree_orientation_keeps_adjacency_lists_short_around_hub(spark):
    wheel_df = spark.range(5000).selectExpr(
        "stack(2, id, (id + 1) % 5000, -1L, id) AS (src, dst)"
    )
    graph = Graph.from_links(wheel_df)
    adjacency_df = triangles.build_adjacency_lists(triangles.orient_by_degree(graph))
    assert adjacency_df.selectExpr("max(size(targets))").first()[0] <= 3
    assert triangles.triangles(graph).count() == 5000


def test_triangle_census_matches_brute_force(spark):
    links = random_links(14, 50)
    triples = itertools.combinations(range(14), 3)
    red_edge_counts = [len(set(clique(triple)) & set(links)) for triple in triples]
    census_df = triangles.two_color_triangle_census(
        create_df(spark, "graph_edges", links)
    )
    assert dict(to_tuples(census_df)) == {
        n_red: red_edge_counts.count(n_red) for n_red in range(4)
    }


def test_connected_components_takes_logarithmic_levels_on_chain_with_random_ids(
    spark, monkeypatch
):
    ids = Random(0).sample(range(-(2**60), 2**60), 4000)
    config_keys = settings.ROWS_PER_TASK, "spark.sql.execution.arrow.maxRecordsPerBatch"
    session = session_with_config(spark, dict.fromkeys(config_keys, "500"))
    calls = []
    original_label = components._label_locally
    monkeypatch.setattr(
        components,
        "_label_locally",
        lambda *args: calls.append(args) or original_label(*args),
    )
    components_df = components.connected_components(
        create_df(session, "graph_edges", zip(ids, ids[1:]))
    )
    root_index = ids.index(min(ids))
    assert_same_rows(
        components_df,
        [(v, ids[root_index], (i - root_index) % 2, False) for i, v in enumerate(ids)],
    )
    assert 1 < len(calls) <= math.log2(len(ids))


def test_page_rank_is_within_tolerance_on_chains_cycles_and_dangling_nodes(spark):
    links = [(i, i + 1, 1) for i in range(60)]
    links += [(i, 100 + (i + 1) % 7, 3) for i in range(100, 107)]
    links += [(i, 0, 1) for i in range(200, 700)] + [
        (0, 100, 1000),
        (60, 59, 1),
        (5, 999, 2),
    ]
    scores_df = rank.page_rank(
        create_df(spark, "src BIGINT, dst BIGINT, weight BIGINT", links)
    )
    assert dict(to_tuples(scores_df)) == pytest.approx(
        reference_page_rank(links), rel=0.005
    )


def test_truss_prunes_open_tube_with_random_ids_in_logarithmic_levels(
    spark, monkeypatch
):
    def build_tube(start, length):
        """Return the edges of a closed tube in which every edge belongs to two triangles."""
        rings = [range(start + 4 * i, start + 4 * i + 4) for i in range(length)]
        links = [(ring[i], ring[i - 1]) for ring in rings for i in range(4)]
        for ring, next_ring in zip(rings, rings[1:]):
            links += [
                (ring[i], next_ring[i - offset]) for i in range(4) for offset in (0, 1)
            ]
        return (
            links
            + [(start - 1, v) for v in rings[0]]
            + [(start - 2, v) for v in rings[-1]]
        )

    closed_tube = build_tube(10, 5)
    open_tube = build_tube(100, 500)[:-1]
    ids = Random(0).sample(range(100, 2**60), 2100)
    links = closed_tube + [(ids[a], ids[b]) for a, b in open_tube]
    config_keys = settings.ROWS_PER_TASK, "spark.sql.execution.arrow.maxRecordsPerBatch"
    session = session_with_config(spark, dict.fromkeys(config_keys, "500"))
    calls = []
    original_label = components._label_locally
    monkeypatch.setattr(
        components,
        "_label_locally",
        lambda *args: calls.append(args) or original_label(*args),
    )
    truss_df = truss.triangle_truss(create_df(session, "graph_edges", links))
    assert_same_rows(truss_df, [(*sorted(link), 2) for link in closed_tube])
    assert len(calls) <= math.log2(len(links))


def reference_truss(links):
    edges = {tuple(sorted(link)) for link in links}
    while True:
        neighbors = graph_neighbors(edges)
        support_by_edge = {(a, b): len(neighbors[a] & neighbors[b]) for a, b in edges}
        if min(support_by_edge.values(), default=2) >= 2:
            return [(*edge, n) for edge, n in support_by_edge.items()]
        edges = {edge for edge, n in support_by_edge.items() if n >= 2}


def test_truss_writes_only_deltas_during_cascading_removals(spark):
    def build_punctured_torus(index):
        """Return a torus that stays in the truss only while the previous one supports its hole's four edges."""
        grid = {(x, y): 100 * index + 10 * x + y for x in range(6) for y in range(4)}
        grid |= zip(
            [(0, 0), (1, 0), (1, 1), (0, 1)], range(100 * index - 70, 100 * index)
        )
        cell_offsets = itertools.product(grid, [(1, 0), (0, 1), (1, 1)])
        return [
            (grid[x, y], grid[(x + dx) % 6, (y + dy) % 4])
            for (x, y), (dx, dy) in cell_offsets
            if (x, y, dx, dy) != (0, 0, 1, 1)
        ]

    links = [link for index in range(5) for link in build_punctured_torus(index)]
    links += clique([430, 431, *range(1000, 1050)])
    with scratch_writes() as tables:
        truss_df = truss.triangle_truss(create_df(spark, "graph_edges", links))
    assert_same_rows(truss_df, reference_truss(links))
    support_indices = [
        i for i, table in enumerate(tables) if "support" in table.columns
    ]
    assert len(support_indices) == 6
    assert max(table.n_rows for table in tables[support_indices[1] + 1 :]) <= len(
        build_punctured_torus(0)
    )


def test_truss_matches_reference_on_slowly_converging_graph_with_clique(spark):
    links = random_links(60, 330) + clique(range(55, 90))
    session = session_with_config(spark, {settings.ROWS_PER_TASK: "20"})
    assert_same_rows(
        truss.triangle_truss(create_df(session, "graph_edges", links)),
        reference_truss(links),
    )


@pytest.mark.parametrize(
    ("ids", "palette"),
    [
        (range(-12, 12), [-(2**31), -1, 0, 2**31 - 1]),
        ([*range(-(2**58), 12 - 2**58), *range(2**58, 12 + 2**58)], [4, 5, 6, 7]),
        ([-(2**63), 2**63 - 1, *range(-11, 11)], [-(2**31), 0, 1, 2**31 - 1]),
    ],
)
def test_triangle_labels_align_with_vertices_and_edges_for_any_ids_and_colors(
    spark, ids, palette
):
    rng = Random(4)
    links = [(*rng.choices(ids, k=2), rng.choice([*palette, None])) for _ in range(400)]
    vertex_labels = [(rng.choice(ids), rng.choice([*palette, None])) for _ in range(50)]
    min_labels = {}
    for *key, label in sorted(
        row for row in links + vertex_labels if row[-1] is not None
    ):
        key = key[0] if len(key) == 1 else frozenset(key)
        min_labels[key] = min(label, min_labels.get(key, label))
    neighbors = graph_neighbors([(a, b) for a, b, _ in links if a != b])
    all_triangles = {
        frozenset([a, b, c])
        for a in neighbors
        for b in neighbors[a]
        for c in neighbors[a] & neighbors[b]
    }
    links_df = create_df(spark, "src BIGINT, dst BIGINT, label INT", links)
    labels_df = create_df(spark, "id BIGINT, label INT", vertex_labels)
    for result_df, label_key in [
        (
            triangles.triangles_with_corner_labels(links_df, labels_df),
            lambda _, vertex: vertex,
        ),
        (
            triangles.triangles_with_side_labels(links_df),
            lambda vertices, vertex: vertices - {vertex},
        ),
    ]:
        expected = [
            {v: min_labels.get(label_key(triangle, v)) for v in triangle}
            for triangle in all_triangles
        ]
        expected = Counter(
            frozenset(labels.items())
            for labels in expected
            if None not in labels.values()
        )
        assert (
            Counter(frozenset(zip(row[:3], row[3:])) for row in to_tuples(result_df))
            == expected
        )
        assert len(expected) > 100


def test_edge_label_lookup_does_not_scan_adjacency_lists(spark):
    links = random_links(30, 350)
    colors = {link: sum(link) % 3 + link[0] % 2 for link in links}
    result_df = triangles.triangle_edge_colors(
        create_df(
            spark, "graph_edges", [(*link, color) for link, color in colors.items()]
        )
    )
    all_triangles = [
        t
        for t in itertools.combinations(range(30), 3)
        if set(clique(t)) <= colors.keys()
    ]
    assert_same_rows(
        result_df,
        [(*t, len({colors[edge] for edge in clique(t)})) for t in all_triangles],
    )
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert "array_position" not in plan and plan.count("sort_array") == 1


def colored_triangles(spark, kind, links, palette=(0, 1, 2)):
    """Run the ``kind`` triangle query on a randomly colored graph; return its result and expected rows."""
    rng, neighbors = Random(5), graph_neighbors(links)
    edge_colors = {tuple(sorted(link)): rng.choice(palette) for link in links}
    vertex_colors = {vertex: rng.choice(palette) for vertex in neighbors}
    edges_df = create_df(
        spark, "graph_edges", [(*edge, color) for edge, color in edge_colors.items()]
    )
    all_triangles = [
        (a, b, c) for a, b in edge_colors for c in neighbors[a] & neighbors[b] if c > b
    ]
    if kind == "plain":
        return triangles.list_triangles(edges_df), all_triangles
    if kind == "sides":
        expected = [
            (*t, len({edge_colors[edge] for edge in clique(t)})) for t in all_triangles
        ]
        return triangles.triangle_edge_colors(edges_df), expected
    result_df = triangles.triangle_vertex_colors(
        edges_df, create_df(spark, "vertex_colors", vertex_colors.items())
    )
    return result_df, [
        (*t, len({vertex_colors[vertex] for vertex in t})) for t in all_triangles
    ]


@pytest.mark.parametrize("kind", ["plain", "corners", "sides"])
def test_near_bipartite_graph_does_not_shuffle_neighbor_pairs(spark, kind):
    links = [
        *itertools.product(range(200), range(1000, 1250)),
        (0, 1),
        (1, 2),
        (1000, 1001),
    ]
    session = session_with_config(spark, {settings.BROADCAST_BYTES: "0"})
    result_df, expected = colored_triangles(session, kind, links)
    assert_same_rows(result_df, expected)
    # Shuffling the rest of a client's adjacency list would cost 800 bytes per edge on average.
    assert 0 < shuffled_bytes(result_df) < 150 * len(links)


@pytest.mark.parametrize("kind", ["plain", "corners", "sides"])
def test_long_adjacency_lists_of_mixed_lengths_yield_each_triangle_once(cramped, kind):
    links = random_links(170, 7000) + clique(range(150, 230))
    links = [(2**62 + a, 2**62 + b) for a, b in links]
    assert_same_rows(
        *colored_triangles(cramped, kind, links, palette=(-(2**31), 0, 2**31 - 1))
    )


def core_periphery_links(first_id=0):
    """Return a complete bipartite server core plus clients, a third of which share one server pair."""
    rng = Random(7)
    left_servers = range(420)
    right_servers = range(1000, 1300)
    links = [
        *itertools.product(left_servers, right_servers),
        (1, 2),
        *zip(right_servers[:10], right_servers[10:]),
    ]
    for client in range(5000, 5300):
        servers = (
            [0, 1000]
            if client % 3 == 0
            else rng.sample([*left_servers, *right_servers], 5)
        )
        links += [(client, server) for server in servers]
    links += [(6000, server) for server in [*left_servers[:60], *right_servers[:12]]]
    return [(first_id + a, first_id + b) for a, b in links]


@pytest.mark.parametrize("kind", ["plain", "corners", "sides"])
def test_adjacency_intersection_avoids_skewed_list_sizes_on_either_side(
    spark, monkeypatch, kind
):
    joined_dfs, original_meet = [], triangles._meet
    monkeypatch.setattr(
        triangles,
        "_meet",
        lambda *args, **kwargs: joined_dfs.append(original_meet(*args, **kwargs))
        or joined_dfs[0],
    )
    assert_same_rows(*colored_triangles(spark, kind, core_periphery_links()))
    assert (
        joined_dfs[0].filter("size(middle_targets) > 20 * size(low_targets)").isEmpty()
    )
    assert (
        joined_dfs[0].filter("size(low_targets) > 64 * size(middle_targets)").isEmpty()
    )


@pytest.mark.parametrize("kind", ["plain", "corners", "sides"])
def test_core_periphery_triangles_with_hot_server_pair_and_no_broadcast(cramped, kind):
    links = core_periphery_links(first_id=2**62)
    assert_same_rows(
        *colored_triangles(cramped, kind, links, palette=(-(2**31), 0, 2**31 - 1))
    )


def test_multi_block_vertex_coloring_is_independent_of_partitioning(spark):
    links = (
        random_links(150, 700)
        + clique(range(140, 152))
        + [(0, i) for i in range(1, 200)]
    )
    first, second = (
        to_tuples(
            vertex_coloring.graph_vertex_coloring(
                create_df(spark, "graph_edges", rows), 64
            )
        )
        for rows in (links, links[::-1])
    )
    assert_first_fit_coloring(first, graph_neighbors(links))
    assert_same_rows(first, second)


def test_edge_coloring_terminates_on_single_triangle(spark):
    colored_df = edge_coloring_few_monochrome(
        create_df(spark, "graph_edges", clique(range(3)))
    )
    assert {row.color for row in colored_df.collect()} == {0, 1}


def test_approx_triangle_count_samples_and_is_within_tolerance(spark):
    links = clique(range(200)) + list(
        itertools.product(range(200, 350), range(350, 500))
    )
    estimate = estimates.approx_triangle_count(
        create_df(spark, "graph_edges", links)
    ).first()
    assert estimate.triangles_estimate != math.comb(200, 3)
    assert estimate.triangles_estimate == pytest.approx(math.comb(200, 3), rel=0.05)
