"""Enumerate the triangles of a graph and classify them by colour.

Every edge is oriented towards its higher-degree endpoint (Schank and Wagner 2005; Suri and
Vassilvitskii 2011). In a graph with m edges this bounds every out-degree by about sqrt(2m), even
for hubs, so a vertex's targets fit in one array, its adjacency list. Each triangle is found once,
as a common target of both endpoints of an edge. The adjacency lists are broadcast if they are
small, and otherwise shuffled to their targets. When one endpoint's list is much longer than the
other's, it is neither shuffled per edge nor scanned: a join probes it with the short list. For many
clients sharing the same servers, the cost is thus roughly proportional to their edges rather than
their server pairs. The same holds for the periphery of a dense core.

Labels are packed into the id of each arc's target. Labelled adjacency lists therefore remain plain
numeric arrays, no label lookup is needed, and the much larger triangle table is never joined.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymesh import settings
from tallymesh.functions.tags import TagCodec
from tallymesh.operators.graph.simple import (
    LOW_DEGREE_THRESHOLD,
    Graph,
    join_ends,
    simple_edges,
)
from tallymesh.plans.joins import HotKeys
from tallymesh.plans.scratch import measure

_SORTED_CORNERS = (
    "least(low, middle, high) AS a",
    "greatest(least(low, middle), least(greatest(low, middle), high)) AS b",
    "greatest(low, middle, high) AS c",
)
_N_COLORS = """1 + int(middle_label <> low_label)
                 + int(high_label <> low_label AND high_label <> middle_label) AS n_colors"""

# Shorter lists are always sent to their targets; looking up the targets' list sizes costs more.
_IS_LONG_ADJACENCY = "size(targets) > 64"
# Scanning a list of up to this size is too cheap to justify an extra join.
_HUGE_ADJACENCY_SIZE = 256
# One lookup by join costs about as much as shuffling or scanning this many array elements.
_LOOKUP_COST = 16


def orient_by_degree(graph: Graph) -> DataFrame:
    """Orient each edge from ``low`` to ``high``, and add the ``height`` of ``high``.

    Vertices are ordered by height, then id. The height is the degree for heavy vertices and 0 for
    all others, so only the small table of heavy vertices is joined.
    """
    return _orient_edges(graph.join_ends(graph.edges, graph.heavy, "left"), "a", "b")


def build_adjacency_lists(arcs: DataFrame) -> DataFrame:
    """Collect the ``targets`` of each vertex ``low``, sorted by height, then id."""
    # Work is quadratic in list size, so fix the partition count to prevent size-based coalescing.
    return (
        arcs.repartition(settings.shuffle_partitions(arcs.sparkSession), "low")
        .groupBy("low")
        .agg(F.expr("sort_array(collect_list(struct(height, high))).high AS targets"))
    )


def triangles(graph: Graph) -> DataFrame:
    """Return each triangle once, as ``a < b < c``."""
    paired = _meet(build_adjacency_lists(orient_by_degree(graph)), graph.hubs)
    closed = paired.withColumn(
        "high", F.explode(F.array_intersect("low_targets", "middle_targets"))
    )
    return closed.selectExpr(*_SORTED_CORNERS)


def triangles_with_corner_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the triangles whose vertices all have an integer label in ``labels`` (``id, label``).

    A vertex with several labels uses the smallest. The output has the vertices ``low, middle,
    high``, which are not ordered by id, and their labels as ``low_label`` and so on.
    """
    endpoints = links.selectExpr(
        "stack(2, src, dst) AS id", "1 AS degree", "int(NULL) AS label"
    )
    label_rows = labels.selectExpr("id", "0 AS degree", "int(label)")
    vertices, hubs, codec = _compute_vertex_stats(
        endpoints.union(label_rows), "degree > 0 AND label IS NOT NULL"
    )
    edges = join_ends(simple_edges(links), vertices, hubs)
    arcs = _orient_edges(
        edges, codec.attach("a", "label_a"), codec.attach("b", "label_b")
    )
    tagged_columns = {"low": "low", "middle": "target", "high": "common"}
    return (
        _meet(
            build_adjacency_lists(arcs),
            hubs,
            middle=codec.id_of("target"),
            owner=codec.id_of("low"),
        )
        .selectExpr(
            "*", "explode(array_intersect(low_targets, middle_targets)) AS common"
        )
        .selectExpr(
            *(
                f"{codec.id_of(column)} AS {corner}"
                for corner, column in tagged_columns.items()
            ),
            *(
                f"{codec.label_of(column)} AS {corner}_label"
                for corner, column in tagged_columns.items()
            ),
        )
    )


def triangles_with_side_labels(links: DataFrame) -> DataFrame:
    """Return the triangles formed by links that have an integer ``label``.

    An edge with several labels uses the smallest. The vertices are ``low, middle, high``, which are
    not ordered by id. ``low_label`` is the label of the edge opposite ``low``, and so on. Two arcs
    to the same target may have different labels, so both adjacency lists are concatenated and
    sorted to make such arcs adjacent. Arcs from the middle vertex's list are marked.
    """
    links = links.selectExpr("src", "dst", "int(label)").filter("label IS NOT NULL")
    endpoints = links.selectExpr("stack(2, src, dst) AS id", "1 AS degree", "label")
    heavy, hubs, codec = _compute_vertex_stats(
        endpoints, f"degree > {LOW_DEGREE_THRESHOLD}"
    )
    edges = join_ends(
        simple_edges(links, F.expr("min(label) AS label")), heavy, hubs, "left"
    )
    arcs = _orient_edges(edges, "a", "b", "label")
    arcs = arcs.withColumn("high", F.expr(codec.attach("high", "label")))
    # Arrays with non-nullable elements are sorted directly in their in-memory representation.
    lower, upper = (
        f"transform(targets, arc -> ifnull(arc + {mark}, 0))" for mark in (0, 1)
    )
    middle_arc_label = codec.label_of(f"if({codec.is_marked('arc')}, arc, next)")
    low_arc_label = codec.label_of(f"if({codec.is_marked('arc')}, next, arc)")
    return (
        _meet(
            build_adjacency_lists(arcs),
            hubs,
            middle=codec.id_of("target"),
            lower=lower,
            upper=upper,
        )
        # Use a non-null array and an outer explode, or Spark infers a filter that repeats the sort.
        .withColumn(
            "both", F.expr("ifnull(sort_array(low_targets || middle_targets), array())")
        )
        .selectExpr("*", "posexplode_outer(both) AS (place, arc)")
        .selectExpr("low", "middle", "target", "arc", "get(both, place + 1) AS next")
        .filter(f"{codec.id_of('arc')} = {codec.id_of('next')}")
        .selectExpr(
            "low",
            "middle",
            f"{codec.id_of('arc')} AS high",
            f"{middle_arc_label} AS low_label",
            f"{low_arc_label} AS middle_label",
            f"{codec.label_of('target')} AS high_label",
        )
    )


def triangle_sides(triangles_df: DataFrame, *columns: str) -> DataFrame:
    """Expand each triangle ``a < b < c`` into three edges ``a < b`` with the opposite ``apex``."""
    return triangles_df.selectExpr(
        "stack(3, a, b, c, a, c, b, b, c, a) AS (a, b, apex)", *columns
    )


def _compute_vertex_stats(
    ends: DataFrame, keep: str
) -> tuple[DataFrame, HotKeys, TagCodec]:
    """Compute the vertices matching ``keep``, the hubs, and a codec for all labels in one pass.

    Each vertex has its degree and label. Degrees include duplicate links. Any vertex order yields
    the same triangles, and this one bounds the adjacency lists without materializing the
    deduplicated edges.
    """
    aggregates = "sum(degree) AS degree", "min(label) AS label", "max(label) AS highest"
    vertices, stats = measure(
        ends.groupBy("id").agg(*map(F.expr, aggregates)),
        F.expr(keep),
        degree=F.max("degree"),
        id=F.expr("max(abs(double(id)))"),
        lowest=F.min("label"),
        highest=F.max("highest"),
    )
    hubs = HotKeys.from_counts(vertices, ["id"], "degree", stats.degree)
    return (
        vertices,
        hubs,
        TagCodec(stats.id or 0, stats.lowest or 0, stats.highest or 0),
    )


def _orient_edges(
    edges: DataFrame, a_expr: str, b_expr: str, *columns: str
) -> DataFrame:
    """Orient edges by ``degree_a`` and ``degree_b``, using the given SQL for their endpoints."""
    is_a_lower = "ifnull(degree_a, 0) <= ifnull(degree_b, 0)"
    return edges.selectExpr(
        f"if({is_a_lower}, {a_expr}, {b_expr}) AS low",
        f"if({is_a_lower}, {b_expr}, {a_expr}) AS high",
        "greatest(degree_a, degree_b, 0) AS height",
        *columns,
    )


def _meet(
    all_fans: DataFrame,
    hubs: HotKeys,
    middle: str = "target",
    owner: str = "low",
    lower: str = "targets",
    upper: str = "targets",
) -> DataFrame:
    """Pair each ``target`` in an adjacency list with the entries after it and with its own list.

    ``all_fans`` holds the adjacency lists. Two lists of very different lengths may instead be
    returned as one row per common target, with only that target in both arrays.

    The string arguments are SQL expressions. ``middle`` and ``owner`` extract the vertex id of a
    target and of a list's source. ``lower`` and ``upper`` transform each list once for use as
    ``low_targets`` and ``middle_targets`` respectively.
    """
    adjacency, stats = measure(
        all_fans,
        n_bytes=F.expr("ifnull(sum(64 + 8L * size(targets)), 0)"),
        n_sent=F.expr(
            f"ifnull(sum(if({_IS_LONG_ADJACENCY}, 4D * size(targets) * size(targets), 0)), 0)"
        ),
        n_vast=F.expr(f"count_if(size(targets) > {_HUGE_ADJACENCY_SIZE})"),
    )

    def select_low_lists(condition: str) -> DataFrame:
        return adjacency.filter(condition).selectExpr("low", f"{lower} AS targets")

    def select_middle_lists(condition: str) -> DataFrame:
        filtered = adjacency.filter(condition)
        return filtered.selectExpr(f"{owner} AS middle", f"{upper} AS middle_targets")

    def join_middle_lists(arcs: DataFrame, join_hint: str) -> DataFrame:
        suffix_expr = "slice(targets, place + 2, size(targets)) AS low_targets"
        suffixes = arcs.selectExpr("low", "target", "middle", "n_rest", suffix_expr)
        paired = hubs.join(suffixes, middle_lists, ["middle"], hint=join_hint)
        if not stats.n_vast:
            return paired.drop("n_rest")
        max_scan_size = f"greatest({_HUGE_ADJACENCY_SIZE}, {_LOOKUP_COST}L * n_rest)"
        can_broadcast_sizes = stats.n_vast <= settings.rows_per_task(
            adjacency.sparkSession
        )
        huge_sizes = list_sizes.filter(f"n_upper > {_HUGE_ADJACENCY_SIZE}")
        probe_arcs = hubs.join(
            suffixes,
            huge_sizes,
            ["middle"],
            hint="broadcast" if can_broadcast_sizes else "merge",
        )
        probe_arcs = probe_arcs.filter(f"n_upper > {max_scan_size}")
        matches = _probe_long_adjacency(
            probe_arcs,
            select_middle_lists(f"size(targets) > {_HUGE_ADJACENCY_SIZE}"),
            middle,
        )
        return (
            paired.filter(f"size(middle_targets) <= {max_scan_size}")
            .drop("n_rest")
            .unionByName(matches)
        )

    middle_lists = select_middle_lists("true")
    list_sizes = adjacency.selectExpr(f"{owner} AS middle", "size(targets) AS n_upper")
    # A decimal takes three times as much space as a BIGINT.
    n_bytes = stats.n_bytes * (
        3 if "decimal" in dict(adjacency.dtypes)["targets"] else 1
    )
    # Always hint: Spark estimates the exploded side at the size of the lists and could broadcast it.
    can_broadcast = n_bytes <= settings.broadcast_bytes(adjacency.sparkSession)
    join_hint = "broadcast" if can_broadcast else "merge"
    if stats.n_sent <= stats.n_bytes or (can_broadcast and not stats.n_vast):
        return join_middle_lists(
            _explode_adjacency(select_low_lists("true"), middle), join_hint
        )

    long_lists = select_low_lists(_IS_LONG_ADJACENCY)
    long_list_arcs = _explode_adjacency(long_lists, middle).drop("targets")
    pull_arcs = hubs.join(long_list_arcs, middle_lists, ["middle"], hint=join_hint)
    pull_arcs = pull_arcs.filter(f"size(middle_targets) < n_rest / {_LOOKUP_COST}")
    push_arcs = (
        hubs.join(long_list_arcs, list_sizes, ["middle"], hint=join_hint)
        .filter(f"n_upper >= n_rest / {_LOOKUP_COST}")
        .repartition(settings.shuffle_partitions(adjacency.sparkSession), "low")
        .join(long_lists.hint("merge"), "low")
        .drop("n_upper")
    )
    pushed = join_middle_lists(
        _explode_adjacency(
            select_low_lists(f"NOT {_IS_LONG_ADJACENCY}"), middle
        ).unionByName(push_arcs),
        join_hint,
    )
    return pushed.unionByName(_probe_long_adjacency(pull_arcs, long_lists, middle))


def _probe_long_adjacency(
    arcs: DataFrame, long_lists: DataFrame, vertex_expr: str
) -> DataFrame:
    """Return one row per arc and target common to its short and long adjacency lists.

    Targets are matched on ``vertex_expr``. The first column of ``long_lists`` is ``low`` or
    ``middle``; ``arcs`` carries the short list of the other endpoint.
    """
    long_end, targets = long_lists.columns
    short_end = "middle" if long_end == "low" else "low"
    join_keys = [long_end, "high"]
    wedges = arcs.selectExpr(
        "low", "middle", "target AS via", f"explode({short_end}_targets) target"
    )
    wedges = wedges.selectExpr(
        "low", "middle", "via", f"{vertex_expr} AS high", f"target of_{short_end}"
    )
    closing_arcs = long_lists.selectExpr(long_end, f"explode({targets}) AS target")
    closing_arcs = closing_arcs.selectExpr(
        long_end, f"{vertex_expr} AS high", f"target AS of_{long_end}"
    )
    # Only middle lists can be skewed: any number of vertices may probe one of their arcs, whereas
    # an arc of a low list is probed only by that list's own targets.
    hot_keys = (
        HotKeys() if long_end == "low" else HotKeys.from_sample(wedges, join_keys)
    )
    target_arrays = "array(of_low) AS low_targets", "array(of_middle) AS middle_targets"
    matches = hot_keys.join(wedges, closing_arcs, join_keys, hint="merge")
    return matches.selectExpr("low", "via AS target", "middle", *target_arrays)


def _explode_adjacency(low_lists: DataFrame, middle: str) -> DataFrame:
    """Explode all but the last ``target``, with its index ``place`` and suffix size ``n_rest``."""
    return (
        low_lists.selectExpr("*", "size(targets) - 1 AS last")
        .selectExpr("*", "posexplode(slice(targets, 1, last)) AS (place, target)")
        .selectExpr("*", f"{middle} AS middle", "last - place AS n_rest")
        .drop("last")
    )


def list_triangles(links: DataFrame) -> DataFrame:
    """Return each set of three mutually linked vertices once, as ``a < b < c``."""
    return triangles(Graph.from_links(links))


def triangle_vertex_colors(links: DataFrame, vertex_colors: DataFrame) -> DataFrame:
    """Return the triangles with three coloured vertices, and their number of distinct colours.

    Colours are integers. A vertex with several colours uses the smallest.
    """
    labeled_triangles = triangles_with_corner_labels(
        links, vertex_colors.selectExpr("id", "color AS label")
    )
    return labeled_triangles.selectExpr(*_SORTED_CORNERS, _N_COLORS)


def triangle_edge_colors(links: DataFrame) -> DataFrame:
    """Return the triangles with three coloured edges, and their number of distinct colours.

    Colours are integers. An edge with several colours uses the smallest.
    """
    labeled_triangles = triangles_with_side_labels(
        links.selectExpr("src", "dst", "color AS label")
    )
    return labeled_triangles.selectExpr(*_SORTED_CORNERS, _N_COLORS)


def vertex_triangle_counts(links: DataFrame) -> DataFrame:
    """Return the degree, triangle count and local clustering coefficient of each vertex."""
    graph = Graph.from_links(links)
    endpoints = graph.edges.selectExpr("stack(2, a, b) AS id", "false AS is_corner")
    corners = triangles(graph).selectExpr(
        "stack(3, a, b, c) AS id", "true AS is_corner"
    )
    degree = F.col("degree")
    clustering = F.when(degree > 1, F.col("n_triangles") / (degree / 2 * (degree - 1)))
    return (
        endpoints.union(corners)
        .groupBy("id")
        .agg(
            F.count_if(~F.col("is_corner")).alias("degree"),
            F.count_if("is_corner").alias("n_triangles"),
        )
        .withColumn("clustering", clustering.otherwise(0.0))
    )


def two_color_triangle_census(links: DataFrame) -> DataFrame:
    """Count all vertex triples by number of red edges, where linked pairs are red and others blue.

    Only all-red triangles are enumerated. The other three counts are derived from the vertex, edge
    and wedge counts (Goodman 1959), so the blue complement graph is never built.
    """
    graph = Graph.from_links(links)
    n_triples = math.comb(graph.n_vertices, 3)
    n_wedges = graph.n_wedges
    n_edge_vertex_pairs = graph.n_edges * (graph.n_vertices - 2)
    red_count = triangles(graph).agg(F.count("*").cast("decimal(38, 0)").alias("red"))
    return red_count.selectExpr(f"""posexplode(array(
            {n_triples - n_edge_vertex_pairs + n_wedges}BD - red,
            {n_edge_vertex_pairs - 2 * n_wedges}BD + 3 * red,
            {n_wedges}BD - 3 * red,
            red
        )) AS (n_red, n_triangles)""")
