"""Estimate a graph's triangle count by sampling wedges (two-edge paths)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymesh.operators.graph.simple import Graph, choose_two
from tallymesh.operators.graph.triangles import build_adjacency_lists, orient_by_degree
from tallymesh.plans.scratch import measure

# The initial sample size assumes that one in this many degree-oriented wedges is closed.
_EXPECTED_WEDGES_PER_HIT = 20


def approx_triangle_count(links: DataFrame, min_hits: int = 3000) -> DataFrame:
    """Return one row with exact edge and wedge counts, and estimated triangles and transitivity.

    With edges oriented towards their higher-degree endpoint, each triangle closes exactly one pair
    of out-edges of the same vertex. These pairs are sampled at a fixed stride, and the sample grows
    until ``min_hits`` are closed, for a relative standard error of ``1 / sqrt(min_hits)``. A graph
    with fewer than ``min_hits`` triangles is counted exactly.
    """
    graph = Graph.from_links(links)
    adjacency, wedge_metrics = measure(
        build_adjacency_lists(orient_by_degree(graph)).selectExpr(
            "low", "sort_array(targets) AS targets"
        ),
        n_wedges=F.sum(choose_two("size(targets)")).cast("double"),
    )
    stride = max(
        1, int((wedge_metrics.n_wedges or 0) / (_EXPECTED_WEDGES_PER_HIT * min_hits))
    )
    while True:
        closed_wedges, sample_metrics = measure(
            _sample_closed_wedges(adjacency, graph.edges, stride), hits=F.sum("n")
        )
        hits = sample_metrics.hits or 1
        if hits >= min_hits or stride == 1:
            break
        stride = max(1, stride * hits // (2 * min_hits))
    return closed_wedges.selectExpr(
        f"{graph.n_edges}L AS n_edges",
        f"{graph.n_wedges}L AS n_wedges",
        f"coalesce(sum(n), 0) * {stride} AS triangles_estimate",
    ).withColumn(
        "transitivity", F.expr("try_divide(3D * triangles_estimate, n_wedges)")
    )


def _sample_closed_wedges(
    adjacency: DataFrame, edges: DataFrame, stride: int
) -> DataFrame:
    """Count sampled closed wedges per closing edge.

    Each target is paired with every ``stride``-th later target, starting from a hashed offset.
    """
    return (
        adjacency.select("*", F.posexplode("targets").alias("place", "a"))
        .withColumn("start", F.expr(f"place + 1 + pmod(xxhash64(low, a), {stride}L)"))
        .filter("start < size(targets)")
        .withColumn(
            "partner", F.expr(f"explode(sequence(start, size(targets) - 1, {stride}L))")
        )
        .groupBy("a", F.expr("targets[int(partner)]").alias("b"))
        .agg(F.count("*").alias("n"))
        .join(edges, ["a", "b"])
    )
