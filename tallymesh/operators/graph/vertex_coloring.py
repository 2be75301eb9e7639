"""Parallel first-fit (greedy) vertex colouring.

Each iteration hash-partitions the uncoloured vertices into numbered blocks. A vertex is deferred
(``waits``) if it has an uncoloured neighbour in an earlier block. One task per block colours the
other vertices sequentially, so tasks never conflict and every vertex has a neighbour of each
smaller colour. This is the algorithm of Jones and Plassmann (1993) applied to blocks instead of
single vertices. Blocks depend only on ids, so the result is independent of input partitioning.
"""

import logging
import math
from collections import defaultdict
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymesh.operators.graph.simple import Graph, degrees
from tallymesh.plans.scratch import measure, release
from tallymesh.plans.tasks import shipped

BLOCK_ROWS = 65_536

_log = logging.getLogger(__name__)


def graph_vertex_coloring(links: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return each vertex's ``degree`` and a ``color`` in [0, degree] that no neighbour shares."""
    graph = Graph.from_links(links)
    return degrees(graph.edges).join(first_fit_colors(graph, block_rows), "id")


def first_fit_colors(graph: Graph, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Assign each ``id`` a ``color``, using blocks of about ``block_rows`` vertices and edges."""
    # A constraint is an edge between uncoloured vertices, or a self-loop that records a colour
    # already `taken` by a neighbour.
    constraints = graph.edges.selectExpr("a", "b", "int(NULL) AS taken")
    n_vertices = graph.n_vertices
    n_edges = graph.n_edges
    color_batches = []
    while True:
        n_blocks = math.ceil(
            max(1, n_vertices / block_rows, math.sqrt(n_edges / block_rows))
        )
        _log.info("Colouring %d vertices in %d blocks", n_vertices, n_blocks)
        colors, color_stats = measure(
            _color_vertex_blocks(constraints, n_blocks, len(color_batches)),
            n=F.count("*"),
        )
        color_batches.append(colors)
        n_vertices -= color_stats.n
        if not n_vertices:
            return reduce(DataFrame.union, color_batches)
        remaining, edge_stats = measure(
            _remaining_constraints(graph, constraints, colors),
            n=F.expr("count_if(a <> b)"),
        )
        release(constraints)
        constraints, n_edges = remaining, edge_stats.n


def _color_vertex_blocks(constraints: DataFrame, n_blocks: int, seed: int) -> DataFrame:
    def assign_block(vertex: str) -> Column:
        return F.pmod(F.xxhash64(vertex, F.lit(seed)), F.lit(n_blocks))

    # Cross-block edges become self-loops and are deduplicated, so a hub adds few rows to its block.
    endpoint_exprs = (
        f"block_{endpoint}, {endpoint}, if(block_a = block_b, {other}, {endpoint}), block_{other} < block_{endpoint}"
        for endpoint, other in ("ab", "ba")
    )
    return (
        constraints.withColumns(
            {"block_a": assign_block("a"), "block_b": assign_block("b")}
        )
        .selectExpr(
            f"stack(2, {', '.join(endpoint_exprs)}) AS (block, id, other, waits)",
            "taken",
        )
        .distinct()
        .groupBy("block")
        .applyInArrow(_color_block, "id BIGINT, color INT")
    )


@shipped
def _color_block(facts: pa.Table) -> pa.Table:
    """Colour a block's non-deferred vertices by first fit, most constrained first."""
    deferred_ids = facts["id"].filter(facts["waits"])
    facts = facts.filter(pc.invert(pc.is_in(facts["id"], deferred_ids)))
    neighbors = defaultdict(list)
    taken_colors = defaultdict(list)
    columns = (
        facts[name].fill_null(-1).to_numpy().tolist()
        for name in ("id", "other", "taken")
    )
    for vertex, neighbor, color in zip(*columns):
        neighbors[vertex].append(neighbor)
        taken_colors[vertex].append(color)
    colors = {}
    for vertex in sorted(neighbors, key=lambda v: (-len(neighbors[v]), v)):
        used_colors = {*taken_colors[vertex], *map(colors.get, neighbors[vertex])}
        color = 0
        while color in used_colors:
            color += 1
        colors[vertex] = color
    schema = pa.schema({"id": pa.int64(), "color": pa.int32()})
    return pa.table([list(colors), list(colors.values())], schema=schema)


def _remaining_constraints(
    graph: Graph, constraints: DataFrame, colors: DataFrame
) -> DataFrame:
    """Return the constraints on uncoloured vertices; edges to coloured ones become self-loops."""
    return (
        graph.join_ends(constraints, colors, "left")
        .filter("color_a IS NULL OR color_b IS NULL")
        .selectExpr(
            "if(color_a IS NULL, a, b) AS a",
            "if(color_b IS NULL, b, a) AS b",
            "coalesce(taken, color_a, color_b) AS taken",
        )
    )
