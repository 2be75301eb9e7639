"""Decompose a graph whose degrees are all even into rings (simple cycles), and order their edges.

Each task takes a bounded number of nearby edges and extracts every ring among them. It then
contracts each remaining path whose interior vertices have no other edge in the graph. The
contracted edges form the next, smaller level. The levels are then expanded in reverse, propagating
each contracted edge's ring position to its constituent edges. A ring of any length is therefore
numbered in a few levels, and no task has to hold all of it.
"""

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymesh import settings
from tallymesh.operators.graph.simple import degrees, join_ends
from tallymesh.plans.joins import materialize_with_hot_keys
from tallymesh.plans.scratch import measure, release
from tallymesh.plans.tasks import map_ranges, shipped

# If more than this fraction of a level's edges remains, the next level uses larger tasks.
_MAX_REMAINING_RATIO = 0.9

# A list of steps (directed edges). Within a task, step `2 * e` traverses edge `e` from `a` to `b`,
# and step `2 * e + 1` traverses it in reverse.
Walk = list[int]

_log = logging.getLogger(__name__)


def decompose_into_rings(edges: DataFrame) -> DataFrame:
    """Return the ``ring`` of each ``edge`` and its 1-based position ``place`` in that ring.

    ``edges`` must be materialized, with a unique numeric id ``edge`` and distinct endpoints
    ``a, b``. The sort keys ``near_a, near_b`` should be close for nearby vertices; this only
    affects performance. A ring is identified by one of its edge ids. Raises ``ValueError`` if a
    vertex has odd degree.
    """
    edges = edges.select("edge", "a", "b", "near_a", "near_b", F.expr("1L AS length"))
    position_exprs = (
        "edge",
        "length",
        "edge AS walk",
        "0L AS offset",
        "true AS is_reversed",
    )
    schema = edges.selectExpr(
        *position_exprs, "true AS is_closed", "struct(*) AS fused"
    ).schema.toNullable()
    n_edges = edges.count()
    task_rows = settings.rows_per_task(edges.sparkSession)
    levels = []
    while n_edges or not levels:
        vertices, hubs = materialize_with_hot_keys(degrees(edges), ["id"], "degree")
        # Partition by the lower-degree endpoint, so a hub's edges are colocated with its neighbours.
        locality_key = F.expr("if(degree_a <= degree_b, near_a, near_b)")
        n_tasks = math.ceil(n_edges / task_rows)
        edges_with_degrees = join_ends(edges, vertices, hubs)
        traced = map_ranges(
            edges_with_degrees,
            n_tasks,
            [locality_key, "edge"],
            _trace_rings_and_paths,
            schema,
        )
        level, stats = measure(traced, n=F.count("fused"))
        release(vertices)
        _log.info("Level %d leaves %d of %d edges open", len(levels), stats.n, n_edges)
        if stats.n and n_tasks == 1:
            raise ValueError(
                "The edges cannot be split into rings: a vertex has an odd degree."
            )
        if stats.n > _MAX_REMAINING_RATIO * n_edges:
            task_rows *= 2
        levels.append(level)
        edges = level.filter("fused IS NOT NULL").select("fused.*")
        n_edges = stats.n
    positions = None
    for level in reversed(levels):
        positions = _expand_ring_positions(level, positions)
    return positions.selectExpr("edge", "walk AS ring", "offset + 1 AS place")


def _expand_ring_positions(
    level: DataFrame, parent_positions: DataFrame | None
) -> DataFrame:
    """Resolve the ring (as ``walk``) and offset of a level's edges from the parent level's."""
    ring_edges = level.filter("is_closed").select(
        "edge", "length", "walk", "offset", "is_reversed"
    )
    if parent_positions is None:
        return ring_edges
    paths = parent_positions.toDF("walk", "path_length", "ring", "start", "is_turned")
    offset_expr = "start + if(is_turned, path_length - offset - length, offset)"
    path_edges = level.filter("NOT is_closed").join(paths, "walk")
    path_edges = path_edges.selectExpr(
        "edge", "length", "ring", offset_expr, "is_reversed <> is_turned"
    )
    return ring_edges.union(path_edges)


@shipped
def _trace_rings_and_paths(edges: pa.Table) -> pa.Table:
    """Return each edge's position in a ring or path.

    The first edge of a path also holds the contracted path in ``fused``.
    """
    origins, global_degrees = (
        _origin_values_by_step(edges, prefix).to_pylist() for prefix in ("", "degree_")
    )
    local_degrees = Counter(origins)
    local_vertices = {
        vertex
        for vertex, degree in zip(origins, global_degrees)
        if local_degrees[vertex] == degree
    }
    rings, forest = _extract_rings(origins)
    paths = list(_split_into_paths(forest, origins, local_vertices))
    edge_ids = edges["edge"].to_pylist()
    lengths = edges["length"].to_pylist()
    rows = []
    for walk_index, walk in enumerate(paths + rings):
        walk_id = edge_ids[walk[0] // 2]
        offset = 0
        is_closed = walk_index >= len(paths)
        for step in walk:
            edge = step // 2
            path_index = None if offset or is_closed else walk_index
            rows.append(
                (
                    edge_ids[edge],
                    lengths[edge],
                    walk_id,
                    offset,
                    step % 2 == 1,
                    is_closed,
                    path_index,
                )
            )
            offset += lengths[edge]
    *columns, path_indices = zip(*rows)
    columns.append(
        _contract_paths(edges, lengths, paths).take(pa.array(path_indices, pa.int64()))
    )
    names = ["edge", "length", "walk", "offset", "is_reversed", "is_closed", "fused"]
    return pa.table(columns, names)


def _origin_values_by_step(edges: pa.Table, prefix: str) -> pa.Array:
    """Interleave ``{prefix}a`` and ``{prefix}b``, giving the value at each step's origin vertex."""
    values = pa.concat_arrays(
        [*edges[f"{prefix}a"].chunks, *edges[f"{prefix}b"].chunks]
    )
    return values.take(np.arange(len(values)).reshape(2, -1).T.ravel())


def _contract_paths(
    edges: pa.Table, lengths: list[int], paths: list[Walk]
) -> pa.StructArray:
    """Contract each path into a single edge that takes the id of the path's first edge."""
    first_steps = np.array([path[0] for path in paths], np.int64)
    reversed_last_steps = np.array([path[-1] ^ 1 for path in paths], np.int64)
    fields = {"edge": edges["edge"].combine_chunks().take(first_steps // 2)}
    for prefix in "", "near_":
        values = _origin_values_by_step(edges, prefix)
        fields |= {
            f"{prefix}a": values.take(first_steps),
            f"{prefix}b": values.take(reversed_last_steps),
        }
    path_lengths = [sum(lengths[step // 2] for step in path) for path in paths]
    fields["length"] = pa.array(path_lengths, pa.int64())
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _extract_rings(origins: list[int]) -> tuple[list[Walk], list[int]]:
    """Extract rings by depth-first search, and return them with the forest of remaining steps."""
    out_steps = defaultdict(list)
    is_used = bytearray(len(origins) // 2)
    rings = []
    forest = []
    for step, origin in enumerate(origins):
        out_steps[origin].append(step)
    for vertex in out_steps:
        walk, depths = [], {vertex: 0}
        while out_steps[vertex] or walk:
            if not out_steps[vertex]:
                del depths[vertex]
                forest.append(walk.pop())
                vertex = origins[forest[-1]]
            elif not is_used[(step := out_steps[vertex].pop()) // 2]:
                is_used[step // 2], vertex = True, origins[step ^ 1]
                walk.append(step)
                if (depth := depths.setdefault(vertex, len(walk))) < len(walk):
                    rings.append(walk[depth:])
                    del walk[depth:]
                    for ring_step in rings[-1][1:]:
                        del depths[origins[ring_step]]
    return rings, forest


def _split_into_paths(
    forest: list[int], origins: list[int], local_vertices: set[int]
) -> Iterator[Walk]:
    """Split a forest into paths at every vertex except ``local_vertices`` with two forest edges."""
    out_steps = defaultdict(list)
    reverse_starts = set()
    for step in forest:
        out_steps[origins[step]].append(step)
        out_steps[origins[step ^ 1]].append(step ^ 1)
    contractible = {
        vertex
        for vertex in local_vertices & out_steps.keys()
        if len(out_steps[vertex]) == 2
    }
    for step in (
        step for vertex in out_steps.keys() - contractible for step in out_steps[vertex]
    ):
        if step not in reverse_starts:
            path = [step]
            while (vertex := origins[reverse_step := path[-1] ^ 1]) in contractible:
                path.append(sum(out_steps[vertex]) - reverse_step)
            reverse_starts.add(reverse_step)
            yield path
