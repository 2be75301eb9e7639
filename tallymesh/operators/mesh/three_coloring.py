"""Three-coloring of ordinary patches, for which greedy first-fit coloring may use four colors.

A patch is *ordinary* if its adjacency graph has maximum degree at most 3 and is not the complete
graph K4. By Brooks' theorem, such a patch is 3-colorable. First-fit leaves a few *gaps*: triangles
whose neighbors already use all three colors. A gap takes the color of a neighbor (the *donor*),
which either switches to a free color or becomes the new gap. These walks terminate quickly
(Panconesi and Srinivasan 1995), and all gaps are processed in parallel, so a patch never has to be
collected into a single task.
"""

import itertools
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymesh import settings
from tallymesh.operators.graph.components import connected_components
from tallymesh.operators.mesh.coloring import color_triangles
from tallymesh.operators.mesh.topology import SIDE, SharedSides, sides, valid_triangles
from tallymesh.plans.joins import HotKeys, join_group_summary
from tallymesh.plans.scratch import materialize, measure, release

_GAP_COLOR = 3
_TRIANGLE_COLUMNS = ("tri_id", "a", "b", "c")

_log = logging.getLogger(__name__)


def mesh_three_coloring(mesh: DataFrame) -> DataFrame:
    """Return a proper ``color`` and an ``ordinary`` flag per triangle; ordinary patches use 0-2."""
    triangles = valid_triangles(mesh).select(*_TRIANGLE_COLUMNS)
    labeled = color_triangles(triangles).join(
        _label_patches(triangles), "tri_id", "left"
    )
    first_fit, metrics = measure(labeled.fillna({"ordinary": True}), n=F.count("*"))
    recolored = _recolor_gaps(first_fit.filter("ordinary").drop("ordinary"), metrics.n)
    return first_fit.join(
        recolored.toDF("tri_id", "new_color"), "tri_id", "left"
    ).select("tri_id", "ordinary", F.coalesce("new_color", "color").alias("color"))


def _label_patches(triangles: DataFrame) -> DataFrame:
    """Return the ``component`` and its ``ordinary`` flag for each ``tri_id`` with a neighbor."""
    edges = materialize(
        SharedSides(triangles)
        .links()
        .groupBy("src", "dst")
        .agg(F.max("n").alias("on_side"))
    )
    components = connected_components(edges).select("id", "component")
    # The edges cover every adjacent pair unless four or more triangles share a side, in which case
    # the patch is not ordinary anyway.
    degrees = (
        edges.selectExpr("stack(2, src, dst) AS id", "on_side")
        .groupBy("id")
        .agg(F.count("*").alias("degree"), F.max("on_side").alias("on_side"))
    )
    exceeds_max_degree = F.greatest(F.max("degree"), F.max("on_side")) > 3
    is_k4 = (F.count("*") == 4) & (F.min("degree") == 3)
    patches = (
        degrees.join(components, "id")
        .groupBy("component")
        .agg(F.count("*").alias("n"), (~exceeds_max_degree & ~is_k4).alias("ordinary"))
    )
    labels = join_group_summary(components, patches, ["component"], "n")
    return labels.selectExpr("id AS tri_id", "component", "ordinary")


def _recolor_gaps(mesh: DataFrame, n_triangles: int) -> DataFrame:
    """Resolve all gaps iteratively and return the final ``color`` of each visited ``tri_id``.

    Only these few triangles are shuffled and rewritten; the rest of the mesh is only scanned.
    If the mesh spans several tasks, finished patches are pruned each time most of the remaining
    gaps have been resolved.
    """
    is_gap = F.col("color") == _GAP_COLOR
    visited = mesh.filter(is_gap).drop("component")
    stale_dfs = ()
    n_gaps_before = 0
    for seed in itertools.count():
        visited, metrics = measure(visited, n_gaps=F.count_if(is_gap))
        release(*stale_dfs)
        _log.info("%d triangles still need a fourth colour", metrics.n_gaps)
        if not metrics.n_gaps:
            break
        n_gaps_before = n_gaps_before or metrics.n_gaps
        is_large = n_triangles > settings.rows_per_task(mesh.sparkSession)
        if is_large and 8 * metrics.n_gaps <= n_gaps_before:
            pruned, pruned_metrics = measure(
                _triangles_in_gap_patches(visited.filter(is_gap), mesh), n=F.count("*")
            )
            release(mesh)
            mesh = pruned
            n_triangles = pruned_metrics.n
            n_gaps_before = metrics.n_gaps
        current = (
            mesh.drop("component").join(visited, "tri_id", "anti").unionByName(visited)
        )
        triangle_sides = sides(current, "*").drop("apex")
        neighbors = materialize(_gap_neighbors(visited.filter(is_gap), triangle_sides))
        updates = _resolve_move_conflicts(
            _propose_moves(neighbors, triangle_sides, seed)
        )
        stale_dfs = visited, neighbors
        visited = (
            visited.unionByName(updates, allowMissingColumns=True)
            .groupBy(*_TRIANGLE_COLUMNS)
            .agg(F.coalesce(F.max("new_color"), F.max("color")).alias("color"))
        )
    return visited.select("tri_id", "color")


def _triangles_in_gap_patches(gaps: DataFrame, mesh: DataFrame) -> DataFrame:
    """Filter the mesh to patches that contain at least one gap."""
    patches = materialize(
        mesh.join(gaps, "tri_id", "semi").select("component").distinct()
    )
    return HotKeys.from_sample(mesh, ["component"]).join(
        mesh, patches, ["component"], "semi"
    )


def _gap_neighbors(gaps: DataFrame, triangle_sides: DataFrame) -> DataFrame:
    """Join each ``gap`` to its adjacent triangles."""
    return (
        sides(gaps, f"struct({', '.join(_TRIANGLE_COLUMNS)}) AS gap")
        .join(triangle_sides, list(SIDE))
        .filter("tri_id <> gap.tri_id")
        .select("gap", *_TRIANGLE_COLUMNS, "color")
    )


def _propose_moves(
    neighbors: DataFrame, triangle_sides: DataFrame, seed: int
) -> DataFrame:
    """Propose one recoloring move per gap.

    ``writes`` holds the triangles to recolor, and ``reads`` holds the IDs of the triangles whose
    colors the move depends on.
    """

    def first_free_color_sql(mask: str) -> str:
        return f"bit_count({mask} ^ ({mask} + 1)) - 1"

    def write_entry_sql(triangle: str, color: str) -> str:
        return f"{triangle}.tri_id, struct({triangle}.*, {color} AS new_color)"

    triangle_struct = f"struct({', '.join(_TRIANGLE_COLUMNS)})"
    # Prefer a donor that can switch to a free color; break ties with a seeded hash.
    candidate = f"""struct({first_free_color_sql("around")} AS donor_color, xxhash64(gap, donor, {seed}) AS lot,
                       donor, donated, reads)"""
    return (
        sides(neighbors, "gap", f"{triangle_struct} AS donor", "color AS donated")
        .join(triangle_sides, list(SIDE))
        .repartition("gap")
        .groupBy("gap", "donor", "donated")
        .agg(
            F.expr("bit_or(1 << color) & 7 AS around"),
            F.collect_set("tri_id").alias("reads"),
        )
        .groupBy("gap")
        .agg(
            F.expr(f"{first_free_color_sql('(bit_or(1 << donated) & 7)')} AS free"),
            F.expr(f"min({candidate}) AS best"),
            F.collect_set("donor.tri_id").alias("neighbors"),
        )
        .select("*", "best.*")
        .selectExpr(
            "struct(lot, gap.tri_id) AS rank",
            "array_union(neighbors, reads) AS reads",
            f"""if(free < {_GAP_COLOR},
                   map({write_entry_sql("gap", "free")}),
                   map({write_entry_sql("gap", "donated")}, {write_entry_sql("donor", "donor_color")})
                ) AS writes""",
        )
    )


def _resolve_move_conflicts(moves: DataFrame) -> DataFrame:
    """Return triangles with their ``new_color`` from moves that have no higher-priority conflict."""
    # A lower rank means higher priority. A write conflicts with any other move that uses the same
    # triangle, while a read conflicts only with a write.
    min_conflicting_rank = """if(written IS NULL,
                  min(if(written IS NULL, NULL, rank)) OVER (PARTITION BY used),
                  min(rank) OVER (PARTITION BY used))"""
    return (
        moves.withColumn("used", F.explode("reads"))
        .selectExpr("rank", "used", "try_element_at(writes, used) AS written")
        .selectExpr("*", f"rank > {min_conflicting_rank} AS gives_way")
        .selectExpr("*", "max(gives_way) OVER (PARTITION BY rank) AS waits")
        .filter("waits IS NOT TRUE AND written IS NOT NULL")
        .select("written.*")
    )
