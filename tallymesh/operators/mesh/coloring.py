"""Distributed first-fit (greedy) colouring of a triangle mesh.

Adjacent triangles get different colours, and each triangle has a neighbour of every lower colour.

Each pass partitions the uncoloured triangles into blocks of bounded size and assigns each side to
the lowest-numbered block that uses it. A task then sequentially colours the triangles whose three
sides its block owns. Tasks cannot conflict, so no colour is ever reassigned.

Blocks consist of runs of consecutive ids. If neighbours have close ids, the first pass colours
nearly everything; otherwise each pass still colours a constant fraction. Blocks depend only on the
data, so the result is independent of row order, partitioning and restarts. A pass processes only
the uncoloured triangles and the colours already used on their sides.

If a pass stalls on crowded sides (those shared by many triangles), the next pass co-locates the
triangles of each such side in one block. Only a side that is too crowded for any block falls back
to a distributed sort.
"""

import logging
import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymesh.operators.graph.simple import Graph
from tallymesh.operators.graph.vertex_coloring import first_fit_colors
from tallymesh.operators.mesh.crowded import color_teams
from tallymesh.operators.mesh.topology import SIDE, SharedSides, sides, valid_triangles
from tallymesh.plans.joins import (
    HotKeys,
    broadcast_or_salted_join,
    materialize_with_hot_keys,
)
from tallymesh.plans.scratch import StepCheckpointer, materialize, release
from tallymesh.plans.tasks import shipped

# Larger blocks mean fewer cross-block conflicts, so fewer triangles are deferred to another pass.
BLOCK_ROWS = 131_072
_RUNS_PER_BLOCK = 4

# Blocks handle sides with up to this many triangles, so their colours stay below three times that.
_MAX_PER_SIDE = 1024
_MAX_UNCROWDED_SIDE_SIZE = 3
# A triangle precedes three neighbours with at least this probability, so slower progress
# indicates crowded sides.
_MIN_PROGRESS = 0.25

_log = logging.getLogger(__name__)


class ColoringError(RuntimeError):
    """Raised when a colouring is incomplete or gives adjacent triangles the same colour."""


def color_triangles(
    mesh: DataFrame,
    block_rows: int = BLOCK_ROWS,
    progress: StepCheckpointer | None = None,
    n_valid: int | None = None,
) -> DataFrame:
    """Return the valid triangles with a first-fit ``color``.

    Colours range from 0 to 3 if no side is shared by more than two triangles. Pass ``n_valid``, the
    number of valid triangles, to avoid an extra scan.
    """
    uncolored = valid_triangles(mesh).withColumn("color", F.lit(None).cast("int"))
    n_valid = uncolored.count() if n_valid is None else n_valid
    return _first_fit(
        uncolored, n_valid, None, block_rows, progress or StepCheckpointer()
    )


def complete_coloring(
    triangles: DataFrame,
    block_rows: int = BLOCK_ROWS,
    progress: StepCheckpointer | None = None,
) -> DataFrame:
    """Fill in the null ``color`` values of valid triangles by first fit, keeping existing colours.

    The existing colours must not conflict. The input is read more than once.
    """
    pending = triangles.filter("color IS NULL")
    precolored = triangles.filter("color IS NOT NULL")
    colored = _first_fit(
        pending, pending.count(), precolored, block_rows, progress or StepCheckpointer()
    )
    return precolored.unionByName(colored)


def mesh_paint_repair(mesh: DataFrame) -> DataFrame:
    """Return a proper colouring that keeps each ``paint`` unless an earlier neighbour shares it."""
    triangles = valid_triangles(mesh).select("tri_id", "a", "b", "c", "paint")
    conflicts = SharedSides(triangles.filter(F.col("paint") >= 0), within=["paint"])
    to_recolor = (
        conflicts.links().selectExpr("dst AS tri_id", "true AS clashes").distinct()
    )
    keeps_paint = F.coalesce(
        (F.col("paint") >= 0) & F.col("clashes").isNull(), F.lit(False)
    )
    partial_coloring = triangles.join(to_recolor, "tri_id", "left").select(
        "tri_id",
        "a",
        "b",
        "c",
        keeps_paint.alias("kept"),
        F.when(keeps_paint, F.col("paint")).alias("color"),
    )
    return complete_coloring(materialize(partial_coloring)).select(
        "tri_id", "kept", "color"
    )


def mesh_corner_coloring(mesh: DataFrame) -> DataFrame:
    """Assign a first-fit ``color`` per ``vertex_id`` so that each triangle's vertices all differ."""
    edges = sides(valid_triangles(mesh)).selectExpr("u AS src", "v AS dst")
    return first_fit_colors(Graph.from_links(edges)).toDF("vertex_id", "color")


def validate_coloring(colored: DataFrame, n_triangles: int) -> None:
    """Raise :class:`ColoringError` unless all ``n_triangles`` are coloured without conflicts."""
    counts = (
        sides(colored.filter(F.col("color") >= 0), "color")
        .groupBy(*SIDE, "color")
        .count()
        .agg(
            F.sum("count").alias("n_sides"),
            F.count_if(F.col("count") > 1).alias("n_clashes"),
        )
        .first()
    )
    n_colored = (counts.n_sides or 0) // 3
    if n_colored != n_triangles or counts.n_clashes:
        raise ColoringError(
            f"{n_colored} of {n_triangles} triangles are coloured, with {counts.n_clashes} clashes."
        )


def _first_fit(
    pending: DataFrame,
    n_pending: int,
    given: DataFrame | None,
    block_rows: int,
    progress: StepCheckpointer,
) -> DataFrame:
    """Colour the pending triangles without conflicting with the precoloured ones in ``given``."""
    max_per_side = min(_MAX_PER_SIDE, block_rows)
    run_rows = max(1, block_rows // _RUNS_PER_BLOCK)
    used_colors = None if given is None else _colors_on_sides(given)
    colored_batches = []
    to_release = []
    is_stalled = False
    while n_pending:
        n_blocks = math.ceil(n_pending / block_rows)
        team_result = None
        grouped = pending.withColumn("together", F.expr(f"tri_id DIV {run_rows}"))
        if is_stalled:
            crowded, hot = _crowded_sides(
                pending, used_colors, min(_MAX_UNCROWDED_SIDE_SIZE, max_per_side)
            )
            to_release.append(crowded)
            if not (oversized := crowded.filter(F.col("n") > max_per_side)).isEmpty():
                team_result = color_teams(pending, used_colors, oversized, hot)
            elif n_blocks > 1:
                grouped = _group_by_crowded_sides(pending, crowded, hot)
        _log.info(
            "Colouring %d triangles in %s",
            n_pending,
            "teams" if team_result else "blocks",
        )
        pass_result = team_result or _color_blocks(
            grouped, used_colors, n_blocks, max_per_side, seed=len(colored_batches)
        )
        pass_result, metrics = progress.measure(
            pass_result.select(*pending.columns), n=F.count("color")
        )
        colored_batches.append(pass_result.filter("color IS NOT NULL"))
        pending = pass_result.filter("color IS NULL")
        is_stalled = not is_stalled and metrics.n < _MIN_PROGRESS * n_pending
        if n_pending := n_pending - metrics.n:
            new_colors = _colors_on_sides(colored_batches[-1])
            used_colors = _filter_taken_colors(
                new_colors if used_colors is None else used_colors.union(new_colors),
                pending,
                n_pending,
            )
            # Skip materializing the colours for a second pass that is almost certainly the last.
            if is_stalled or len(colored_batches) > 1 or n_pending > block_rows:
                used_colors = materialize(used_colors)
                release(*to_release)
                to_release = [used_colors]
    release(*to_release)
    return reduce(DataFrame.union, colored_batches or [pending])


def _colors_on_sides(colored: DataFrame) -> DataFrame:
    return sides(colored, "color").select(*SIDE, "color")


def _filter_taken_colors(
    used_colors: DataFrame, pending: DataFrame, n_pending: int
) -> DataFrame:
    """Filter the used colours to those on the sides of pending triangles."""
    pending_sides = sides(pending).select(*SIDE).distinct()
    return broadcast_or_salted_join(
        used_colors, pending_sides, 3 * n_pending, SIDE, "semi"
    )


def _crowded_sides(
    pending: DataFrame, used_colors: DataFrame, limit: int
) -> tuple[DataFrame, HotKeys]:
    """Return the sides whose triangle count ``n`` exceeds ``limit``, and their hot keys.

    The count includes both coloured and uncoloured triangles.
    """
    all_sides = sides(pending).select(*SIDE).union(used_colors.select(*SIDE))
    side_counts = all_sides.groupBy(*SIDE).agg(F.count("*").alias("n"))
    return materialize_with_hot_keys(side_counts.filter(F.col("n") > limit), SIDE, "n")


def _group_by_crowded_sides(
    pending: DataFrame, crowded: DataFrame, hot: HotKeys
) -> DataFrame:
    """Add a ``together`` grouping key that is equal for triangles with the same crowded sides."""
    group_keys = (
        hot.join(sides(pending, "tri_id"), crowded, SIDE, "semi")
        .groupBy("tri_id")
        .agg(F.bit_xor(F.xxhash64(*SIDE)).alias("together"))
    )
    keyed = pending.join(group_keys, "tri_id", "left")
    return keyed.withColumn("together", F.coalesce("together", "tri_id"))


def _color_blocks(
    pending: DataFrame,
    used_colors: DataFrame | None,
    n_blocks: int,
    max_per_side: int,
    seed: int,
) -> DataFrame:
    """Run one colouring pass over blocks hash-partitioned by the ``together`` key.

    Returns all pending triangles. Those deferred to a later pass have a null ``color``.
    """
    block_id = F.expr(f"pmod(xxhash64(together, {seed}), {n_blocks})")
    partitioned = pending.withColumn("block", block_id).drop("together", "color")
    side_owners = (
        sides(partitioned, "block AS bidder")
        .groupBy(*SIDE)
        .agg(F.expr("min(bidder) AS holder"), F.expr("count(*) AS n_waiting"))
    )
    if used_colors is None:
        side_owners = side_owners.withColumn(
            "colors", F.expr("CAST(array() AS ARRAY<INT>)")
        )
    else:
        colors_in_range = used_colors.filter(
            f"color BETWEEN 0 AND {3 * max_per_side}"
        ).groupBy(*SIDE)
        side_owners = side_owners.join(
            colors_in_range.agg(F.expr("collect_set(color) AS colors")), [*SIDE], "left"
        )
        # Spark takes quadratic time to write a run of null lists to Arrow.
        side_owners = side_owners.withColumn(
            "colors", F.expr("coalesce(colors, array())")
        )
    side_owners = side_owners.filter(
        f"n_waiting + array_size(colors) <= {max_per_side}"
    )
    output_schema = StructType(partitioned.schema.toNullable().fields[:-1]).add(
        "color", "integer"
    )
    blocks = partitioned.groupBy("block").cogroup(side_owners.groupBy("holder"))
    return blocks.applyInArrow(_color_block, output_schema)


@shipped
def _color_block(triangles: pa.Table, held: pa.Table) -> pa.Table:
    """Colour by first fit, in id order, the triangles whose three sides this block owns."""
    triangles = triangles.drop_columns("block").sort_by("tri_id")
    side_rows = _side_row_indices(triangles, held)
    owns_all_sides = (side_rows >= 0).all(axis=1)
    # Track each side's used colours in an arbitrary-precision bitmask.
    masks = [0] * len(held)
    assigned_colors = []
    used_colors = held["colors"].combine_chunks()
    for row, color in zip(
        pc.list_parent_indices(used_colors).to_pylist(),
        used_colors.flatten().to_pylist(),
    ):
        masks[row] |= 1 << color
    for ab, ac, bc in side_rows[owns_all_sides].tolist():
        used_mask = masks[ab] | masks[ac] | masks[bc]
        lowest_free_bit = ~used_mask & (used_mask + 1)
        assigned_colors.append(lowest_free_bit.bit_length() - 1)
        masks[ab] |= lowest_free_bit
        masks[ac] |= lowest_free_bit
        masks[bc] |= lowest_free_bit
    colors = np.zeros(len(triangles), np.int32)
    colors[owns_all_sides] = assigned_colors
    return triangles.append_column("color", pa.array(colors, mask=~owns_all_sides))


def _side_row_indices(triangles: pa.Table, held: pa.Table) -> np.ndarray:
    """Return the row index in ``held`` of each triangle's three sides, or -1 if not owned."""
    corners = np.sort([triangles[corner].to_numpy() for corner in "abc"], axis=0)
    vertices, (a, b, c) = np.unique(corners, return_inverse=True)
    u, v = (np.searchsorted(vertices, held[endpoint].to_numpy()) for endpoint in "uv")
    base = len(vertices)
    side_keys = np.column_stack([a * base + b, a * base + c, b * base + c])
    row_indices = pc.index_in(side_keys.ravel(), pa.array(u * base + v))
    return row_indices.fill_null(-1).to_numpy().reshape(-1, 3)
