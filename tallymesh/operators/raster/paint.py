"""Rasterize triangles in z-order, with the highest ``tri_id`` on top.

Visibility is resolved per *strip* (64 cells of one row, stored as a BIGINT bitmask) instead of per
cell. This shuffles up to 64 times fewer rows, and counts never need to expand strips into cells.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymesh import settings
from tallymesh.operators.raster.runs import covered_runs


def visible_strips(shapes: DataFrame) -> DataFrame:
    """Return each shape's visible cells as strips: row ``y``, starting x ``left`` and ``mask``."""
    first_bit = "int(greatest(x_from - left, 0))"
    last_bit = "int(least(x_to - left, 63))"
    mask = F.expr(
        f"shiftleft(-1L, {first_bit}) & shiftrightunsigned(-1L, 63 - {last_bit})"
    )
    strips = (
        covered_runs(shapes, "tri_id", "color")
        .withColumn("left", F.expr("explode(sequence(x_from & -64, x_to, 64))"))
        .withColumn("mask", mask)
    )
    # A strip has only 2,080 possible runs. Keeping the topmost shape per run bounds the window
    # partition size, no matter how many shapes overlap.
    topmost_runs = strips.groupBy("y", "left", "mask").agg(
        F.max("tri_id").alias("tri_id"), F.max_by("color", "tri_id").alias("color")
    )
    occluder_window = (
        Window.partitionBy("y", "left")
        .orderBy(F.desc("tri_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    occlusion_mask = F.coalesce(F.bit_or("mask").over(occluder_window), F.lit(0))
    return (
        topmost_runs.repartition(
            settings.shuffle_partitions(shapes.sparkSession), "y", "left"
        )
        .withColumn("mask", F.col("mask").bitwiseAND(F.bitwise_not(occlusion_mask)))
        .filter(F.col("mask") != 0)
    )


def fill_triangles(shapes: DataFrame) -> DataFrame:
    """Return each covered cell ``x, y`` with the ``tri_id`` and ``color`` of its topmost shape."""
    return _split_strips(visible_strips(shapes), width=1).select(
        "x", "y", "tri_id", "color"
    )


def shape_visibility(shapes: DataFrame) -> DataFrame:
    """Count covered and visible cells per shape, and flag fully occluded shapes as ``hidden``."""
    partial_counts = (
        shapes.selectExpr("tri_id", "0L AS n_covered", "0L AS n_visible")
        .union(
            covered_runs(shapes, "tri_id").selectExpr(
                "tri_id", "x_to - x_from + 1", "0L"
            )
        )
        .union(
            visible_strips(shapes).selectExpr("tri_id", "0L", "bigint(bit_count(mask))")
        )
    )
    return (
        partial_counts.groupBy("tri_id")
        .agg(
            F.sum("n_covered").alias("n_covered"), F.sum("n_visible").alias("n_visible")
        )
        .withColumn("hidden", F.expr("n_covered > 0 AND n_visible = 0"))
    )


def raster_tile_pyramid(
    shapes: DataFrame, tile_sizes: Sequence[int] = (4, 16, 64, 256)
) -> DataFrame:
    """Return the covered cell count and most frequent non-null colour per tile, at each tile size.

    Tile sizes must be powers of two. Ties are broken by the smallest colour.
    """
    if any(size < 1 or size.bit_count() != 1 for size in tile_sizes):
        raise ValueError("Tile sizes must be powers of two.")
    stack_args = ", ".join(
        f"{size}, shiftright(x, {size.bit_length() - 1}), shiftright(y, {size.bit_length() - 1})"
        for size in tile_sizes
    )
    tile_keys = ("tile_size", "tile_x", "tile_y")
    color, n_cells = F.col("color"), F.col("n_cells")
    return (
        _split_strips(visible_strips(shapes), width=min(*tile_sizes, 32))
        .selectExpr(
            "*", f"stack({len(tile_sizes)}, {stack_args}) AS ({', '.join(tile_keys)})"
        )
        .groupBy(*tile_keys, color)
        .agg(F.sum(n_cells).alias("n_cells"))
        .groupBy(*tile_keys)
        .agg(
            F.sum(n_cells).alias("n_cells"),
            F.min(F.when(color.isNotNull(), F.struct(-n_cells, color)))["color"].alias(
                "color"
            ),
        )
    )


def color_areas(cells: DataFrame) -> DataFrame:
    """Count the cells and distinct visible shapes per colour in a rasterized image."""
    return (
        cells.groupBy("color", "tri_id")
        .count()
        .groupBy("color")
        .agg(F.sum("count").alias("n_cells"), F.count("*").alias("n_shapes"))
    )


def _split_strips(strips: DataFrame, width: int) -> DataFrame:
    """Split strips into non-empty segments of ``width`` cells, adding start ``x`` and ``n_cells``."""
    # Scan only from the lowest set bit to approximately the highest.
    low_bit = (
        f"bit_count(if(mask = {-(1 << 63)}L, ~mask, ~mask & (mask - 1))) & {-width}"
    )
    high_bit = "if(mask < 0, 63, least(int(log2(mask)) + 1, 63))"
    n_cells = f"bit_count(shiftrightunsigned(mask, bit) & {(1 << width) - 1}L)"
    return (
        strips.withColumn(
            "bit", F.expr(f"explode(sequence({low_bit}, {high_bit}, {width}))")
        )
        .withColumns({"x": F.expr("left + bit"), "n_cells": F.expr(n_cells)})
        .filter(F.col("n_cells") > 0)
    )
