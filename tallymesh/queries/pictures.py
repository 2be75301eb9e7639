"""Queries that rasterize triangles onto a grid and analyze their coverage."""

from pyspark.sql import DataFrame, SparkSession

from tallymesh.jobs.pictures import build_tile_pyramid, rasterize_shapes
from tallymesh.operators.raster import overlap, paint
from tallymesh.plans.scratch import new_folder
from tallymesh.queries.workspace import create_temp_paths
from tallymesh.sources.tables import load_table, table_path


def fill_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasterize shapes and write the resulting cells, quarantining degenerate shapes."""
    output_paths = create_temp_paths(spark, "picture", "cells", "quarantine")
    return rasterize_shapes(spark, table_path(data_dir, "shapes"), *output_paths)


def shape_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells each shape covers and how many remain visible after occlusion."""
    return paint.shape_visibility(load_table(spark, data_dir, "shapes"))


def raster_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a tile pyramid of the raster, with each tile's coverage and dominant color."""
    return build_tile_pyramid(
        spark, table_path(data_dir, "shapes"), new_folder(spark, "tiles")
    )


def shape_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping shapes and flag whether they have the same color."""
    return overlap.shape_overlap_pairs(load_table(spark, data_dir, "shapes"))
