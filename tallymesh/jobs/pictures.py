"""Batch jobs that rasterize triangles onto a grid."""

from pyspark.sql import DataFrame, SparkSession

from tallymesh.operators.raster.paint import fill_triangles, raster_tile_pyramid
from tallymesh.operators.raster.runs import defect_reason
from tallymesh.sources.files import (
    validate_disjoint_paths,
    quarantine_rejected,
    overwrite_parquet,
)
from tallymesh.sources.tables import read_table


def rasterize_shapes(
    spark: SparkSession, shapes_path: str, output_path: str, quarantine_path: str
) -> DataFrame:
    """Rasterize a Parquet table of shapes, write the cells to ``output_path`` and return them.

    Shapes with a null coordinate or zero area are written to ``quarantine_path``. A rerun
    overwrites both directories.
    """
    validate_disjoint_paths(spark, [shapes_path], [output_path, quarantine_path])
    shapes = read_table(spark, shapes_path, "shapes")
    quarantine_rejected(shapes.withColumn("reason", defect_reason()), quarantine_path)
    return overwrite_parquet(fill_triangles(shapes), output_path)


def build_tile_pyramid(
    spark: SparkSession, shapes_path: str, output_path: str
) -> DataFrame:
    """Write the tile pyramid of the rasterized shapes, partitioned by tile size, and return it."""
    validate_disjoint_paths(spark, [shapes_path], [output_path])
    shapes = read_table(spark, shapes_path, "shapes")
    return overwrite_parquet(
        raster_tile_pyramid(shapes), output_path, partition_by=["tile_size"]
    )
