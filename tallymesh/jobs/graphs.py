"""Batch job that classifies the triangles of a colored graph."""

from pyspark.sql import DataFrame, SparkSession

from tallymesh.operators.graph.triangles import (
    triangle_edge_colors,
    triangle_vertex_colors,
)
from tallymesh.sources.files import validate_disjoint_paths, overwrite_parquet
from tallymesh.sources.tables import read_table


def classify_triangles(
    spark: SparkSession, edges_path: str, colors_path: str | None, output_path: str
) -> DataFrame:
    """Count the colors of each triangle, write the result to ``output_path`` and return it.

    Uses the vertex colors at ``colors_path`` if given, and the edge colors otherwise.
    """
    validate_disjoint_paths(
        spark,
        [edges_path] if colors_path is None else [edges_path, colors_path],
        [output_path],
    )
    edges = read_table(spark, edges_path, "graph_edges")
    if colors_path is None:
        return overwrite_parquet(triangle_edge_colors(edges), output_path)
    vertex_colors = read_table(spark, colors_path, "vertex_colors")
    return overwrite_parquet(triangle_vertex_colors(edges, vertex_colors), output_path)
