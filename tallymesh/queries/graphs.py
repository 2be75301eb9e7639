"""Graph triangle and colouring queries."""

from pyspark.sql import DataFrame, SparkSession

from tallymesh.jobs.graphs import classify_triangles
from tallymesh.operators.graph import (
    edge_coloring,
    estimates,
    triangles,
    truss,
    vertex_coloring,
)
from tallymesh.plans.scratch import new_folder
from tallymesh.sources.tables import load_table, table_path


def list_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each triangle in the graph exactly once."""
    return triangles.list_triangles(load_table(spark, data_dir, "graph_edges"))


def triangle_vertex_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each triangle by its vertex colours and write the result."""
    edges_path, colors_path = (
        table_path(data_dir, name) for name in ("graph_edges", "vertex_colors")
    )
    return classify_triangles(
        spark, edges_path, colors_path, new_folder(spark, "triangles")
    )


def triangle_edge_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each triangle with its number of distinct edge colours."""
    return triangles.triangle_edge_colors(load_table(spark, data_dir, "graph_edges"))


def vertex_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triangle count and clustering coefficient of each vertex."""
    return triangles.vertex_triangle_counts(load_table(spark, data_dir, "graph_edges"))


def two_color_triangle_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triad census: count all vertex triples by how many edges they contain."""
    return triangles.two_color_triangle_census(
        load_table(spark, data_dir, "graph_edges")
    )


def triangle_truss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 4-truss: the maximal subgraph where every edge is in at least two triangles."""
    return truss.triangle_truss(load_table(spark, data_dir, "graph_edges"))


def graph_vertex_coloring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour the graph so that adjacent vertices differ, giving every triangle three colours."""
    return vertex_coloring.graph_vertex_coloring(
        load_table(spark, data_dir, "graph_edges")
    )


def edge_coloring_few_monochrome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a two-colouring of the edges with few monochromatic triangles."""
    return edge_coloring.edge_coloring_few_monochrome(
        load_table(spark, data_dir, "graph_edges")
    )


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count and transitivity without enumerating triangles."""
    return estimates.approx_triangle_count(load_table(spark, data_dir, "graph_edges"))
