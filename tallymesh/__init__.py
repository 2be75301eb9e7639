"""Spark jobs for IP address pair analysis, database-backed means, and triangle coloring.

The core operators are re-exported here; the rest are in the subpackages.
"""

from tallymesh.operators.graph.triangles import (
    list_triangles,
    triangle_edge_colors,
    triangle_vertex_colors,
)
from tallymesh.operators.mesh.coloring import color_triangles
from tallymesh.operators.pairs.counts import (
    ip_pair_cooccurrence,
    ip_pair_count,
    ip_pair_count_undirected,
    ip_pair_stats,
)
from tallymesh.operators.raster.paint import fill_triangles
from tallymesh.session import build_session
from tallymesh.sources.database import Database, write_database
from tallymesh.sources.files import read_records
from tallymesh.sources.tables import load_table

__version__ = "0.1.0"

__all__ = [
    "Database",
    "build_session",
    "fill_triangles",
    "ip_pair_cooccurrence",
    "ip_pair_count",
    "ip_pair_count_undirected",
    "ip_pair_stats",
    "list_triangles",
    "load_table",
    "read_records",
    "triangle_edge_colors",
    "triangle_vertex_colors",
    "write_database",
]
