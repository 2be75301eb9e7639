"""Explicit schemas for the input tables, so that jobs do not rely on schema inference."""

from pyspark.sql import DataFrame, SparkSession

from tallymesh.sources.files import read_records

SCHEMAS = {
    "flows": (
        "flow_id BIGINT, started_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, user_id BIGINT, "
        "src_ip STRING, dst_ip STRING, dst_port INT, protocol STRING, n_packets BIGINT, "
        "n_bytes BIGINT, duration_ms BIGINT, hostile INT"
    ),
    "log_lines": "line_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, line STRING",
    "subnets": "cidr STRING, zone_name STRING, site STRING",
    "readings": (
        "reading_id BIGINT, probe_id BIGINT, metric STRING, measured_at TIMESTAMP_NTZ, "
        "received_at TIMESTAMP_NTZ, val DOUBLE, n_samples INT"
    ),
    "reading_fixes": (
        "fix_id BIGINT, reading_id BIGINT, fixed_at TIMESTAMP_NTZ, kind STRING, val DOUBLE"
    ),
    "reading_lines": "line_id BIGINT, file_name STRING, line STRING",
    "mesh": "tri_id BIGINT, figure_id BIGINT, a BIGINT, b BIGINT, c BIGINT, paint INT",
    "mesh_vertices": "vertex_id BIGINT, x BIGINT, y BIGINT",
    "mesh_edits": (
        "edit_id BIGINT, tri_id BIGINT, edited_at TIMESTAMP_NTZ, kind STRING, figure_id BIGINT, "
        "a BIGINT, b BIGINT, c BIGINT"
    ),
    "graph_edges": "src BIGINT, dst BIGINT, color INT, added_at TIMESTAMP_NTZ",
    "vertex_colors": "id BIGINT, color INT",
    "shapes": (
        "tri_id BIGINT, x1 BIGINT, y1 BIGINT, x2 BIGINT, y2 BIGINT, x3 BIGINT, y3 BIGINT, color INT"
    ),
}

# Schema of the measurement CSV files uploaded by sites.
MEASUREMENT_SCHEMA = "site STRING, metric STRING, measured_at TIMESTAMP_NTZ, val DOUBLE"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files using the named table's schema."""
    return read_records(spark, path, "parquet", SCHEMAS[name])


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), name)
