"""CLI with one subcommand per job, for ``python -m tallymesh`` or ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from tallymesh.jobs import current_means, graphs, means, meshes, pairs, pictures
from tallymesh.models.catalog import MODELS
from tallymesh.queries.catalog import all_queries
from tallymesh.session import build_session
from tallymesh.sources.database import MODES, Database, get_jdbc_options
from tallymesh.sources.files import FORMATS, validate_disjoint_paths, overwrite_parquet
from tallymesh.sources.store import Store
from tallymesh.sources.tables import read_table
from tallymesh.streaming.flows import FanOutAlerts, PairReplies, PairWindows
from tallymesh.streaming.logs import PairCounts
from tallymesh.streaming.means import DecayedMeans, SlidingMeans
from tallymesh.streaming.triangles import Canvas, TriangleClosures

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], None]

STREAMS = {
    "pair-counts": PairCounts,
    "pair-windows": PairWindows,
    "fan-out-alerts": FanOutAlerts,
    "pair-replies": PairReplies,
    "decayed-means": DecayedMeans,
    "triangle-closures": TriangleClosures,
    "canvas": Canvas,
}

# An option is required unless it has a default.
_OPTION_SPECS = {
    "input": {"help": "file or folder to read"},
    "output": {"help": "folder for the result; earlier content is moved aside"},
    "quarantine": {"help": "folder for rejected rows, each with a reason"},
    "store": {"help": "folder in which the job keeps its tables from run to run"},
    "progress": {
        "default": None,
        "help": "folder for saved passes (spark.checkpoint.dir)",
    },
    "colors": {
        "default": None,
        "help": "Parquet table of vertex colours (those of the edges)",
    },
    "vertices": {"help": "Parquet table of vertex positions"},
    "spacing": {
        "default": 8,
        "type": int,
        "help": "side of the squares whose vertices merge",
    },
    "key-file": {
        "help": "file whose bytes are the secret key, kept off the command line"
    },
    "flows": {"help": "Parquet table of flows"},
    "fixes": {"help": "Parquet table of corrections"},
    "format": {"choices": FORMATS, "default": "csv"},
    "schema": {
        "default": None,
        "help": "columns and types, like 'site STRING, val DOUBLE'",
    },
    "url": {"help": "JDBC address of the database"},
    "table": {"help": "table name, optionally with its schema"},
    "user": {"default": None},
    "password-file": {
        "default": None,
        "help": "file with the password, kept off the command line",
    },
    "mode": {
        "choices": MODES,
        "default": "error",
        "help": "what to do if the table exists",
    },
    "job": {"choices": STREAMS},
    "kind": {"choices": MODELS},
    "model": {"help": "folder of the stored model"},
    "interval": {
        "default": None,
        "help": "keep running, looking for files every '1 minute' or so",
    },
    "complete-until": {
        "default": None,
        "type": datetime.fromisoformat,
        "help": "close the windows that only flows received before this time could fill",
    },
    "flush": {
        "default": False,
        "action": "store_true",
        "help": "close all windows, for good",
    },
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "as shown by list-queries",
    },
}
_DATABASE_OPTIONS = ("url", "table", "user", "password-file")
_COMMANDS: dict[Handler, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand with the given options, using its docstring as help."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[handler] = options
        return handler

    return register


@_register_command("input", "output", "quarantine")
def count_pairs(spark: SparkSession, args: Arguments) -> None:
    """Count the IP address pairs in a directory of text logs."""
    pairs.count_log_pairs(spark, args.input, args.output, args.quarantine)


@_register_command("input", "store")
def merge_logs(spark: SparkSession, args: Arguments) -> None:
    """Incrementally merge a directory's new log files into the stored pair counts."""
    pairs.merge_log_folder(spark, args.input, args.store)


@_register_command("input", "output", "key-file")
def share_pairs(spark: SparkSession, args: Arguments) -> None:
    """Export pair counts from Parquet flows, pseudonymizing the addresses with a secret key."""
    pairs.share_pair_counts(
        spark, args.input, args.output, Path(args.key_file).read_bytes()
    )


@_register_command("input", "flows", "output")
def attribute_logs(spark: SparkSession, args: Arguments) -> None:
    """Enrich Parquet log lines with the user last seen in the flows at each source address."""
    pairs.attribute_log_lines(spark, args.input, args.flows, args.output)


@_register_command("input", "output", "quarantine", "format", "schema")
def import_records(spark: SparkSession, args: Arguments) -> None:
    """Load text, CSV or Parquet files into a typed Parquet table."""
    means.import_records(
        spark, args.input, args.output, args.quarantine, args.format, args.schema
    )


@_register_command("input", "quarantine", *_DATABASE_OPTIONS, "mode")
def store_means(spark: SparkSession, args: Arguments) -> None:
    """Compute the mean per site and metric from CSV files and write it to a database table."""
    database = _database_from_args(spark, args)
    means.csv_means_to_database(
        args.input, args.quarantine, database, args.table, args.mode
    )


@_register_command("input", "store", *_DATABASE_OPTIONS)
def upsert_means(spark: SparkSession, args: Arguments) -> None:
    """Upsert daily means into a database table from a Parquet batch of readings."""
    batch = read_table(spark, args.input, "readings")
    current_means.upsert_daily_means(
        batch, args.store, _database_from_args(spark, args), args.table
    )


@_register_command("input", "fixes", "store", *_DATABASE_OPTIONS)
def correct_means(spark: SparkSession, args: Arguments) -> None:
    """Apply corrections to the stored means of Parquet readings, creating the table if needed."""
    readings = read_table(spark, args.input, "readings")
    database = _database_from_args(spark, args)
    if not database.exists(args.table):
        current_means.store_series_means(readings, args.store, database, args.table)
    corrections = read_table(spark, args.fixes, "reading_fixes")
    current_means.correct_series_means(
        readings, corrections, args.store, database, args.table
    )


@_register_command("input", "output", *_DATABASE_OPTIONS)
def audit_means(spark: SparkSession, args: Arguments) -> None:
    """Reconcile a database table of hourly means against Parquet readings."""
    validate_disjoint_paths(spark, [args.input], [args.output])
    readings = read_table(spark, args.input, "readings")
    database = _database_from_args(spark, args)
    overwrite_parquet(
        means.audit_hourly_means(readings, database, args.table), args.output
    )


@_register_command("input", *_DATABASE_OPTIONS)
def explain_means(spark: SparkSession, args: Arguments) -> None:
    """Store each probe's contribution to the daily changes in the means of Parquet readings."""
    readings = read_table(spark, args.input, "readings")
    means.store_mean_changes(readings, _database_from_args(spark, args), args.table)


@_register_command("input", "output", "quarantine", "progress")
def color_mesh(spark: SparkSession, args: Arguments) -> None:
    """Color a Parquet mesh so that triangles sharing an edge have different colors."""
    meshes.color_mesh(spark, args.input, args.output, args.quarantine, args.progress)


@_register_command("input", "store")
def store_mesh(spark: SparkSession, args: Arguments) -> None:
    """Color a Parquet mesh and store it for later edits."""
    meshes.store_colored_mesh(read_table(spark, args.input, "mesh"), args.store)


@_register_command("input", "store")
def edit_mesh(spark: SparkSession, args: Arguments) -> None:
    """Merge Parquet edits into a stored mesh, recoloring only the edited triangles."""
    meshes.apply_mesh_edits(read_table(spark, args.input, "mesh_edits"), args.store)


@_register_command("input", "vertices", "output", "spacing")
def simplify_mesh(spark: SparkSession, args: Arguments) -> None:
    """Simplify a Parquet mesh by merging nearby vertices, and write the result as two tables."""
    meshes.write_coarse_mesh(
        spark, args.input, args.vertices, args.output, args.spacing
    )


@_register_command("input", "vertices", "output")
def outline_mesh(spark: SparkSession, args: Arguments) -> None:
    """Write the boundaries of the same-color regions of a Parquet mesh as polygon rings."""
    meshes.write_polygons(spark, args.input, args.vertices, args.output)


@_register_command("input", "output")
def triangulate(spark: SparkSession, args: Arguments) -> None:
    """Build and color a single Delaunay mesh over the vertices of Parquet shapes."""
    meshes.triangulate_corners(spark, args.input, args.output)


@_register_command("input", "colors", "output")
def classify_triangles(spark: SparkSession, args: Arguments) -> None:
    """Find the triangles in a Parquet edge list and count their vertex or edge colors."""
    graphs.classify_triangles(spark, args.input, args.colors, args.output)


@_register_command("input", "output", "quarantine")
def paint(spark: SparkSession, args: Arguments) -> None:
    """Rasterize Parquet shapes onto a grid of cells."""
    pictures.rasterize_shapes(spark, args.input, args.output, args.quarantine)


@_register_command("input", "output")
def build_tiles(spark: SparkSession, args: Arguments) -> None:
    """Rasterize Parquet shapes and write a tile pyramid of the image."""
    pictures.build_tile_pyramid(spark, args.input, args.output)


@_register_command("job", "input", "store", "interval", "complete-until", "flush")
def stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job that watches a directory for new files."""
    job = STREAMS[args.job](spark, args.input, args.store)
    if args.complete_until:
        job.heartbeat(args.complete_until)
    if args.flush:
        job.end_feed()
    job.run(args.interval)


@_register_command("input", "store", *_DATABASE_OPTIONS, "interval")
def stream_means(spark: SparkSession, args: Arguments) -> None:
    """Maintain one-hour sliding-window means of streaming Parquet readings in a database table."""
    job = SlidingMeans(
        spark, args.input, args.store, _database_from_args(spark, args), args.table
    )
    job.run(args.interval)


@_register_command("kind", "input", "model")
def train(spark: SparkSession, args: Arguments) -> None:
    """Train a model on a Parquet table and save it."""
    validate_disjoint_paths(spark, [args.input], [args.model])
    model = MODELS[args.kind]
    model.train(model.read(spark, args.input), args.model)


@_register_command("kind", "input", "model", "output")
def predict(spark: SparkSession, args: Arguments) -> None:
    """Apply a saved model to a Parquet table."""
    validate_disjoint_paths(spark, [args.input, args.model], [args.output])
    model = MODELS[args.kind]
    overwrite_parquet(
        model.predict(model.read(spark, args.input), args.model), args.output
    )


@_register_command("store", "table", "output")
def export(spark: SparkSession, args: Arguments) -> None:
    """Export the latest version of a table in a job's store to a plain Parquet directory."""
    validate_disjoint_paths(spark, [args.store], [args.output])
    overwrite_parquet(Store(spark, args.store).read_named(args.table), args.output)


@_register_command("name", "input", "output")
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query on a directory containing the standard tables."""
    validate_disjoint_paths(spark, [args.input], [args.output])
    overwrite_parquet(all_queries()[args.name](spark, args.input), args.output)


def _database_from_args(spark: SparkSession, args: Arguments) -> Database:
    options = get_jdbc_options(spark)
    if args.user:
        options["user"] = args.user
    if args.password_file:
        options["password"] = Path(args.password_file).read_text().rstrip("\r\n")
    options.pop("url", None)
    return Database(spark, args.url, options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="tallymesh", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        for option in options:
            spec = _OPTION_SPECS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in spec, **spec
            )
    subparsers.add_parser("list-queries", help="Show the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    if args.command == "list-queries":
        for name, query_fn in all_queries().items():
            print(f"{name:30} {inspect.getdoc(query_fn)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallymesh").setLevel(logging.INFO)
    args.handler(build_session(f"tallymesh {args.command}"), args)
