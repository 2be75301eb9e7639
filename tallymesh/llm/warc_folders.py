"""Write and read archive directories with all-or-nothing visibility.

Tasks write and rename their own files, so the driver makes no per-file calls. The output of each
task's successful attempt is listed in a manifest, which Spark commits. Until then, a marker file
flags the directory as unfinished. Files from failed or duplicate attempts are not in the manifest.
"""

import itertools
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymesh.plans.joins import broadcast_or_salted_join
from tallymesh.plans.scratch import measure
from tallymesh.sources.filesystem import FileSystem, replacing

_MANIFEST_SCHEMA = "name STRING, n_bytes BIGINT"
_RUN_PREFIX_PATTERN = r"^(archives-[0-9a-f]{32})\b"
_MARKER_TEXT = (
    "Once finished, this folder's archives are those listed in its manifest.\n"
)
# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3"}


class IncompleteArchivesError(RuntimeError):
    """Raised when an archive directory was only partially written, or has since lost files."""


def write_archive_files(
    df: DataFrame, path: str, encode: Callable[[bytes], bytes], file_bytes: int
) -> None:
    """Write the encoded values of a binary column to ``*.warc.gz`` files of about ``file_bytes``.

    Existing content at ``path`` is moved aside at the end. Executors open the path through Arrow,
    so it must be on a shared disk, HDFS or an object store that Arrow has credentials for.
    """
    spark = df.sparkSession
    run_prefix = f"archives-{uuid.uuid4().hex}"
    with replacing(spark, path) as output_dir:
        filesystem = FileSystem(spark, output_dir)
        scheme, _, location = filesystem.qualified(output_dir).partition(":")
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            members = (
                encode(value) for batch in batches for value in batch[0].to_pylist()
            )
            prefix = f"{run_prefix}-{TaskContext.get().taskAttemptId():06d}"
            if sizes := _write_files(uri, prefix, members, file_bytes):
                yield pa.record_batch(
                    {"name": list(sizes), "n_bytes": list(sizes.values())}
                )

        filesystem.create_text(f"{output_dir}/{run_prefix}.unfinished", _MARKER_TEXT)
        df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.json(
            f"{output_dir}/{run_prefix}.manifest", compression="none"
        )
        filesystem.rename(
            f"{output_dir}/{run_prefix}.unfinished",
            f"{output_dir}/{run_prefix}.finished",
        )


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``path`` and ``content`` of the archives under a path, skipping orphaned task output.

    Raises :class:`IncompleteArchivesError` unless every directory that :func:`write_archive_files`
    started there is complete. Archives from other writers have no manifest and are read as is.
    """

    def read_matching(
        file_format: str, pattern: str, schema: str | None = None
    ) -> DataFrame:
        reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
        return reader.load(path, file_format, schema)

    file_name = F.substring_index("path", "/", -1).alias("name")
    run_prefix = F.regexp_extract("name", _RUN_PREFIX_PATTERN, 1)
    existing_files = (
        read_matching("binaryFile", "archives-*")
        .select(file_name, "length")
        .filter(run_prefix != "")
    )
    manifest = read_matching("json", "part-*.json", _MANIFEST_SCHEMA)
    manifest = manifest.filter(F.col("_metadata.file_path").contains(".manifest/"))
    finished_runs = manifest.select(run_prefix.alias("finished_run")).distinct()
    orphan_files, metrics = measure(
        existing_files.join(manifest, "name", "full").join(
            finished_runs, run_prefix == F.col("finished_run"), "left"
        ),
        keep=F.expr("finished_run IS NOT NULL AND n_bytes IS NULL"),
        n=F.count_if(F.isnull("n_bytes")),
        unfinished=F.expr("max(if(contains(name, '.unfinished'), name, NULL))"),
        lost=F.expr("max(if(n_bytes <> ifnull(length, -1), name, NULL))"),
    )
    if metrics.unfinished or metrics.lost:
        raise IncompleteArchivesError(
            f"{path} is not whole: see {metrics.unfinished or metrics.lost}."
        )
    files = read_matching("binaryFile", "*.{warc,warc.gz}").select(
        file_name, "path", "content"
    )
    return broadcast_or_salted_join(
        files, orphan_files.select("name"), metrics.n, ["name"], "anti"
    ).drop("name")


def _write_files(
    uri: str, prefix: str, members: Iterator[bytes], file_bytes: int
) -> dict[str, int]:
    """Write a task attempt's files, hidden until all are complete, and return their sizes by name."""
    filesystem, output_dir = fs.FileSystem.from_uri(uri)
    sizes = {}

    def assign_file(member: bytes) -> str:
        name = next(reversed(sizes), None)
        if name is None or sizes[name] + len(member) > file_bytes:
            name = f"{prefix}-{len(sizes):04d}.warc.gz"
        sizes[name] = sizes.get(name, 0) + len(member)
        return name

    for name, file_members in itertools.groupby(members, assign_file):
        with filesystem.open_output_stream(
            f"{output_dir}/.{name}.open", buffer_size=1 << 20
        ) as file:
            file.writelines(file_members)
    for name in sizes:
        filesystem.move(f"{output_dir}/.{name}.open", f"{output_dir}/{name}")
    return sizes
