"""Write and read WARC 1.1 files (ISO 28500) in which each record is a separate gzip member.

Records are rows of ``headers``, a map from field name to value, and ``block``, their content.
"""

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymesh.llm.texts import batch_by_size, use_small_batches
from tallymesh.llm.warc_folders import read_archive_files, write_archive_files

CRLF = "\r\n"
FILE_BYTES = 32 << 20

_RECORD_END = b"\r\n\r\n"
_RECORDS_SCHEMA = "file STRING, headers MAP<STRING, STRING>, block BINARY, error STRING"
_ARROW_TYPES = pa.string(), pa.map_(pa.string(), pa.string()), pa.binary(), pa.string()
_BATCH_BYTES = 1 << 22


def write_records(records: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write records to ``*.warc.gz`` files of about ``file_bytes``, replacing any existing output.

    Null fields are omitted, line breaks in values are percent-encoded, and ``Content-Length`` is
    added. If the write is interrupted at any point, a reader gets all of the new records, all of
    the previous ones, or an error.
    """
    use_small_batches(records.sparkSession)
    write_archive_files(
        records.select(_serialize_record()), path, _gzip_record, file_bytes
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of the ``*.warc`` and ``*.warc.gz`` files under a path, with their ``file``.

    Field names are lowercased, and a repeated field keeps its last value. A corrupt file yields
    the records parsed so far, followed by one row that has only an ``error``. A task loads one
    raw file at a time, so each file must fit in executor memory and be smaller than 2 GB.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = _parse_file(file_path, content.as_buffer())
                for chunk in batch_by_size(
                    rows, lambda row: 1024 + len(row[2] or b""), _BATCH_BYTES
                ):
                    columns = list(map(pa.array, zip(*chunk), _ARROW_TYPES))
                    yield pa.record_batch(
                        columns, ["file", "headers", "block", "error"]
                    )

    use_small_batches(spark)
    return read_archive_files(spark, path).mapInArrow(parse_partition, _RECORDS_SCHEMA)


def _serialize_record() -> Column:
    def format_header_line(field: Column) -> Column:
        value = F.replace(field["value"], F.lit("\r"), F.lit("%0D"))
        value = F.replace(value, F.lit("\n"), F.lit("%0A"))
        return F.concat(field["key"], F.lit(": "), value, F.lit(CRLF))

    block = F.coalesce("block", F.lit(b""))
    header = F.concat_ws(
        "",
        F.lit(f"WARC/1.1{CRLF}"),
        F.transform(F.map_entries("headers"), format_header_line),
        F.format_string(f"Content-Length: %d{CRLF}{CRLF}", F.length(block)),
    )
    return F.concat(header.cast("binary"), block).alias("record")


def _gzip_record(record: bytes) -> bytes:
    return zlib.compress(record + _RECORD_END, level=3, wbits=31)


def _parse_file(file_path: str, content: pa.Buffer) -> Iterator[tuple]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while version_line := stream.readline():
            if version_line.strip():
                yield file_path, *_parse_record(version_line, stream), None
    except (EOFError, OSError, ValueError, zlib.error) as error:
        yield file_path, None, None, str(error)


def _parse_record(
    version_line: bytes, stream: io.BufferedIOBase
) -> tuple[dict[str, str], bytes]:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("A record does not start with a WARC version.")
    headers, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in " \t":
            headers[name] = " ".join([headers[name], line.strip(" \t")]).strip(" ")
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    length = headers.get("content-length", "")
    if not length.isdecimal() or int(length) >= 1 << 31:
        raise ValueError("A record has no usable Content-Length.")
    block = stream.read(int(length))
    if len(block) < int(length):
        raise ValueError("The file ends within a record.")
    return headers, block
