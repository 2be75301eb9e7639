"""Test WARC archives with exact round trips and validate their bytes with an independent parser."""

import base64
import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrameWriter

from tallymesh.llm.warc import (
    archive_pages,
    deduplicate_archives,
    read_archives,
    resolve_revisits,
)
from tallymesh.llm.warc_folders import IncompleteArchivesError
from tallymesh.llm.warc_format import read_records, write_records
from tallymesh.sources.filesystem import FileSystem
from tests.support.failures import stopped_at
from tests.support.rows import assert_same_rows, create_df

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING, payload INT, digest INT"
RECORDS_SCHEMA = "headers MAP<STRING, STRING>, block BINARY"
# Synthetic pages, some of which mimic WARC headers and record delimiters.
ROWS = [(i, f"https://example.org/{i}", "<p>same</p>") for i in range(200)] + [
    (300, "https://example.org/é\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n🙂\x00"),
    (301, None, None),
    (302, "https://example.org/empty", ""),
    *[(303, "https://example.org/twice", "twice")] * 2,
    (303, "https://example.org/twice", "other"),
    (None, None, "twice"),
    (None, None, "no id"),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_gzip_members(folder):
    for file in folder.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def build_warc_record(fields, block):
    header = f"WARC/1.0\r\n{fields}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def archives(cramped, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archives")
    pages = create_df(cramped, PAGES_SCHEMA, ROWS).repartition(3)
    archive_pages(pages, str(folder), captured_at=datetime(2025, 3, 3, tzinfo=UTC))
    return folder


def test_pages_round_trip_and_revisits_refer_to_largest_id(cramped, archives):
    resolved = resolve_revisits(
        read_archives(cramped, str(archives)), with_payloads=True
    )
    expected, original_ids = [], {}
    for page_id, _, html in sorted(
        ROWS, key=lambda row: -1 if row[0] is None else row[0]
    )[::-1]:
        payload = (html or "").encode()
        record_type = "revisit" if payload in original_ids else "response"
        payload_fields = payload, len(payload), digest(payload)
        expected.append(
            (page_id, *payload_fields, record_type, original_ids.get(payload))
        )
        original_ids.setdefault(payload, page_id)
    columns = (
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert_same_rows(resolved.select(*columns), expected)


def test_each_gzip_member_is_one_well_formed_record(archives):
    records_by_id = {}
    for member in read_gzip_members(archives):
        header, _, body = member.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert fields["WARC-Date"] == "2025-03-03T00:00:00Z"
        records_by_id[fields["WARC-Record-ID"]] = (
            fields,
            body[:-4].partition(b"\r\n\r\n")[2],
        )
    assert len(records_by_id) == len(ROWS)
    for fields, payload in records_by_id.values():
        if fields["WARC-Type"] == "revisit":
            assert payload == b""
            original, payload = records_by_id[fields["WARC-Refers-To"]]
            assert fields["WARC-Refers-To-Target-URI"] == original["WARC-Target-URI"]
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"


def test_payloads_below_min_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(1, "u", "ab"), (1, "u", "ab"), (2, "u", "abc"), (3, "u", "abc")]
    archive_pages(create_df(spark, PAGES_SCHEMA, pages), str(tmp_path), min_bytes=3)
    assert_same_rows(
        read_archives(spark, str(tmp_path)).select("page_id", "record_type"),
        [(1, "response"), (1, "response"), (2, "revisit"), (3, "response")],
    )


def test_deduplicates_external_archives_with_binary_payloads(spark, tmp_path):
    http_head = b"HTTP/1.1 404 N\xf6\r\nX: y\r\n\r\n"
    payload = b"\xff\xe2\r\n\r\n\x00"
    header_prefix = (
        "warc-type: response\r\nContent-Type:\r\n application/http\r\nWARC-Target-URI: "
    )
    source = tmp_path / "in"
    target = str(tmp_path / "out")
    source.mkdir()
    first, second = (
        build_warc_record(header_prefix + url, http_head + payload) for url in "ab"
    )
    (source / "a.warc").write_bytes(
        build_warc_record("WARC-Type: warcinfo", b"") + first
    )
    (source / "b.warc.gz").write_bytes(gzip.compress(second))
    deduplicate_archives(spark, str(source), target)
    rows = resolve_revisits(read_archives(spark, target), with_payloads=True).collect()
    assert sorted(row.record_type for row in rows) == ["response", "revisit"]
    assert sorted((row.url, row.http_head, row.payload) for row in rows) == [
        (url, http_head, payload) for url in "ab"
    ]


def test_file_size_is_bounded_and_large_record_round_trips(spark, tmp_path):
    rng = random.Random(12)
    blocks = [rng.randbytes(3000) for _ in range(100)] + [b"long" * 4_500_000]
    records = create_df(
        spark, RECORDS_SCHEMA, [({"A": "b"}, block) for block in blocks]
    ).coalesce(1)
    write_records(records, str(tmp_path), file_bytes=64_000)
    assert max(file.stat().st_size for file in tmp_path.glob("*.warc.gz")) < 128_000
    actual = read_records(spark, str(tmp_path)).collect()
    assert sorted(row.block for row in actual) == sorted(blocks)


@pytest.mark.parametrize(
    "damage", [b"junk", b"WARC/1.0\r\n\r\n", build_warc_record("A: b", b"cut off")[:-8]]
)
def test_reports_corrupt_file(spark, tmp_path, damage):
    # Simulate corruption by appending malformed bytes to a valid record.
    (tmp_path / "a.warc").write_bytes(
        build_warc_record("WARC-Type: response", b"fine") + damage
    )
    rows = read_records(spark, str(tmp_path)).collect()
    assert [(row.block, bool(row.error)) for row in rows] == [
        (b"fine", False),
        (None, True),
    ]
    with pytest.raises(SparkRuntimeException, match="a.warc is damaged"):
        read_archives(spark, str(tmp_path)).collect()


def create_numbered_records(spark, n_records):
    df = spark.range(n_records, numPartitions=3)
    return df.selectExpr("map('A', 'b') AS headers", "binary(string(id)) AS block")


@pytest.mark.parametrize("n_earlier", [0, 5])
@pytest.mark.parametrize("after", [False, True])
def test_failure_before_or_after_write_tasks_commits_nothing(
    spark, tmp_path, n_earlier, after
):
    folder = str(tmp_path / "an archive")
    if n_earlier:
        write_records(create_numbered_records(spark, n_earlier), folder)
    with stopped_at(DataFrameWriter, "json", after=after):
        write_records(create_numbered_records(spark, 250), folder, file_bytes=500)
    if n_earlier:
        assert read_records(spark, str(tmp_path)).count() == n_earlier
    else:
        with pytest.raises(IncompleteArchivesError, match="unfinished"):
            read_records(spark, str(tmp_path))


@pytest.mark.parametrize(("n_earlier", "call"), [(0, 1), (5, 4)])
def test_read_raises_after_failure_at_first_or_last_rename(
    spark, tmp_path, n_earlier, call
):
    folder = str(tmp_path / "archive")
    if n_earlier:
        write_records(create_numbered_records(spark, n_earlier), folder)
    with stopped_at(FileSystem, "rename", call):
        write_records(create_numbered_records(spark, 250), folder)
    with pytest.raises((IncompleteArchivesError, AnalysisException)):
        read_records(spark, folder)


def test_avoids_per_file_renames_ignores_orphans_and_detects_truncation(
    spark, tmp_path, monkeypatch
):
    rename_calls = []
    original_rename = FileSystem.rename
    monkeypatch.setattr(
        FileSystem,
        "rename",
        lambda *args: rename_calls.append(args) or original_rename(*args),
    )
    write_records(create_numbered_records(spark, 250), str(tmp_path), file_bytes=500)
    first, *others = tmp_path.glob("*.warc.gz")
    assert len(others) > 20 and len(rename_calls) == 2
    first.with_name(first.name.replace(".warc", "9.warc")).write_bytes(
        first.read_bytes()
    )
    assert read_records(spark, str(tmp_path)).count() == 250
    first.write_bytes(b"")
    with pytest.raises(IncompleteArchivesError, match=first.name):
        read_records(spark, str(tmp_path))
