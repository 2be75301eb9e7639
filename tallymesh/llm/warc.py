"""Store web pages as deduplicated WARC archives, and resolve their revisit records on read.

A payload is stored once, in a response record. Every other page with that payload becomes a
revisit record, which refers to it. Only headers are ever grouped by digest, so even a payload
shared by a third of all pages only costs a salted join of narrow rows.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymesh.llm.frames import let, one_row_per_key, materialize_and_release
from tallymesh.llm.warc_format import CRLF, FILE_BYTES, read_records, write_records
from tallymesh.plans.joins import HotKeys, materialize_with_hot_keys
from tallymesh.sources.files import validate_disjoint_paths

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base-32 alphabets of Spark's conv and of RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_PLACEHOLDER_URL = "about:invalid"
_HTTP_HEADER_TEMPLATE = CRLF.join(
    [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: %d",
        "",
        "",
    ]
)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one record per row of ``page_id, url, html`` to the directory ``path``.

    The payload is the UTF-8 encoded HTML, or empty if null. Among rows sharing a payload of at
    least ``min_bytes``, the one with the largest id is the response and the rest are revisits;
    smaller payloads are always responses. Null ids sort lowest. Ties, including duplicate rows,
    produce exactly one response. A null URL is written as ``about:invalid``, and extra columns
    are ignored. Records are dated ``captured_at``, which defaults to the current time.
    """
    date = (captured_at or datetime.now(UTC)).astimezone(UTC)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(
        "page_id",
        "url",
        F.lit(f"{date:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )
    write_records(_deduplicate_captures(captures, min_bytes), path, file_bytes)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records under ``path``, failing on any corrupt file.

    The columns are ``page_id, url, date, record_id, record_type, refers_to_record, http_head,
    payload`` and ``payload_digest``, an unprefixed base-32 SHA-1. A response's digest is computed
    from its bytes. A revisit has the digest declared in its header, and a null payload.
    """
    get_header = F.col("headers").getItem
    corrupt_file_error = F.raise_error(
        F.format_string("%s is damaged: %s", "file", "error")
    )
    is_capture = get_header("warc-type").isin("response", "revisit")
    record_filter = F.when(F.isnull("error"), is_capture).otherwise(corrupt_file_error)
    records = read_records(spark, path).filter(record_filter)
    # The first blank line is located by byte offset, so the payload may be arbitrary binary data.
    http_header = F.substring_index(F.col("block").cast("string"), CRLF * 2, 1)
    is_http = get_header("content-type").startswith("application/http")
    is_response = get_header("warc-type") == "response"
    parsed = records.select(
        "headers",
        "block",
        F.when(is_http, F.octet_length(http_header) + 4).otherwise(0).alias("n_head"),
    ).withColumn("payload", F.when(is_response, F.substr("block", F.col("n_head") + 1)))
    declared_digest = F.upper(
        F.substring_index(get_header("warc-payload-digest"), ":", -1)
    )
    return parsed.select(
        get_header("page-id").try_cast("long").alias("page_id"),
        F.nullif(get_header("warc-target-uri"), F.lit(_PLACEHOLDER_URL)).alias("url"),
        get_header("warc-date").alias("date"),
        get_header("warc-record-id").alias("record_id"),
        get_header("warc-type").alias("record_type"),
        get_header("warc-refers-to").alias("refers_to_record"),
        F.substr("block", F.lit(1), "n_head").alias("http_head"),
        "payload",
        F.when(is_response, _payload_digest("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
    )


def resolve_revisits(records: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Join each revisit from :func:`read_archives` to a response with the same payload digest.

    Adds ``payload_bytes`` and, for revisits, the response's page id as ``refers_to``. If several
    responses match, the one with the largest id is used; if none does, both columns are null.
    ``payload`` is filled in for revisits if ``with_payloads`` is set, and is dropped otherwise.
    """
    payload_columns = (
        ["payload_bytes", "payload"] if with_payloads else ["payload_bytes"]
    )
    with_sizes = records.drop("refers_to").withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    materialized = materialize_and_release(
        with_sizes if with_payloads else with_sizes.drop("payload")
    )
    responses = materialized.filter(F.col("record_type") == "response")
    revisits = materialized.filter(F.col("record_type") == "revisit").drop(
        *payload_columns
    )
    originals = materialize_and_release(
        responses.groupBy("payload_digest").agg(
            F.max("page_id").alias("refers_to"),
            *(F.first(name).alias(name) for name in payload_columns),
        )
    )
    hot_keys = HotKeys.from_sample(revisits, ["payload_digest"])
    resolved = hot_keys.join(revisits, originals, ["payload_digest"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Rewrite the captures under ``source`` with new WARC headers, storing each payload once.

    URLs, dates and HTTP headers are preserved, and other record types are dropped. A revisit
    whose response is missing is an error, as the new archives would not be self-contained.
    """
    validate_disjoint_paths(spark, [source], [target])
    resolved = resolve_revisits(read_archives(spark, source), with_payloads=True)
    missing_response_error = F.raise_error(
        F.format_string("The revisit %s has no response.", "record_id")
    )
    captures = resolved.withColumn(
        "payload", F.coalesce("payload", missing_response_error)
    )
    write_records(_deduplicate_captures(captures, min_bytes), target, file_bytes)


def _deduplicate_captures(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Build one response or revisit record per capture. Revisits are built from headers only."""
    metadata_columns = ["page_id", "url", "date", "http_head", "digest"]
    captures = captures.withColumn("digest", _payload_digest("payload")).select(
        *metadata_columns, "payload"
    )
    captures = captures.withColumn(
        "capture", F.md5(F.to_json(F.struct(*metadata_columns)))
    )
    is_small = F.length("payload") < min_bytes
    # Materialize first, since the ids that distinguish duplicate rows depend on the partitioning.
    headers = materialize_and_release(
        captures.filter(~is_small)
        .drop("payload")
        .withColumn("record_id", _new_record_id())
    )
    latest = F.max(F.struct("page_id", "capture", "record_id", "url", "date")).alias(
        "original"
    )
    originals, hot_keys = materialize_with_hot_keys(
        headers.groupBy("digest").agg(latest, F.count("*").alias("n")), ["digest"], "n"
    )
    revisits = hot_keys.join(headers, originals.filter("n > 1"), ["digest"])
    revisits = revisits.filter("record_id <> original.record_id")
    responses = one_row_per_key(
        captures, F.col("capture"), originals.select("original.capture")
    )
    responses = responses.withColumn("record_id", _format_record_id(F.col("capture")))
    if min_bytes > 0:
        responses = responses.union(
            captures.filter(is_small).withColumn("record_id", _new_record_id())
        )
    revisit_headers = {
        "WARC-Profile": F.lit(REVISIT_PROFILE),
        "WARC-Refers-To": _format_record_id(F.col("original.capture")),
        "WARC-Refers-To-Target-URI": F.coalesce(
            "original.url", F.lit(_PLACEHOLDER_URL)
        ),
        "WARC-Refers-To-Date": F.col("original.date"),
        "WARC-Truncated": F.lit("length"),
    }
    return _build_records(
        responses, "response", F.concat("http_head", "payload"), {}
    ).union(_build_records(revisits, "revisit", F.col("http_head"), revisit_headers))


def _build_records(
    captures: DataFrame,
    record_type: str,
    block: Column,
    extra_headers: dict[str, Column],
) -> DataFrame:
    content_type = F.when(
        F.length("http_head") > 0, "application/http; msgtype=response"
    )
    fields = {
        "WARC-Type": F.lit(record_type),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.coalesce("url", F.lit(_PLACEHOLDER_URL)),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        **extra_headers,
        "Page-ID": F.col("page_id").cast("string"),
        "Content-Type": content_type.otherwise("application/octet-stream"),
    }
    headers = F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values()))
    return captures.select(headers.alias("headers"), block.alias("block"))


def _new_record_id() -> Column:
    return _format_record_id(
        F.md5(F.concat_ws("/", "capture", F.monotonically_increasing_id()))
    )


def _format_record_id(md5: Column) -> Column:
    """Format a hexadecimal MD5 as a name-based UUID."""
    return F.regexp_replace(
        md5, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _payload_digest(payload_column: str) -> Column:
    """Return the payload's SHA-1 in base 32, converted 40 bits at a time."""

    def to_base32(sha1: Column) -> Column:
        groups = (
            F.lpad(F.conv(sha1.substr(start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        )
        return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)

    return let(F.sha1(payload_column), to_base32)
