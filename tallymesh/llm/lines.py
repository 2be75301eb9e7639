"""Remove boilerplate lines shared by many documents, such as menus, banners and licence notices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymesh.llm.frames import (
    WHITESPACE,
    document_key,
    let,
    materialize_and_release,
    text_or_empty,
    with_lookup_fields,
)
from tallymesh.plans.joins import materialize_with_hot_keys

# Use two hashes, since a single 64-bit hash would have collisions across a trillion lines.
_LINE_HASH_COLUMNS = ["high", "low"]


def dedup_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text`` (the text with common lines removed).

    Texts are split on line feeds. Lines are compared ignoring ASCII case and leading or trailing
    ASCII whitespace. A line found in at least ``min_documents`` documents is dropped from all of
    them, regardless of how often it occurs in each. Blank lines are always kept.

    A null or empty text counts as one empty line, and texts and lines are never truncated. Every
    input row is returned. Rows with the same id and text count as one document, and a null id is
    treated like any other. The shuffle by line carries only hashes and positions, and hot keys are
    salted.
    """
    return with_lookup_fields(
        docs, document_key(), _find_common_lines(docs, min_documents), _rebuild_text
    )


def drop_common_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Remove common lines from ``text`` as in :func:`dedup_lines`, keeping all rows and nulls."""

    def clean_text(dropped: Column) -> Column:
        kept_text = F.when(dropped.isNull(), F.col("text")).otherwise(
            _rebuild_text(dropped)["kept_text"]
        )
        return F.struct(kept_text.alias("text"))

    return with_lookup_fields(
        docs, document_key(), _find_common_lines(docs, min_documents), clean_text
    )


def _find_common_lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return the positions of the common lines for each document that has any."""
    lines = materialize_and_release(_hash_lines(docs))
    common_lines, hot_keys = materialize_with_hot_keys(
        lines.groupBy(*_LINE_HASH_COLUMNS)
        .agg(F.count_distinct("document").alias("n_documents"), F.count("*").alias("n"))
        .filter(F.col("n_documents") >= min_documents),
        _LINE_HASH_COLUMNS,
        "n",
    )
    dropped = hot_keys.join(lines, common_lines, _LINE_HASH_COLUMNS, "semi")
    positions = dropped.groupBy("document").agg(
        F.collect_set("position").alias("positions")
    )
    return materialize_and_release(positions, spent=[lines, common_lines])


def _hash_lines(docs: DataFrame) -> DataFrame:
    # Compute the document key before exploding the lines, since it reads the whole text.
    keyed = docs.select(document_key().alias("document"), _split_lines().alias("lines"))
    lines = keyed.select(
        "document", F.posexplode_outer("lines").alias("position", "line")
    )
    stripped = lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE))).filter(
        "line <> ''"
    )
    return stripped.withColumn("line", _ascii_lower(F.col("line"))).select(
        "document",
        "position",
        *(F.xxhash64(F.lit(name), "line").alias(name) for name in _LINE_HASH_COLUMNS),
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster ``lower`` when the text is pure ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _rebuild_text(dropped: Column) -> Column:
    dropped = F.coalesce(dropped, F.array().cast("array<int>"))

    def build_result(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped
        )
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            F.size(dropped).cast("long").alias("n_dropped"),
            F.array_join(F.transform(kept_positions, lambda i: lines[i]), "\n").alias(
                "kept_text"
            ),
        )

    return let(_split_lines(), build_result)
