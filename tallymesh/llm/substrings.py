"""Deduplicate long substrings across a corpus using relative Lempel-Ziv parsing.

The corpus is split into blocks and serves as its own reference. An index maps each block to the
earlier blocks it must be parsed against; no other block could contribute an additional long factor.
Each pair is factorized on its actual words, so hash collisions never cause false positives.

Collisions cause no false negatives either. If a source block turns out not to contain the window it
was selected for, that window is looked up again by exact match and factorized against the result.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymesh.llm.block_index import find_source_blocks
from tallymesh.llm.factoring import find_copied_spans
from tallymesh.llm.frames import (
    WHITESPACE,
    document_key,
    let,
    materialize_and_release,
    text_or_empty,
    with_lookup_fields,
)
from tallymesh.llm.texts import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    Texts,
    Words,
    map_texts,
    merge_spans,
    struct_array,
    to_utf8_bytes,
    remove_spans,
)
from tallymesh.llm.window_filter import find_candidate_occurrences
from tallymesh.plans.joins import HotKeys, broadcast_if_small

BLOCK_WORDS = 256

_RESULT_SCHEMA = (
    f"n_words BIGINT, n_removed BIGINT, removed_spans {SPANS_TYPE}, kept_text STRING"
)


def dedup_substrings(
    docs: DataFrame, min_words: int = 20, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` (in code points) and ``kept_text``.

    Words are delimited by ASCII whitespace and compared exactly. A word is removed if it is part of
    a sequence of ``min_words`` words that also starts earlier in the input: in a document with a
    smaller ``doc_id``, or at an earlier word position under the same id. Whitespace outside the
    removed spans is preserved.

    Null text is treated as empty, and every row is returned. Rows that share an id are ordered by
    word position only, so identical rows are not deduplicated against each other. Rows with a null
    id are excluded from matching: they are left intact and cause no removals elsewhere. Texts are
    never truncated. They are processed in blocks of ``block_words``, which affects only performance.
    """
    spans = _find_duplicate_spans(docs, min_words, block_words)
    return with_lookup_fields(
        docs, document_key(), spans, partial(_dedup_result_column, docs.sparkSession)
    )


def drop_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Return all rows with ``text`` deduplicated by :func:`dedup_substrings`. Nulls stay null."""

    def build_text_field(spans: Column) -> Column:
        kept_text = _dedup_result_column(docs.sparkSession, spans)["kept_text"]
        return F.struct(F.when(F.col("text").isNotNull(), kept_text).alias("text"))

    return with_lookup_fields(
        docs, document_key(), _find_duplicate_spans(docs, min_words), build_text_field
    )


def _find_duplicate_spans(
    docs: DataFrame, min_words: int, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return each document that contains duplicated text, with the duplicated word ranges."""
    valid_docs = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).dropna()
    pairs = find_source_blocks(valid_docs, min_words, block_words)
    matches = _factorize_pairs(valid_docs, pairs, min_words, block_words)
    collisions = matches.filter(F.size("doubts") > 0).select("document", "doubts")
    if collisions.isEmpty():
        return matches.drop("doubts")
    pairs = _resolve_hash_collisions(valid_docs, collisions, min_words, block_words)
    all_matches = matches.union(
        _factorize_pairs(valid_docs, pairs, min_words, block_words)
    )
    return all_matches.groupBy("document").agg(
        F.flatten(F.collect_list("spans")).alias("spans")
    )


def _factorize_pairs(
    docs: DataFrame, pairs: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Return each ``document`` with its copied ``spans`` and unverified window starts (``doubts``)."""
    blocks = _load_paired_blocks(docs, pairs, min_words, block_words)
    source_keys = ["source_id", "source_block"]
    source_blocks = blocks.drop("document").toDF(*source_keys, "source")
    # Force sort-merge joins: highly duplicated blocks are so small on disk that Spark would
    # otherwise broadcast them.
    pairs_with_source = HotKeys.from_sample(pairs, source_keys).join(
        pairs, source_blocks, source_keys, hint="merge"
    )
    factors = pairs_with_source.join(blocks.hint("merge"), ["doc_id", "block"]).select(
        "document", "block", F.inline(_copied_spans_column(min_words))
    )
    span = F.struct(
        *((F.col("block") * block_words + F.col(c)).alias(c) for c in ("start", "end"))
    )
    spans = factors.groupBy("document").agg(
        F.collect_set(F.when(F.isnotnull("end"), span)).alias("spans"),
        F.collect_set(F.when(F.isnull("end"), span["start"])).alias("doubts"),
    )
    return materialize_and_release(spans, spent=[pairs, blocks])


def _resolve_hash_collisions(
    docs: DataFrame, collisions: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Pair the block of each unverified window with the earliest block that has an exact match."""

    def extract_windows(words: Column) -> Column:
        def build_window(start: Column) -> Column:
            passage = F.array_join(
                F.slice(words, start.cast("int") + 1, min_words), " "
            )
            return F.struct(
                start.alias("first_word"), passage.cast("binary").alias("passage")
            )

        return F.transform("doubts", build_window)

    affected_docs = docs.join(
        broadcast_if_small(collisions), document_key() == F.col("document")
    )
    windows = materialize_and_release(
        affected_docs.select(
            "doc_id", F.inline_outer(let(_split_words(), extract_windows))
        ).distinct()
    )
    position = F.struct("doc_id", "first_word")
    first_occurrences = (
        find_candidate_occurrences(
            docs.select("doc_id", to_utf8_bytes(F.col("text")).alias("text")), windows
        )
        .groupBy("passage")
        .agg(F.min(position).alias("source"))
    )
    matches = HotKeys.from_sample(windows, ["passage"]).join(
        windows, first_occurrences, ["passage"]
    )
    pairs = matches.filter(F.col("source") < position).selectExpr(
        "doc_id",
        f"first_word DIV {block_words} AS block",
        "source.doc_id AS source_id",
        f"source.first_word DIV {block_words} AS source_block",
        "array(0L) AS claims",
    )
    return materialize_and_release(pairs.distinct(), spent=[windows])


def _split_words() -> Column:
    return F.split(
        F.btrim(F.make_valid_utf8("text"), F.lit(WHITESPACE)), f"[{WHITESPACE}]+"
    )


def _load_paired_blocks(
    docs: DataFrame, pairs: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Return the ``words`` of every block in ``pairs``, extended to the end of its last window."""
    block_keys = pairs.select("doc_id", "block").union(
        pairs.select("source_id", "source_block")
    )
    blocks_by_doc = materialize_and_release(
        block_keys.groupBy("doc_id").agg(F.collect_set("block").alias("blocks"))
    )

    def extract_blocks(words: Column) -> Column:
        def build_block(index: Column) -> Column:
            block_slice = F.slice(
                words, index.cast("int") * block_words + 1, block_words + min_words - 1
            )
            return F.struct(
                index.alias("block"), F.array_join(block_slice, " ").alias("words")
            )

        return F.transform("blocks", build_block)

    paired_docs = docs.join(blocks_by_doc.hint("shuffle_hash"), "doc_id").withColumn(
        "document", document_key()
    )
    blocks = paired_docs.select(
        "document", "doc_id", F.inline_outer(let(_split_words(), extract_blocks))
    )
    return materialize_and_release(blocks.distinct())


def _copied_spans_column(min_words: int) -> Column:
    """Build a column of the spans in a block's ``words`` that are copied from its ``source``.

    Any window in the ``claims`` bitmask that no span covers is appended as a span with a null end.
    """

    def factorize_pair(
        words: bytes, source: bytes, is_same_block: bool, claims: list[int]
    ) -> list[tuple]:
        spans = find_copied_spans(words, source, min_words, is_same_block)
        unverified_mask = sum(
            lane % (1 << 64) << 64 * index for index, lane in enumerate(claims)
        )
        for start, end in spans:
            unverified_mask &= ~((2 << end - min_words) - (1 << start))
        return spans + [
            (bit, None)
            for bit in range(unverified_mask.bit_length())
            if unverified_mask >> bit & 1
        ]

    def factorize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            fields = (field.to_pylist() for field in batch.flatten())
            yield pa.array(map(factorize_pair, *fields), ARROW_SPANS_TYPE)

    is_same_block = F.expr("doc_id = source_id AND block = source_block")
    texts = (F.col(name).cast("binary") for name in ("words", "source"))
    return F.arrow_udf(factorize_batches, SPANS_TYPE).asNondeterministic()(
        F.struct(*texts, is_same_block, "claims")
    )


def _dedup_result_column(spark: SparkSession, spans: Column) -> Column:
    """Build the ``_RESULT_SCHEMA`` struct for a text with the given word ranges, if any, removed."""
    # Coalesce to an empty array: Spark takes quadratic time to write consecutive null lists to Arrow.
    return map_texts(
        spark, _remove_spans_batch, _RESULT_SCHEMA, F.coalesce(spans, F.array())
    )


def _remove_spans_batch(texts: Texts, copied: pa.ListArray) -> pa.StructArray:
    words = Words(texts)
    word_ranges = [
        merge_spans((s["start"], s["end"]) for s in row_spans)
        for row_spans in copied.to_pylist()
    ]
    spans = [
        words.code_point_spans(row, row_ranges)
        for row, row_ranges in enumerate(word_ranges)
    ]
    kept_texts = [
        remove_spans(texts[row], row_spans) for row, row_spans in enumerate(spans)
    ]
    return struct_array(
        n_words=words.counts,
        n_removed=pa.array(
            [
                sum(end - start for start, end in row_ranges)
                for row_ranges in word_ranges
            ],
            pa.int64(),
        ),
        removed_spans=pa.array(spans, ARROW_SPANS_TYPE),
        kept_text=pa.array(kept_texts, pa.string()),
    )
