"""Detect benchmark passages in training documents, and remove the passages or the documents.

A hash index of the benchmark's word windows (n-grams) is broadcast. Each task hashes the windows
of its documents and verifies every hash hit against the text, so the corpus is never shuffled. If
the index is too large to broadcast, only a hash filter is broadcast and a join verifies the hits.
"""

from collections.abc import Iterator
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymesh import settings
from tallymesh.llm.frames import (
    document_key,
    materialize_and_release,
    terms,
    unused_column_name,
    with_struct_fields,
    with_lookup_column,
)
from tallymesh.llm.texts import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    TERM_PATTERN,
    Span,
    Texts,
    Words,
    map_texts,
    merge_spans,
    struct_array,
    to_utf8_bytes,
    remove_spans,
)
from tallymesh.llm.window_filter import find_candidate_occurrences
from tallymesh.plans.joins import join_in_blocks
from tallymesh.plans.scratch import measure

# Index overhead per window, excluding the text: its hash, byte range and benchmark item.
_INDEX_BYTES_PER_WORD = 40
_FILTER_BITS = 22
_HITS_SCHEMA = (
    f"n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, spans {SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: float = 5,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``hit_spans`` and ``contaminated`` to documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of a benchmark item's ``text``, or all the words of a
    shorter item. A document word is a hit if it is part of a matching window. ``hit_spans`` holds
    the code point ranges of the hits, and ``item_ids`` the distinct matching ``item_id`` values as
    sorted strings. A document with hits is contaminated if they cover at least ``min_percent``
    percent of its words.

    Null text has no words, and an item without words matches nothing. An item with a null id
    produces hits but is omitted from ``item_ids``. Each row is evaluated independently on its full
    text. The corpus is scanned once and never rewritten, regardless of benchmark size.
    """
    scanned_df, name = _scan_for_hits(docs, benchmark, window_words)
    hits = F.col(name)
    result_struct = F.struct(
        *(hits[field].alias(field) for field in ("n_words", "n_hit", "item_ids")),
        hits["spans"].alias("hit_spans"),
        _is_contaminated(name, min_percent).alias("contaminated"),
    )
    return with_struct_fields(scanned_df, result_struct).drop(name)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: float = 5,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, leaving the rest unchanged."""
    scanned_df, name = _scan_for_hits(docs, benchmark, window_words)
    return scanned_df.filter(~_is_contaminated(name, min_percent)).drop(name)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from ``text``, keeping all rows."""
    scanned_df, name = _scan_for_hits(docs, benchmark, window_words)
    cleaned = map_texts(
        docs.sparkSession, _remove_spans_batch, "STRING", F.col(name)["spans"]
    )
    return scanned_df.withColumn(
        "text", F.when(F.col("text").isNotNull(), cleaned)
    ).drop(name)


def _is_contaminated(name: str, min_percent: float) -> Column:
    n_hit = F.col(name)["n_hit"]
    n_words = F.col(name)["n_words"]
    return (n_hit > 0) & (100 * n_hit >= min_percent * n_words)


def _scan_for_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, str]:
    """Add a temporary struct column of hits, and return the DataFrame and the column name."""
    spark = docs.sparkSession
    name = unused_column_name(docs)
    n_words = F.regexp_count(
        to_utf8_bytes(F.col("text")).cast("string"), F.lit(TERM_PATTERN)
    ).cast("long")
    items, metrics = measure(
        benchmark.select(
            F.col("item_id").cast("string"), to_utf8_bytes(F.col("text")).alias("text")
        ),
        size=F.sum(F.length("text") + _INDEX_BYTES_PER_WORD * (n_words + 1)),
    )
    if (metrics.size or 0) <= settings.broadcast_bytes(spark):
        index = spark.sparkContext.broadcast(_index(items.toArrow(), window_words))
        return (
            docs.withColumn(
                name, map_texts(spark, partial(_scan, index), _HITS_SCHEMA)
            ),
            name,
        )
    hits_df = _verify_hits_by_join(docs, items, window_words)
    scanned_df = with_lookup_column(docs, name, document_key(), hits_df)
    defaults = {"n_hit": F.lit(0), "item_ids": F.array(), "spans": F.array()}
    hits = (
        F.coalesce(F.col(name)[field], default) for field, default in defaults.items()
    )
    return (
        scanned_df.withColumn(
            name, F.struct(n_words, *hits).cast(f"STRUCT<{_HITS_SCHEMA}>")
        ),
        name,
    )


def _verify_hits_by_join(
    docs: DataFrame, items: DataFrame, window_words: int
) -> DataFrame:
    """Return the ``hits`` of each ``document`` that has any.

    Only document windows that pass the hash filter are materialized.
    """
    passage = F.array_join(F.slice("words", F.col("at"), window_words), " ")
    windows = materialize_and_release(
        items.select("item_id", terms().alias("words"))
        .filter("size(words) > 0")
        .withColumn(
            "n_windows", F.greatest(F.size("words") - window_words + 1, F.lit(1))
        )
        .withColumn("at", F.explode(F.sequence(F.lit(1), "n_windows")))
        .select("item_id", passage.cast("binary").alias("passage"))
        .distinct()
    )
    texts = docs.select(
        document_key().alias("document"), to_utf8_bytes(F.col("text")).alias("text")
    )
    candidates = materialize_and_release(
        find_candidate_occurrences(texts, windows, as_terms=True)
    )
    window_spec = Window.partitionBy("document").orderBy("first_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    item_ids_sql = (
        "array_sort(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
    )
    spans = (
        join_in_blocks(candidates, windows, ["passage"])
        .groupBy("document", "first_word", "start")
        .agg(
            F.expr("max(first_word + n_words) AS end_word"),
            F.expr("max(end) AS end"),
            F.expr("collect_set(item_id) AS item_ids"),
        )
        .withColumn(
            "span", F.count_if(F.col("first_word") > prev_max_end).over(window_spec)
        )
        .groupBy("document", "span")
        .agg(
            F.expr("max(end_word) - min(first_word) AS n_hit"),
            F.expr("struct(min(start) AS start, max(end) AS end) AS points"),
            F.expr(item_ids_sql),
        )
    )
    hits_sql = f"struct(sum(n_hit) AS n_hit, {item_ids_sql}, sort_array(collect_list(points)) AS spans)"
    return spans.groupBy("document").agg(F.expr(f"{hits_sql} AS hits"))


def _index(items: pa.Table, window_words: int) -> SimpleNamespace:
    """Build a hash-sorted index that maps each distinct window to the items containing it."""
    texts = Texts.of(items["text"].combine_chunks()).as_terms()
    normalized = [b" ".join(texts[item].split()) for item in range(len(texts))]
    words = Words(Texts.of(pa.array(normalized, pa.large_binary())))
    size_by_item = np.minimum(words.counts, window_words)
    sizes = sorted(set(size_by_item.tolist()) - {0})
    hash_at = np.zeros(len(words), np.uint64)
    is_window_start = np.zeros(len(words), bool)
    for size in sizes:
        first_words, hashes = words.windows(size)
        mask = size_by_item[words.owners[first_words]] == size
        hash_at[first_words[mask]], is_window_start[first_words[mask]] = (
            hashes[mask],
            True,
        )
    first_words = np.flatnonzero(is_window_start)
    first_words = first_words[np.argsort(hash_at[first_words])]
    hashes = hash_at[first_words]
    item_rows = words.owners[first_words]
    raw = words.texts.raw
    starts = words.starts[first_words]
    ends = words.ends[first_words + size_by_item[item_rows] - 1]
    is_new = np.ones(len(first_words), bool)
    for i in np.flatnonzero(hashes[1:] == hashes[:-1]):
        is_new[i + 1] = raw[starts[i] : ends[i]] != raw[starts[i + 1] : ends[i + 1]]
    prefixes = np.zeros(1 << _FILTER_BITS, bool)
    prefixes[hashes >> (64 - _FILTER_BITS)] = True
    return SimpleNamespace(
        sizes=sizes,
        prefixes=prefixes,
        hashes=hashes[is_new],
        raw=raw,
        starts=starts[is_new],
        ends=ends[is_new],
        first_owner=np.append(np.flatnonzero(is_new), len(is_new)),
        owners=item_rows,
        item_ids=items["item_id"].to_pylist(),
    )


def _scan(shared: Broadcast, texts: Texts) -> pa.StructArray:
    """Match each text against the broadcast index and return its ``_HITS_SCHEMA`` fields."""
    index = shared.value
    words = Words(texts.as_terms())
    ranges: list[list[Span]] = [[] for _ in range(len(texts))]
    windows: list[set[int]] = [set() for _ in range(len(texts))]
    for first_word, size, window in _find_occurrences(index, words):
        row = words.owners[first_word]
        start = int(first_word - words.first[row])
        ranges[row].append((start, start + size))
        windows[row].add(window)
    item_ids = [_matching_item_ids(index, row_windows) for row_windows in windows]
    ranges = list(map(merge_spans, ranges))
    return struct_array(
        n_words=words.counts,
        n_hit=pa.array(
            [sum(end - start for start, end in spans) for spans in ranges], pa.int64()
        ),
        item_ids=pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        spans=pa.array(
            [words.code_point_spans(*pair) for pair in enumerate(ranges)],
            ARROW_SPANS_TYPE,
        ),
    )


def _find_occurrences(
    index: SimpleNamespace, words: Words
) -> Iterator[tuple[int, int, int]]:
    """Yield the first word position, word count and index entry of each verified window match."""
    for size in index.sizes:
        first_words, hashes = words.windows(size)
        is_candidate = index.prefixes[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
        first_words, hashes = first_words[is_candidate], hashes[is_candidate]
        low, high = (
            np.searchsorted(index.hashes, hashes, side) for side in ("left", "right")
        )
        for first_word, begin, end in np.column_stack([first_words, low, high])[
            low < high
        ].tolist():
            passage = words.texts.raw[
                words.starts[first_word] : words.ends[first_word + size - 1]
            ]
            normalized = b" ".join(passage.split())
            for window in range(begin, end):
                if normalized == index.raw[index.starts[window] : index.ends[window]]:
                    yield first_word, size, window


def _matching_item_ids(index: SimpleNamespace, windows: set[int]) -> set[str | None]:
    postings = (
        index.owners[index.first_owner[w] : index.first_owner[w + 1]] for w in windows
    )
    return {index.item_ids[item] for items in postings for item in items.tolist()}


def _remove_spans_batch(texts: Texts, spans: pa.ListArray) -> pa.Array:
    ranges = (
        [(span["start"], span["end"]) for span in row] for row in spans.to_pylist()
    )
    return pa.array(
        [remove_spans(texts[i], row) for i, row in enumerate(ranges)], pa.string()
    )
