"""Find candidate matches for a large table of passages, with one scan and a bounded broadcast.

Only a Bloom filter of the passages' hashes is broadcast. It is built on the executors and never
exceeds the broadcast limit. A more saturated filter gives more false positives but never false
negatives, so the caller's join on the passage text gives exact results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymesh import settings
from tallymesh.llm.texts import Texts, Words, mix64, chunk_slices, use_small_batches

_BITS_PER_HASH = 4
_POSITION_COLUMNS = ("first_word", "n_words", "start", "end")


def find_candidate_occurrences(
    texts: DataFrame, passages: DataFrame, as_terms: bool = False
) -> DataFrame:
    """Return every window of a binary ``text`` that equals a ``passage``, plus some false positives.

    A passage is one or more words separated by single spaces. The result has the other columns of
    ``texts``, the window's ``first_word`` and ``n_words``, its ``start`` and ``end`` in code
    points, and its words as ``passage``. With ``as_terms``, texts are split into lowercased terms.
    """
    spark = texts.sparkSession
    use_small_batches(spark)
    passages = passages.select(F.col("passage").cast("string"))
    n_words = F.size(F.split("passage", " "))
    n_passages, window_sizes = passages.agg(
        F.count("*"), F.collect_set(n_words)
    ).first()
    n_cells = min(max(n_passages, 64), max(settings.broadcast_bytes(spark) // 8, 64))
    broadcast_bloom = spark.sparkContext.broadcast(
        _build_bloom_filter(passages, window_sizes, n_cells)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["text"]):
                chunk = Texts.of(batch["text"][row_slice])
                words = Words(chunk.as_terms() if as_terms else chunk)
                for size in window_sizes:
                    window_starts, hashes = words.windows(size)
                    cells, bits = _cells_and_bits(hashes, n_cells)
                    if len(
                        window_starts := window_starts[
                            broadcast_bloom.value[cells] & bits == bits
                        ]
                    ):
                        yield _build_candidate_batch(
                            batch[row_slice].drop_columns("text"),
                            words,
                            window_starts,
                            size,
                        )

    match_schema = StructType.fromDDL(
        f"{' BIGINT, '.join(_POSITION_COLUMNS)} BIGINT, passage BINARY"
    )
    return texts.mapInArrow(
        scan_partition, StructType([*texts.drop("text").schema, *match_schema])
    )


def _build_bloom_filter(
    passages: DataFrame, window_sizes: list[int], n_cells: int
) -> np.ndarray:
    """Build a blocked Bloom filter in which each passage sets a few bits of one 64-bit cell."""

    def hash_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(Texts.of(batch["passage"]))
            for size in window_sizes:
                window_starts, hashes = words.windows(size)
                is_full_passage = words.counts[words.owners[window_starts]] == size
                cells, bits = _cells_and_bits(hashes[is_full_passage], n_cells)
                yield pa.record_batch({"cell": cells, "bits": bits})

    bitmasks = passages.mapInArrow(hash_passages, "cell BIGINT, bits BIGINT")
    cells, bits = bitmasks.groupBy("cell").agg(F.bit_or("bits")).toArrow().columns
    bloom = np.zeros(n_cells, np.int64)
    bloom[cells.to_numpy()] = bits.to_numpy()
    return bloom


def _cells_and_bits(hashes: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    mixed = mix64(hashes).view(np.int64)
    bits = np.zeros(len(hashes), np.int64)
    for i in range(_BITS_PER_HASH):
        bits |= 1 << (mixed >> 6 * i & 63)
    return (mixed >> 6 * _BITS_PER_HASH) % n_cells, bits


def _build_candidate_batch(
    keys: pa.RecordBatch, words: Words, window_starts: np.ndarray, size: int
) -> pa.RecordBatch:
    row_indices = words.owners[window_starts]
    raw = words.texts.raw
    byte_starts = words.starts[window_starts]
    byte_ends = words.ends[window_starts + size - 1]
    continuation_offsets = np.flatnonzero(words.texts.octets & 0xC0 == 0x80)
    text_start, start, end = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in (words.texts.bounds[row_indices], byte_starts, byte_ends)
    )
    passages = [
        b" ".join(raw[a:b].split())
        for a, b in zip(byte_starts.tolist(), byte_ends.tolist())
    ]
    positions = (
        window_starts - words.first[row_indices],
        np.full(len(window_starts), size),
        start - text_start,
        end - text_start,
    )
    columns = [
        *keys.take(row_indices).columns,
        *positions,
        pa.array(passages, pa.binary()),
    ]
    return pa.record_batch(columns, [*keys.schema.names, *_POSITION_COLUMNS, "passage"])
