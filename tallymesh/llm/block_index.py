"""A hash index of all word windows (n-grams), used to find the blocks a block may duplicate.

Block ``n`` of a document contains the windows that start from word ``n * block_words`` up to the
start of the next block. Every window is indexed by its hash and position. The index is shuffled as
packed arrays, at about ten bytes per window, a third of the size of rows. If there are so many
buckets that the arrays would be short, the shuffle runs in stages, from coarse to fine buckets.

Before each shuffle, tasks match windows locally within a chunk and emit only the first occurrence
of each hash. This prevents bucket skew, even if a passage appears in a third of all documents.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymesh import settings
from tallymesh.llm.frames import materialize_and_release
from tallymesh.llm.texts import (
    Texts,
    Words,
    chunk_slices,
    batch_by_size,
    use_small_batches,
    to_utf8_bytes,
)

# A window's position packs its block number above this many bits for its offset in the block.
_OFFSET_BITS = 16
# A lane is 64 consecutive positions; `claims` is a bitmask of those with a hash match in the source.
_PAIR_COLUMNS = ["doc_id", "lane", "source_id", "source_block", "claims"]
_PACKED_SCHEMA = (
    "bucket BIGINT, hashes BINARY, blocks BINARY, offsets BINARY, pairs BINARY"
)
# Index entries are much smaller than rows, so this many count as one row of a task's budget.
_WINDOWS_PER_ROW = 4
_MIN_WINDOWS_PER_ARRAY = 64
_TYPICAL_WORD_BYTES = 6
_MIN_BUCKETS = 256
# Chunks are processed in parts, since each full-size copy would allocate new memory from the OS.
_NUM_PARTS = 16


def find_source_blocks(
    docs: DataFrame, window_words: int, block_words: int
) -> DataFrame:
    """Return distinct ``doc_id, block, source_id, source_block`` for rows with non-null ``doc_id``.

    For every window whose hash occurs earlier in the corpus, its block is paired with one block
    containing an earlier occurrence, possibly the same block. The number of pairs is therefore
    bounded by the number of repeated hashes. ``claims`` is a bitmap, 64 bits per array element, of
    the windows that produced the pair.
    """
    if not 0 < block_words <= 1 << _OFFSET_BITS:
        raise ValueError(f"A block has from 1 to {1 << _OFFSET_BITS} words.")
    spark = docs.sparkSession
    use_small_batches(spark)
    chunk_size = _WINDOWS_PER_ROW * settings.rows_per_task(spark)
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(_MIN_BUCKETS, math.ceil(n_bytes / _TYPICAL_WORD_BYTES / chunk_size))
    fan_out = max(chunk_size // _MIN_WINDOWS_PER_ARRAY, 8)
    width = 1
    while width * fan_out < n_buckets:
        width *= fan_out
    top_level_buckets = range(0, n_buckets, width)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _hash_windows(batches, window_words, block_words)
        for chunk in batch_by_size(
            windows, lambda entries: entries.shape[1], chunk_size
        ):
            yield from _pack_into_buckets(
                np.hstack(chunk), [], top_level_buckets, n_buckets
            ).to_batches()

    # Sort within partitions so that a retried task produces the same chunks.
    texts = docs.select("doc_id", to_utf8_bytes(F.col("text")).alias("text"))
    packed = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        index_partition, _PACKED_SCHEMA
    )
    while width > 1:
        packed = packed.groupBy("bucket").applyInArrow(
            _make_bucket_splitter(width, fan_out, n_buckets), _PACKED_SCHEMA
        )
        width //= fan_out
    schema = ", ".join(f"{name} BIGINT" for name in _PAIR_COLUMNS)
    n_lanes = (1 << _OFFSET_BITS) // 64
    lane_exprs = (
        f"bit_or(if(lane % {n_lanes} = {n}, claims, 0))"
        for n in range(-(-block_words // 64))
    )
    return materialize_and_release(
        packed.groupBy("bucket")
        .applyInArrow(_resolve_bucket_pairs, schema)
        .groupBy(
            "doc_id",
            F.expr(f"lane DIV {n_lanes} AS block"),
            "source_id",
            "source_block",
        )
        .agg(F.array(*map(F.expr, lane_exprs)).alias("claims"))
    )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window_words: int, block_words: int
) -> Iterator[np.ndarray]:
    """Yield index entries: arrays with a column per window and rows for hash, doc id, position."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            words = Words(Texts.of(batch["text"][row_slice]))
            doc_ids = batch["doc_id"][row_slice].to_numpy()
            window_starts, hashes = words.windows(window_words)
            doc_idx = words.owners[window_starts]
            blocks, offsets = np.divmod(
                window_starts - words.first[doc_idx], block_words
            )
            yield np.stack(
                [
                    hashes.view(np.int64),
                    doc_ids[doc_idx],
                    blocks << _OFFSET_BITS | offsets,
                ]
            )


def _match_to_earliest(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of entries that repeat a hash, and their pairs with its first occurrence.

    Rows with the same id can have the same hash at the same position. The pairs found for either
    row then apply to both.
    """
    dup_idx = _duplicate_hash_indices(entries[0])
    dup_idx = dup_idx[np.lexsort(entries[::-1, dup_idx])]
    is_first = _run_start_mask(entries[:1, dup_idx])
    repeat_idx = dup_idx[~is_first]
    first_idx = dup_idx[is_first][np.cumsum(is_first) - 1][~is_first]
    input_order = np.argsort(repeat_idx)
    matches = np.vstack(
        [entries[1:, repeat_idx[input_order]], entries[1:, first_idx[input_order]]]
    )
    doc_ids, positions, source_ids, source_positions = matches[
        :, (matches[:2] != matches[2:]).any(axis=0)
    ]
    pairs = np.stack(
        [doc_ids, positions // 64, source_ids, source_positions >> _OFFSET_BITS]
    )
    run_starts = np.flatnonzero(_run_start_mask(pairs))
    return repeat_idx, np.vstack(
        [pairs[:, run_starts], np.bitwise_or.reduceat(1 << positions % 64, run_starts)]
    )


def _duplicate_hash_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all hashes that occur more than once."""
    part_ids = hashes.astype(np.uint8) % _NUM_PARTS
    duplicates = []
    for part_id in range(_NUM_PARTS):
        indices = np.flatnonzero(part_ids == part_id)
        part_hashes = hashes[indices]
        order = np.argsort(part_hashes)
        is_unique = _run_start_mask(part_hashes[np.newaxis, order])
        is_unique[:-1] &= is_unique[1:].copy()
        duplicates.append(indices[order[~is_unique]])
    return np.concatenate(duplicates)


def _run_start_mask(columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first column of each run of equal columns."""
    is_run_start = np.ones(columns.shape[1], bool)
    is_run_start[1:] = (columns[:, 1:] != columns[:, :-1]).any(axis=0)
    return is_run_start


def _pack_into_buckets(
    entries: np.ndarray, prior_pairs: list[np.ndarray], buckets: range, n_buckets: int
) -> pa.Table:
    """Partition a chunk's first occurrences, its new pairs and ``prior_pairs`` into ``buckets``.

    A coarse bucket covers ``buckets.step`` consecutive ids, starting at its own. Each chunk salts
    the key to pick one of these ids, so that groups are the same size at every level.
    """
    n_slots = len(buckets)

    def assign_slots(hashes: np.ndarray) -> np.ndarray:
        slot_ids = ((hashes >> 24) % n_buckets - buckets.start) // buckets.step
        return slot_ids.astype(np.min_scalar_type(n_slots))

    repeat_idx, pairs = _match_to_earliest(entries)
    pairs = np.hstack([pairs, *prior_pairs])
    slots = np.concatenate(
        list(map(assign_slots, np.array_split(entries[0], _NUM_PARTS)))
    )
    slots[repeat_idx] = n_slots
    salt = int(entries.sum()) % buckets.step
    partitions = zip(
        buckets,
        _partition_by_slot(entries, slots, n_slots),
        _partition_by_slot(pairs, (pairs[0] + pairs[1]) % n_slots, n_slots),
    )
    rows = [
        (
            bucket + salt,
            *_serialize_entries(*bucket_entries),
            _delta_compress(bucket_pairs),
        )
        for bucket, bucket_entries, bucket_pairs in partitions
        if bucket_entries.size or bucket_pairs.size
    ]
    return pa.table(
        list(map(list, zip(*rows))), ["bucket", "hashes", "blocks", "offsets", "pairs"]
    )


def _serialize_entries(
    hashes: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> tuple[bytes, ...]:
    offsets = positions.astype(np.uint16)
    offsets = offsets.astype(np.min_scalar_type(offsets.max(initial=0)))
    return (
        hashes.tobytes(),
        _delta_compress(np.stack([doc_ids, positions >> _OFFSET_BITS])),
        offsets.tobytes(),
    )


def _unpack_rows(rows: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    entries, pairs = [], []
    for row in rows.to_pylist():
        hashes, (doc_ids, blocks) = np.frombuffer(
            row["hashes"], np.int64
        ), _delta_decompress(row["blocks"], 2)
        offset_dtype = np.uint16 if len(row["offsets"]) > len(hashes) else np.uint8
        entries.append(
            [
                hashes,
                doc_ids,
                blocks << _OFFSET_BITS | np.frombuffer(row["offsets"], offset_dtype),
            ]
        )
        pairs.append(_delta_decompress(row["pairs"], len(_PAIR_COLUMNS)))
    return np.hstack(entries), pairs


def _make_bucket_splitter(
    width: int, fan_out: int, n_buckets: int
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that splits one group of a bucket of this width into finer buckets."""

    def split_bucket(rows: pa.Table) -> pa.Table:
        start = rows["bucket"][0].as_py() // width * width
        return _pack_into_buckets(
            *_unpack_rows(rows),
            range(start, start + width, width // fan_out),
            n_buckets,
        )

    return split_bucket


def _resolve_bucket_pairs(rows: pa.Table) -> pa.Table:
    entries, prior_pairs = _unpack_rows(rows)
    return pa.table(
        list(np.hstack([_match_to_earliest(entries)[1], *prior_pairs])), _PAIR_COLUMNS
    )


def _partition_by_slot(
    columns: np.ndarray, slots: np.ndarray, n_slots: int
) -> Iterator[np.ndarray]:
    """Yield the columns assigned to each slot below ``n_slots``, preserving input order."""
    slots_per_part = math.ceil(n_slots / _NUM_PARTS)
    for start in range(0, n_slots, slots_per_part):
        stop = min(start + slots_per_part, n_slots)
        indices = np.flatnonzero((slots >= start) & (slots < stop))
        local_slots = slots[indices] - start
        slot_ends = np.cumsum(np.bincount(local_slots, minlength=stop - start))
        sorted_columns = columns.take(
            indices[np.argsort(local_slots, kind="stable")], axis=1
        )
        yield from np.split(sorted_columns, slot_ends[:-1], axis=1)


def _delta_compress(values: np.ndarray) -> bytes:
    """Delta-encode rows of slowly changing integers and compress them with zstd."""
    deltas = np.diff(values, prepend=0).tobytes()
    return len(deltas).to_bytes(4, "little") + pa.compress(deltas, "zstd", asbytes=True)


def _delta_decompress(blob: bytes, n_rows: int) -> np.ndarray:
    deltas = pa.decompress(
        blob[4:], int.from_bytes(blob[:4], "little"), "zstd", asbytes=True
    )
    return np.frombuffer(deltas, np.int64).reshape(n_rows, -1).cumsum(axis=1)
