"""Byte-pair encoding (BPE): repeatedly merge the lowest-ranked adjacent pair, leftmost first.

Short pieces are merged in vectorized batches, with one merge per piece per step. That can take as
many steps as the longest piece has bytes, so long pieces are merged individually using a heap.
"""

import heapq
from types import SimpleNamespace

import numpy as np

from tallymesh.llm.texts import Texts

Ranks = dict[bytes, int]

# Caps the broadcast vocabulary at four times the size of the largest in public use.
MAX_TOKENS = 1 << 20

_NO_MERGE = MAX_TOKENS
_MERGED_AWAY = -1


def merge_pairs(piece: bytes, ranks: Ranks) -> list[int]:
    """Encode one piece as token ids in O(n log n). A piece that is already a token skips merging."""
    if piece in ranks:
        return [ranks[piece]]
    n, get_rank = len(piece), ranks.get
    # Indexed by a part's start offset: its end offset, and the start of the previous part.
    ends = [*range(1, n + 1), _MERGED_AWAY]
    prev_starts = list(range(-1, n))
    heap = [
        (ranks[pair], i, i + 2)
        for i in range(n - 1)
        if (pair := piece[i : i + 2]) in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, _MERGED_AWAY, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < n and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end > 0]


def build_merge_tables(ranks: Ranks) -> SimpleNamespace:
    """Build the lookup tables for :func:`merge_pairs_batch`, with at most one merge per token byte."""
    merges = sorted(
        (ranks[token[:split]] * MAX_TOKENS + ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    )
    # Append a sentinel larger than any pair key, so that binary searches stay in bounds.
    pair_keys, merged_ids = np.array([*merges, (MAX_TOKENS**2, _NO_MERGE)]).T.copy()
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
    byte_pair_ids = np.full((256, 256), _NO_MERGE)
    for token, rank in ranks.items():
        if len(token) == 2:
            byte_pair_ids[tuple(token)] = rank
    return SimpleNamespace(
        pairs=pair_keys, joined=merged_ids, of_byte=byte_ids, of_two_bytes=byte_pair_ids
    )


def merge_pairs_batch(
    pieces: Texts, tables: SimpleNamespace
) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-empty pieces, returning the concatenated token ids and each piece's offsets."""
    # Indexed by a part's start offset: its token id, and the id of its merge with the next part.
    ids = tables.of_byte[pieces.octets]
    merge_ids = tables.of_two_bytes[pieces.octets, np.roll(pieces.octets, -1)]
    merge_ids[pieces.bounds[1:] - 1] = _NO_MERGE

    def update_merge_ids(left: np.ndarray, right: np.ndarray) -> None:
        pair_keys = ids[left] * MAX_TOKENS + ids[right]
        table_idx = np.searchsorted(tables.pairs, pair_keys)
        merge_ids[left] = np.where(
            tables.pairs[table_idx] == pair_keys, tables.joined[table_idx], _NO_MERGE
        )

    # Start offsets of the parts of all unfinished pieces, and the number of parts per piece.
    parts = np.arange(len(ids))
    sizes = np.diff(pieces.bounds)
    while len(parts):
        offsets = np.cumsum(sizes) - sizes
        best = np.minimum.reduceat(
            merge_ids[parts] << 32 | np.arange(len(parts)), offsets
        )
        can_merge = best >> 32 < _NO_MERGE
        keep_mask = np.repeat(can_merge, sizes)
        idx = best[can_merge] & 0xFFFFFFFF
        offsets = offsets[can_merge]
        sizes = sizes[can_merge] - 1
        left, right = parts[idx], parts[idx + 1]
        ids[left], ids[right], merge_ids[left] = (
            merge_ids[left],
            _MERGED_AWAY,
            _NO_MERGE,
        )
        idx_with_prev = idx[idx > offsets]
        idx_with_next = idx[idx + 1 < offsets + sizes]
        update_merge_ids(parts[idx_with_prev - 1], parts[idx_with_prev])
        update_merge_ids(parts[idx_with_next], parts[idx_with_next + 2])
        keep_mask[idx + 1] = False
        parts = parts[keep_mask]
    starts = np.flatnonzero(ids != _MERGED_AWAY)
    return ids[starts].astype(np.int32), np.searchsorted(starts, pieces.bounds)
