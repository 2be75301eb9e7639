"""Exact top-k search over sparse vectors using hashed max sketches (Bruch et al., 2023).

Each document's impacts are hashed into a small array of cells. A term maps to two cells, each of
which stores the maximum impact hashed to it. The smaller of the two is therefore an upper bound on
the term's impact, and is usually 0 for an absent term. Looking up a query's cells gives an upper
bound on its score for all documents at once.
"""

from typing import NamedTuple

import numpy as np

from tallymesh.llm.texts import mix64, concat_ranges, slices_by_size

SKETCH_CELLS = 4096

# Each cell is one byte: an impact quantized to 255ths of the maximum, rounded up.
_LEVELS = 255
# Caps the array sizes for one batch of lookups, in either the sketches or the exact vectors.
_LOOKUP_BATCH_SIZE = 1 << 18


class SparseRows(NamedTuple):
    """A sparse matrix of positive integers in coordinate (COO) format, sorted by row."""

    n_rows: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray


class TopKDocuments:
    """The running top ``k`` documents for each query, best first. Empty slots have score 0.

    ``floor_scores`` and ``floor_ids`` hold each query's initial threshold: a document known to rank
    ``k``-th or lower. Anything that ranks below it is rejected, even while slots are empty.
    """

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.scores, self.ids = np.zeros((2, n_queries, k), np.int64)
        self.floor_scores, self.floor_ids = np.zeros((2, n_queries), np.int64)

    def admits(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the documents that meet their query's current top-k threshold."""
        is_full = self.scores[query_idx, -1] > 0
        threshold = np.where(
            is_full, self.scores[query_idx, -1], self.floor_scores[query_idx]
        )
        threshold_id = np.where(
            is_full, self.ids[query_idx, -1], self.floor_ids[query_idx]
        )
        return (scores > threshold) | (
            (scores == threshold) & (threshold > 0) & (ids <= threshold_id)
        )

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Insert the scored documents that qualify for the top ``k``."""
        admitted = self.admits(query_idx, ids, scores)
        changed = np.unique(query_idx[admitted])
        query_idx = np.append(query_idx[admitted], np.repeat(changed, self.k))
        ids = np.append(ids[admitted], self.ids[changed])
        scores = np.append(scores[admitted], self.scores[changed])
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], changed)[:, None] + np.arange(self.k)
        ]
        self.scores[changed], self.ids[changed] = scores[top_idx], ids[top_idx]


class SketchedDocuments:
    """Sketches for a size-bounded batch of documents. ``impacts`` must be sorted by row and term."""

    def __init__(
        self, ids: np.ndarray, impacts: SparseRows, n_cells: int = SKETCH_CELLS
    ):
        self._ids = ids
        self._impacts = impacts.values
        self._n_cells = n_cells
        self._keys = impacts.rows << 32 | impacts.terms
        self._step = -(-int(impacts.values.max(initial=1)) // _LEVELS)
        levels = (-(-impacts.values // self._step)).astype(np.uint8)
        # One row per cell, so that a term's lookups across all documents are contiguous in memory.
        self._sketches = np.zeros((n_cells, len(ids)), np.uint8)
        for cells in self._cells(np.arange(impacts.terms.max(initial=0) + 1)):
            flat_idx = cells[impacts.terms] * len(ids) + impacts.rows
            np.maximum.at(self._sketches.reshape(-1), flat_idx, levels)

    def upper_bounds(self, queries: SparseRows) -> np.ndarray:
        """Return an upper bound on the score of each (query, document) pair."""
        bounds = np.zeros((queries.n_rows, len(self._ids)), np.int64)
        cells_a, cells_b = self._cells(queries.terms)
        batch_size = min(max(_LOOKUP_BATCH_SIZE // len(self._ids), 1), 256)
        for start in range(0, len(queries.terms), batch_size):
            batch = slice(start, start + batch_size)
            levels = np.minimum(
                self._sketches[cells_a[batch]], self._sketches[cells_b[batch]]
            )
            query_rows = np.unique(queries.rows[batch])
            weights = (query_rows[:, None] == queries.rows[batch]) * queries.values[
                batch
            ].astype(float)
            bounds[query_rows] += (weights @ levels).astype(np.int64)
        return bounds * self._step

    def search(
        self, queries: SparseRows, query_idx: np.ndarray, top_k: TopKDocuments
    ) -> int:
        """Update ``top_k`` for the queries at ``query_idx`` and return the number of exact scores.

        Each query scores its candidates in descending order of upper bound, in batches of doubling
        size, and stops once the bound no longer meets its top-k threshold.
        """
        bounds = self.upper_bounds(queries)
        query_rows, doc_rows = np.nonzero(
            top_k.admits(query_idx[:, None], self._ids, bounds)
        )
        order = np.lexsort((-bounds[query_rows, doc_rows], query_rows))
        query_rows = query_rows[order]
        doc_rows = doc_rows[order]
        ranks = np.arange(len(query_rows)) - np.searchsorted(query_rows, query_rows)
        rank_limit, n_scored = top_k.k, 0
        while len(query_rows):
            in_batch = ranks < rank_limit
            scores = self._rescored(queries, query_rows[in_batch], doc_rows[in_batch])
            top_k.offer(
                query_idx[query_rows[in_batch]], self._ids[doc_rows[in_batch]], scores
            )
            pending = ~in_batch & top_k.admits(
                query_idx[query_rows], self._ids[doc_rows], bounds[query_rows, doc_rows]
            )
            query_rows = query_rows[pending]
            doc_rows = doc_rows[pending]
            ranks = ranks[pending]
            rank_limit = 2 * rank_limit
            n_scored = n_scored + len(scores)
        return n_scored

    def _rescored(
        self, queries: SparseRows, query_rows: np.ndarray, doc_rows: np.ndarray
    ) -> np.ndarray:
        starts = np.searchsorted(queries.rows, query_rows)
        sizes = np.searchsorted(queries.rows, query_rows, "right") - starts
        scores = np.zeros(len(query_rows), np.int64)
        for batch in slices_by_size(sizes, _LOOKUP_BATCH_SIZE):
            term_idx = concat_ranges(starts[batch], sizes[batch])
            keys = (
                np.repeat(doc_rows[batch], sizes[batch]) << 32 | queries.terms[term_idx]
            )
            key_idx = np.searchsorted(self._keys, keys, "right") - 1
            products = (
                (self._keys[key_idx] == keys)
                * self._impacts[key_idx]
                * queries.values[term_idx]
            )
            scores[batch] = np.add.reduceat(
                products, np.cumsum(sizes[batch]) - sizes[batch]
            )
        return scores

    def _cells(self, terms: np.ndarray) -> np.ndarray:
        """Hash each term to two cell indices, returned with shape ``(2, len(terms))``."""
        hashes = mix64(terms.astype(np.uint64) + 1).view(np.uint32).reshape(-1, 2)
        return (hashes.T % self._n_cells).astype(np.int64, order="C")
