"""Task-level operations on a single page of a distributed k-means tree.

A page is a subtree of bounded size. The root page is named after its vector dimension, and a
child page appends the index of its leaf in the parent page, as in ``64/3/17``.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymesh.llm.kmeans_tree import KMeansTree, squared_distances

VISITS_SCHEMA = "query_id BIGINT, page STRING, leaves ARRAY<STRUCT<distance: DOUBLE, size: INT, leaf: INT>>"
NEIGHBOURS_SCHEMA = (
    "query_id BIGINT, vec_id BIGINT, page STRING, leaf BIGINT, score DOUBLE"
)

# Callback for rows routed to one page. It receives the page's tree if the page is on this level.
PageVisitor = Callable[[pa.Table, KMeansTree | None], pa.Table]

_QUERY_BATCH_SIZE = 256
_LONG = pa.int64()
_TEXT = pa.string()
_REAL = pa.float64()
_LEAVES_ARROW_TYPE = pa.list_(
    pa.struct({"distance": _REAL, "size": pa.int32(), "leaf": pa.int32()})
)
_VISITS_ARROW_SCHEMA = pa.schema(
    {"query_id": _LONG, "page": _TEXT, "leaves": _LEAVES_ARROW_TYPE}
)
_NEIGHBOURS_ARROW_SCHEMA = pa.schema(
    {"query_id": _LONG, "vec_id": _LONG, "page": _TEXT, "leaf": _LONG, "score": _REAL}
)


def fit_inner_page(sample: pa.Table, branching: int, page_rows: int) -> pa.Table:
    """Fit a ``tree`` that splits ``count`` rows into half-full pages, as far as the sample allows."""
    samples_per_half_page = len(sample) * page_rows // (2 * sample["count"][0].as_py())
    leaf_size = max(samples_per_half_page, min(32, page_rows // 4))
    tree = KMeansTree.fit(_to_matrix(sample["embedding"]), branching, leaf_size)
    return pa.table({"page": sample["page"][:1], "tree": [tree.to_bytes()]})


def visit_page(visit: PageVisitor, visitors: pa.Table, page: pa.Table) -> pa.Table:
    """Apply ``visit`` to the rows routed to one page, using the tree in ``page`` if it has a row."""
    if not len(visitors):
        return pa.table({})
    return visit(
        visitors, _deserialize_tree(page["tree"][0].as_py() if len(page) else None)
    )


def visit_pages(
    visit: PageVisitor, trees: Mapping[str, bytes], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each batch by page and apply ``visit``, given all the trees of the current level."""
    get_tree = cache(lambda page: _deserialize_tree(trees.get(page)))
    for batch in batches:
        batch = batch.sort_by("page")
        runs = pc.run_end_encode(batch["page"])
        ends = runs.run_ends.to_pylist()
        for page, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield from visit(pa.table(batch[start:end]), get_tree(page)).to_batches()


def descend(rows: pa.Table, tree: KMeansTree) -> pa.Table:
    """Route rows from an inner page to its child pages."""
    leaves = tree.assign(_to_matrix(rows["embedding"]))
    child_pages = pc.binary_join_element_wise(
        rows["page"], pa.array(leaves).cast(_TEXT), "/"
    )
    return rows.select(["vec_id", "embedding"]).append_column("page", child_pages)


def fit_leaf_page(rows: pa.Table, branching: int, leaf_size: int) -> pa.Table:
    """Fit a tree on a page's rows, adding ``leaf`` to every row and ``tree`` to the first only."""
    vectors = _to_matrix(rows["embedding"])
    tree = KMeansTree.fit(vectors, branching, leaf_size)
    trees = pa.array([tree.to_bytes(), *[None] * (len(rows) - 1)])
    return rows.append_column("leaf", pa.array(tree.assign(vectors))).append_column(
        "tree", trees
    )


def open_page(
    visitors: pa.Table, tree: KMeansTree | None, visits: float, k: int
) -> pa.Table:
    """Select each query's best ``visits`` leaves, adding more until they hold over ``k`` rows.

    If the page belongs to another level, its queries stay on that page with the leaf set to -1.
    """
    if tree is None:
        entries = zip(visitors["distance"].to_pylist(), visitors["size"].to_pylist())
        chunks = [pa.array([[(*entry, -1)] for entry in entries], _LEAVES_ARROW_TYPE)]
    else:
        sizes, chunks = tree.sizes.tolist(), []
        for batch in visitors.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
            traversals = tree.best_bins(_to_matrix(batch["embedding"]))
            chunks.append(
                pa.array(
                    [
                        _select_leaves(traversal, sizes, visits, k)
                        for traversal in traversals
                    ],
                    _LEAVES_ARROW_TYPE,
                )
            )
    return pa.table(
        [visitors["query_id"], visitors["page"], pa.chunked_array(chunks)],
        _VISITS_ARROW_SCHEMA,
    )


def search_leaves(visitors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest neighbours within its selected ``leaves`` of a page."""
    results = [_NEIGHBOURS_ARROW_SCHEMA.empty_table()]
    if len(rows):
        rows = rows.sort_by("leaf")
        vectors = _to_matrix(rows["embedding"])
        leaves = rows["leaf"].to_numpy()
        for batch in visitors.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
            estimates = _estimate_distances(
                _to_matrix(batch["embedding"]), batch["leaves"], vectors, leaves
            )
            results.append(_rerank_exact(batch, rows, vectors, estimates, k))
    return pa.concat_tables(results)


def brute_force_search(
    probes: pa.Table, rows: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``k`` nearest rows of the same dimension for each of a small set of probes."""
    row_dims, probe_dims = (
        pc.list_value_length(table["embedding"]).to_numpy() for table in (rows, probes)
    )
    for dim in np.intersect1d(row_dims, probe_dims):
        queries = probes.filter(probe_dims == dim)
        candidates = rows.filter(row_dims == dim)
        vectors = _to_matrix(candidates["embedding"])
        estimates = squared_distances(_to_matrix(queries["embedding"]), vectors)
        yield from _rerank_exact(
            queries, candidates, vectors, estimates, k
        ).to_batches()


def _select_leaves(
    leaves: Iterator[tuple], sizes: list[int], visits: float, k: int
) -> list[tuple]:
    selected, n_rows = [], 0
    for leaf, distance in leaves:
        selected.append((distance, sizes[leaf], leaf))
        n_rows += sizes[leaf]
        if len(selected) >= visits and n_rows > k:
            break
    return selected


def _deserialize_tree(serialized: bytes | None) -> KMeansTree | None:
    return KMeansTree.from_bytes(serialized) if serialized else None


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )


def _estimate_distances(
    queries: np.ndarray,
    visited_leaves: pa.ListArray,
    vectors: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Return squared distances to the vectors in each query's visited leaves, infinity elsewhere."""
    estimates = np.full((len(queries), len(vectors)), np.inf)
    query_indices = pc.list_parent_indices(visited_leaves).to_numpy()
    leaf_ids = visited_leaves.flatten().to_numpy()
    for leaf in np.unique(leaf_ids):
        leaf_queries = query_indices[leaf_ids == leaf]
        leaf_rows = slice(*np.searchsorted(leaves, [leaf, leaf + 1]))
        estimates[leaf_queries, leaf_rows] = squared_distances(
            queries[leaf_queries], vectors[leaf_rows]
        )
    return estimates


def _rerank_exact(
    queries: pa.Table,
    rows: pa.Table,
    vectors: np.ndarray,
    estimates: np.ndarray,
    k: int,
) -> pa.Table:
    """Rerank each query's top ``k`` estimates, and any within rounding error, by exact distance."""
    ids = rows["vec_id"].to_numpy()
    max_squared_norm = np.square(vectors).sum(axis=1).max()
    results = []
    query_vectors = _to_matrix(queries["embedding"])
    for query_id, query, query_estimates in zip(
        queries["query_id"].to_pylist(), query_vectors, estimates
    ):
        candidates = np.flatnonzero((query_estimates < np.inf) & (ids != query_id))
        if len(candidates) > k:
            tolerance = 1e-11 * (max_squared_norm + query @ query)
            candidates = candidates[
                query_estimates[candidates]
                <= np.partition(query_estimates[candidates], k - 1)[k - 1] + tolerance
            ]
        scores = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
        top_k = np.lexsort((ids[candidates], scores))[:k]
        results.append(
            (np.full(len(top_k), query_id), candidates[top_k], scores[top_k])
        )
    query_ids, candidates, scores = map(np.concatenate, zip(*results))
    neighbour_columns = rows.select(["vec_id", "page", "leaf"]).take(candidates).columns
    return pa.table([query_ids, *neighbour_columns, scores], _NEIGHBOURS_ARROW_SCHEMA)
