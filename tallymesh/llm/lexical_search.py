"""Exact top-k BM25 search for a batch of queries, using integer arithmetic.

The first scan computes the document frequency of each query term. In the second, each task sketches
its own documents and keeps a local top-k per query; only those hits are shuffled. Terms are
compared bytewise. Hashes only select sketch cells, so collisions add work but never change results.

With many tasks and queries, even the local top-k hits would outnumber the documents. In that case a
sample is searched first, and its k-th hit per query is a threshold below which tasks emit nothing.
With t tasks, this leaves about 2k*sqrt(t) rows per query instead of k*t, with the same result.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymesh import settings
from tallymesh.functions.numbers import uniform
from tallymesh.llm import frames
from tallymesh.llm.max_sketch import (
    SKETCH_CELLS,
    TopKDocuments,
    SketchedDocuments,
    SparseRows,
)
from tallymesh.llm.texts import (
    Texts,
    Words,
    slices_by_size,
    use_small_batches,
    to_utf8_bytes,
)
from tallymesh.plans.joins import broadcast_if_small, materialize_with_hot_keys
from tallymesh.plans.running import with_running_total
from tallymesh.plans.scratch import materialize, measure, release

# Approximate text size per batch, and the minimum size each document counts toward it.
_BATCH_BYTES = 1 << 22
_LEAST_DOCUMENT_BYTES = 1 << 11
_QUERY_BATCH_SIZE = 512
# Task memory per query term and per top-k entry, excluding the bytes of the terms themselves.
_ENTRY_BYTES = 24
# Sentinel term that carries the corpus-wide counts. Real terms are never empty.
_ANY_TERM = ""
_HITS_SCHEMA = "query BIGINT, doc_id BIGINT, score BIGINT"
# With fewer tasks, sampled thresholds would not even halve the number of emitted rows.
_MIN_TASKS_FOR_THRESHOLDS = 16


class _CorpusStats(NamedTuple):
    n_documents: int
    n_terms: int
    n_tasks: int


class BM25Params(NamedTuple):
    """BM25 parameters as integers: ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def impacts(
        self, term_counts: SparseRows, n_documents: int, n_terms: int
    ) -> SparseRows:
        """Convert term frequencies to BM25 impacts, in millionths of the maximum impact."""
        doc_lengths = np.bincount(term_counts.rows, term_counts.values).astype(np.int64)
        # The product can exceed 64 bits in a large corpus.
        relative_lengths = (
            doc_lengths.astype(object) * self.b_percent * n_documents // n_terms
        )
        norms = self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )
        saturated_tf = (
            10**9
            * term_counts.values
            // (1000 * term_counts.values + norms[term_counts.rows])
        )
        return term_counts._replace(values=saturated_tf)


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: BM25Params = BM25Params(),
    sketch_cells: int = SKETCH_CELLS,
) -> DataFrame:
    """Return each query's top ``k`` documents scoring above 0, as ``item_id, rank, doc_id, score``.

    ``queries`` has the columns ``item_id`` and ``text``. Terms are runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lowercased. Texts are never truncated. The score is the sum,
    over the query's distinct terms, of impact times inverse document frequency in thousandths.
    Ranks start at 1, and ties go to the smaller id. ``sketch_cells`` only affects performance.

    Rows with a null ``doc_id``, a null text or no terms match nothing and are not counted as
    documents. Documents are not deduplicated, so a duplicate can be returned twice. Query rows that
    share an ``item_id``, which may be null, form one query with the union of their terms. Extra
    columns are ignored. Queries that exceed the broadcast limit are split into blocks, with one
    scan per block.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = docs.sparkSession
    use_small_batches(spark)
    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes(F.col("text")).alias("text")
    )
    texts = texts.filter(F.col("doc_id").isNotNull())
    query_terms, blocks, n_queries = _assign_query_blocks(queries, k)
    term_weights, stats = _compute_term_weights(query_terms, texts)
    impacts = partial(
        scoring.impacts, n_documents=stats.n_documents, n_terms=stats.n_terms
    )
    search_fn = partial(_search_partition, impacts, k, sketch_cells)
    sample = None
    sample_factor = math.isqrt(stats.n_tasks)
    hits_exceed_docs = k * n_queries * stats.n_tasks > stats.n_documents
    if hits_exceed_docs and stats.n_tasks >= _MIN_TASKS_FOR_THRESHOLDS:
        sample = materialize(texts.filter(uniform("doc_id") < 1 / sample_factor))
    hits = [spark.createDataFrame([], _HITS_SCHEMA).limit(0)]
    n_hits = 0
    for block in blocks if stats.n_documents else ():
        terms = term_weights.filter(F.col("block") == block).drop("block").toArrow()
        terms = terms.sort_by("query").combine_chunks()
        thresholds = (
            None
            if sample is None
            else _initial_thresholds(
                sample.coalesce(sample_factor), search_fn, terms, k
            )
        )
        block_hits, n_block_hits = _scan(texts, search_fn, terms, thresholds)
        hits.append(block_hits)
        n_hits += n_block_hits
    if sample is not None:
        release(sample)
    top_k = _merge_top_k(reduce(DataFrame.union, hits), n_hits, k)
    item_ids = query_terms.select("query", "item_id")
    return top_k.join(item_ids, "query").select("item_id", "rank", "doc_id", "score")


def _scan(
    texts: DataFrame,
    search_fn: Callable,
    terms: pa.Table,
    thresholds: pa.Table | None = None,
) -> tuple[DataFrame, int]:
    """Return every task's local top-k hits for one query block, and the total hit count."""
    shared = texts.sparkSession.sparkContext.broadcast((terms, thresholds))
    hits, metrics = measure(
        texts.mapInArrow(partial(search_fn, shared), _HITS_SCHEMA), n=F.count("*")
    )
    shared.destroy()
    return hits, metrics.n


def _initial_thresholds(
    sample: DataFrame, search_fn: Callable, terms: pa.Table, k: int
) -> pa.Table:
    """Return the sample's ``k``-th hit for each query in a block that has at least ``k`` hits."""
    hits, n_hits = _scan(sample, search_fn, terms)
    kth_hits = _merge_top_k(hits, n_hits, k).filter(F.col("rank") == k)
    thresholds = kth_hits.select("query", "doc_id", "score").toArrow()
    release(hits)
    return thresholds


def _assign_query_blocks(
    queries: DataFrame, k: int
) -> tuple[DataFrame, list[int], int]:
    """Tokenize the queries and split them into blocks for broadcasting.

    Returns each ``item_id`` with its ``terms``, ``query`` and ``block``, the list of block ids, and
    the query count. A block exceeds the broadcast limit by at most one query.
    """
    limit = max(settings.broadcast_bytes(queries.sparkSession), 1 << 12)
    size = F.octet_length(F.array_join("terms", "")) + _ENTRY_BYTES * (
        F.size("terms") + k
    )
    query_terms, metrics = measure(
        queries.select("item_id", F.explode(frames.terms()).alias("term"))
        .groupBy("item_id")
        .agg(F.collect_set("term").alias("terms"))
        .withColumns({"query": F.monotonically_increasing_id(), "size": size}),
        size=F.sum("size"),
        n=F.count("*"),
    )
    if (metrics.size or 0) <= limit:
        return (
            query_terms.withColumn("block", F.lit(0)),
            [0] if metrics.size else [],
            metrics.n,
        )
    assigned = with_running_total(query_terms, [], ["query"], "size", "total")
    assigned = assigned.withColumn("block", F.expr(f"(total - 1) DIV {limit}"))
    assigned, block_metrics = measure(assigned, blocks=F.collect_set("block"))
    return assigned, sorted(block_metrics.blocks), metrics.n


def _compute_term_weights(
    query_terms: DataFrame, texts: DataFrame
) -> tuple[DataFrame, _CorpusStats]:
    """Return the ``query, block, term, weight`` rows with a positive IDF, and corpus statistics."""
    terms = query_terms.select("query", "block", F.explode("terms").alias("term"))
    vocabulary, hot_keys = materialize_with_hot_keys(
        terms.groupBy("term").count(), ["term"], "count"
    )
    vocabulary = vocabulary.select("term").union(
        query_terms.sparkSession.range(1).select(F.lit(_ANY_TERM))
    )
    is_total = F.col("term") == _ANY_TERM
    # Spark pushes the semi join ahead of the shuffle if the query vocabulary is broadcast.
    doc_frequencies, metrics = measure(
        texts.mapInArrow(
            _count_terms, "term STRING, n_documents BIGINT, n_terms BIGINT"
        )
        .withColumn("task", F.spark_partition_id())
        .groupBy("term")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_documents", "n_terms")),
            F.max("task").alias("task"),
        )
        .join(broadcast_if_small(vocabulary), "term", "semi"),
        n_documents=F.max(F.when(is_total, F.col("n_documents"))),
        n_terms=F.max(F.when(is_total, F.col("n_terms"))),
        n_tasks=F.max("task") + 1,
    )
    stats = _CorpusStats(*(metrics[name] or 0 for name in _CorpusStats._fields))
    idf_ratio = (2.0 * stats.n_documents + 2) / (2.0 * F.col("n_documents") + 1)
    weight = F.floor(1000 * F.ln(idf_ratio))
    weights = doc_frequencies.select("term", weight.alias("weight")).filter(
        "weight > 0"
    )
    return materialize(hot_keys.join(terms, weights, ["term"])), stats


def _iter_term_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array, SparseRows]]:
    """Yield document ids, a vocabulary and term counts indexed by it, in size-bounded batches."""
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), _LEAST_DOCUMENT_BYTES
        )
        for rows in slices_by_size(sizes, _BATCH_BYTES):
            words = Words(Texts.of(batch["text"][rows]).as_terms())
            if len(words):
                encoded = words.to_arrow().dictionary_encode()
                keys = words.owners << 32 | encoded.indices.to_numpy()
                keys, counts = np.unique(keys, return_counts=True)
                term_counts = SparseRows(
                    len(words.counts), keys >> 32, keys & 0xFFFFFFFF, counts
                )
                yield batch["doc_id"][rows].to_numpy(), encoded.dictionary.cast(
                    pa.string()
                ), term_counts


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, vocabulary, counts in _iter_term_counts(batches):
        n_documents = np.count_nonzero(np.bincount(counts.rows))
        n_terms = counts.values.sum()
        names = ["term", "n_documents", "n_terms"]
        yield pa.record_batch([[_ANY_TERM], [n_documents], [n_terms]], names)
        zeros = np.zeros(len(vocabulary), np.int64)
        yield pa.record_batch([vocabulary, np.bincount(counts.terms), zeros], names)


def _search_partition(
    impacts: partial,
    k: int,
    n_cells: int,
    shared: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's top-k hits for a query block. Thresholds tighten across batches."""
    block, thresholds = shared.value
    query_ids, query_idx = np.unique(block["query"].to_numpy(), return_inverse=True)
    weights = block["weight"].to_numpy()
    top_k = TopKDocuments(len(query_ids), k)
    if thresholds is not None:
        threshold_idx = np.searchsorted(query_ids, thresholds["query"].to_numpy())
        top_k.floor_scores[threshold_idx] = thresholds["score"].to_numpy()
        top_k.floor_ids[threshold_idx] = thresholds["doc_id"].to_numpy()
    terms = block["term"].combine_chunks().cast(pa.string()).dictionary_encode()
    for doc_ids, vocabulary, counts in _iter_term_counts(batches):
        sketched_docs = SketchedDocuments(doc_ids, impacts(counts), n_cells)
        term_ids = pc.index_in(terms.dictionary, vocabulary).take(terms.indices)
        term_ids = term_ids.fill_null(-1).to_numpy()
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            batch_idx = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(query_ids)))
            rows = np.arange(
                *np.searchsorted(query_idx, [start, start + len(batch_idx)])
            )
            rows = rows[term_ids[rows] >= 0]
            query_batch = SparseRows(
                len(batch_idx), query_idx[rows] - start, term_ids[rows], weights[rows]
            )
            sketched_docs.search(query_batch, batch_idx, top_k)
    hit_idx = np.nonzero(top_k.scores)
    columns = [query_ids[hit_idx[0]], top_k.ids[hit_idx], top_k.scores[hit_idx]]
    yield pa.record_batch(columns, ["query", "doc_id", "score"])


def _merge_top_k(hits: DataFrame, n_hits: int, k: int) -> DataFrame:
    """Merge the per-task hits into each query's global top ``k``, adding a ``rank`` column."""
    if n_hits > settings.rows_per_task(hits.sparkSession):
        # A query has hits from every task, so reduce them per hash bucket before one task ranks them.
        n_buckets = settings.shuffle_partitions(hits.sparkSession)
        hits = _top_k_per_group(
            hits.withColumn("share", F.pmod(F.xxhash64("doc_id"), n_buckets)),
            k,
            "share",
        )
    return _top_k_per_group(hits, k)


def _top_k_per_group(hits: DataFrame, k: int, *extra_keys: str) -> DataFrame:
    window = Window.partitionBy("query", *extra_keys).orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )
