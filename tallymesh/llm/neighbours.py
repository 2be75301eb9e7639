"""Approximate nearest neighbours by Euclidean distance, using a hierarchical k-means tree.

The tree is stored as a table of *pages*: subtrees that are fitted on the executors. An oversized
page is fitted on a sample, and each of its leaves becomes a page of the next level, so the tree
depth grows with the data while the final leaf size stays constant. Levels below the broadcast
threshold are broadcast; for larger levels, the input rows are shuffled by page.

A query descends one level at a time. It runs a best-bin-first search in each page it has reached
and follows the nearest leaves across those pages. The number of leaves to visit is calibrated
against a brute-force search.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymesh import settings
from tallymesh.functions.numbers import uniform
from tallymesh.llm import tree_pages
from tallymesh.llm.frames import bounded_sample, materialize_and_release
from tallymesh.llm.texts import use_small_batches
from tallymesh.llm.tree_pages import PageVisitor
from tallymesh.plans.joins import broadcast_or_salted_join
from tallymesh.plans.scratch import measure
from tallymesh.plans.tasks import explode_range

MAX_SAMPLE = 8192

# For task sizing, one vector counts as this many ordinary rows.
_ROWS_PER_VECTOR = 64
_COPIES_PER_TASK = 8
# Each level multiplies the page count by several hundred, so no table should reach this limit.
_MAX_LEVELS = 16
# Fraction of the miss budget (1 - recall) allocated to the levels above the last.
_UPPER_LEVEL_MISS_SHARE = 0.2

# For each true neighbour of a probe query, the queue rank of its ancestor leaf, or null if absent.
_LEAF_RANKS_SQL = """explode(transform(true_leaves, path -> array_position(
    sort_array(flatten(pages.leaves).distance),
    get(flatten(transform(
        filter(pages, own -> startswith(path, own.page || '/')),
        own -> filter(
            own.leaves, it -> it.leaf < 0 OR startswith(path, own.page || '/' || it.leaf || '/')
        )
    )), 0).distance
))) AS place"""

_log = logging.getLogger(__name__)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    max_sample: int = MAX_SAMPLE,
) -> DataFrame:
    """Return up to ``k`` approximate neighbours per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches its own id.
    ``score`` is the exact distance in double precision. Ranks start at 1, and ties are broken by
    the smaller id. Each page is fitted on at most about ``max_sample`` vectors, and the search is
    calibrated to reach ``recall``.

    Rows are skipped if the id is null, or the vector is null, empty, all zeros or has a null or
    non-finite component. Vectors may differ in dimension; a query only searches vectors of the same
    dimension. Duplicate ids are deduplicated to the smallest vector. Extra columns are ignored.
    """
    index = VectorIndex.build(vectors, k, max_sample)
    return index.search(queries, index.calibrate(queries, recall))


@dataclass(frozen=True)
class Level:
    """The ``page, tree`` rows of one tree level, also broadcast as ``shared`` if small enough."""

    pages: DataFrame
    shared: Broadcast | None

    @classmethod
    def store(cls, pages: DataFrame) -> "Level":
        """Materialize the pages, and broadcast them if they fit the broadcast threshold."""
        spark = pages.sparkSession
        pages, stats = measure(pages, n_bytes=F.sum(F.length("tree")))
        is_small = (stats.n_bytes or 0) <= settings.broadcast_bytes(spark)
        return cls(
            pages,
            spark.sparkContext.broadcast(dict(pages.collect())) if is_small else None,
        )

    def visit(
        self, rows: DataFrame, visitor: PageVisitor, schema: StructType | str
    ) -> DataFrame:
        """Apply ``visitor`` to bounded batches of rows, each with the tree of its ``page``."""
        if broadcast_trees := self.shared:
            return rows.mapInArrow(
                lambda batches: tree_pages.visit_pages(
                    visitor, broadcast_trees.value, batches
                ),
                schema,
            )
        return _apply_per_page(
            rows, self.pages, partial(tree_pages.visit_page, visitor), schema
        )


@dataclass(frozen=True)
class VectorIndex:
    """A k-nearest-neighbour index: the tree ``levels``, root first, and the indexed ``rows``."""

    k: int
    levels: list[Level]
    rows: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        max_sample: int = MAX_SAMPLE,
        branching: int = 16,
        leaf_size: int = 48,
    ) -> "VectorIndex":
        """Index all vectors, in pages of at most ``max_sample`` and leaves of about ``leaf_size``.

        Duplicate vectors tie in every search, so only their ``k + 1`` smallest ids are kept. This
        does not affect results, because no query could return the other ids.
        """
        use_small_batches(vectors.sparkSession)
        max_page_rows = max(max_sample, 4 * (k + 1), 32)
        # Sorting by the hash first avoids nearly all full-vector comparisons.
        by_embedding = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy(
            "vec_id"
        )
        numbered = _valid_vectors(vectors).withColumn(
            "copy", F.row_number().over(by_embedding)
        )
        rows = materialize_and_release(
            numbered.filter(F.col("copy") <= k + 1).drop("copy")
        )
        levels = []
        leaf_page_rows = []
        intermediates = [rows]
        while len(levels) < _MAX_LEVELS:
            page_sizes = rows.groupBy("page").count()
            large_pages, stats = measure(
                page_sizes.filter(F.col("count") > max_page_rows), n=F.count("*")
            )
            if not stats.n:
                break
            leaf_page_rows.append(
                broadcast_or_salted_join(rows, large_pages, stats.n, ["page"], "anti")
            )
            rows_to_split = broadcast_or_salted_join(
                rows, large_pages, stats.n, ["page"]
            )
            sample = rows_to_split.filter(
                uniform("vec_id", seed=len(levels)) * F.col("count") < max_page_rows
            )
            trees = sample.groupBy("page").applyInArrow(
                lambda group: tree_pages.fit_inner_page(
                    group, branching, max_page_rows
                ),
                "page STRING, tree BINARY",
            )
            levels.append(Level.store(trees))
            rows = materialize_and_release(
                levels[-1].visit(
                    rows_to_split.drop("count"), tree_pages.descend, rows.schema
                )
            )
            intermediates.append(rows)
        by_page = reduce(DataFrame.unionByName, leaf_page_rows, rows).groupBy("page")
        indexed = by_page.applyInArrow(
            lambda group: tree_pages.fit_leaf_page(group, branching, leaf_size),
            StructType(list(rows.schema)).add("leaf", "long").add("tree", "binary"),
        )
        indexed = materialize_and_release(indexed, spent=intermediates)
        leaf_level = Level.store(
            indexed.select("page", "tree").filter(F.isnotnull("tree"))
        )
        return cls(k, [*levels, leaf_level], indexed.drop("tree"))

    def calibrate(
        self, queries: DataFrame, recall: float, max_probes: int = 256
    ) -> list[float]:
        """Return the number of leaves to visit on each level to reach the target ``recall``.

        At most ``max_probes`` queries are searched by brute force as ground truth. The visit counts
        are then increased until the measured recall is two standard errors above the target.
        """
        probes = materialize_and_release(
            bounded_sample(_queries_at_root(queries), max_probes, "query_id")
        )
        ground_truth = self._true_leaves(probes)
        frontier = probes.drop("embedding")
        visits = []
        n_upper_levels = len(self.levels) - 1
        for depth, level in enumerate(self.levels, 1):
            queues = materialize_and_release(
                self._step(probes, frontier, level, math.inf)
            )
            leaf_ranks = (
                ground_truth.join(queues, "query_id")
                .selectExpr("query_id", _LEAF_RANKS_SQL)
                .toArrow()
            )
            miss_share = (
                _UPPER_LEVEL_MISS_SHARE * depth / n_upper_levels
                if depth <= n_upper_levels
                else 1
            )
            visits.append(_visits_for_recall(leaf_ranks, 1 - miss_share * (1 - recall)))
            frontier = _to_child_pages(self._within(queues, visits[-1]))
        _log.info("Queries visit %s leaves, level by level", visits)
        return visits

    def visited_leaves(self, queries: DataFrame, visits: Sequence[float]) -> DataFrame:
        """Return the ``page`` name and ``size`` of each leaf that a ``query_id`` searches."""
        return _to_child_pages(
            self._route(materialize_and_release(_queries_at_root(queries)), visits)
        )

    def search(self, queries: DataFrame, visits: Sequence[float]) -> DataFrame:
        """Search each level's nearest ``visits`` leaves, adding more until they exceed ``k`` rows."""
        query_vectors = materialize_and_release(_queries_at_root(queries))
        frontier = self._route(query_vectors, visits).withColumn(
            "leaves", F.col("leaves.leaf")
        )
        search_page = partial(tree_pages.search_leaves, k=self.k)
        candidates = _apply_per_page(
            _join_query_vectors(frontier, query_vectors),
            self.rows,
            search_page,
            tree_pages.NEIGHBOURS_SCHEMA,
        )
        return self._nearest(candidates).select("query_id", "rank", "vec_id", "score")

    def _route(self, query_vectors: DataFrame, visits: Sequence[float]) -> DataFrame:
        """Return the ``leaves`` to search for each ``query_id`` and last-level ``page``."""
        frontier = query_vectors.drop("embedding")
        to_release = []
        for level, level_visits in zip(self.levels, visits, strict=True):
            selected = materialize_and_release(
                self._within(
                    self._step(query_vectors, frontier, level, level_visits),
                    level_visits,
                ),
                to_release,
            )
            frontier = _to_child_pages(selected)
            to_release = [selected]
        return selected

    def _step(
        self, query_vectors: DataFrame, frontier: DataFrame, level: Level, visits: float
    ) -> DataFrame:
        """Return the ``pages`` reached by each ``query_id``, each with its nearest leaves."""
        traverse = partial(tree_pages.open_page, visits=visits, k=self.k)
        page_leaves = level.visit(
            _join_query_vectors(frontier, query_vectors),
            traverse,
            tree_pages.VISITS_SCHEMA,
        )
        return page_leaves.groupBy("query_id").agg(
            F.expr("collect_list(struct(page, leaves)) AS pages")
        )

    def _within(self, queues: DataFrame, visits: float) -> DataFrame:
        """Merge each query's priority queues and return the nearest ``leaves`` by ``page``."""
        min_leaves_sql = f"""aggregate(
            slice(queue.size, 1, {self.k + 1}), struct(0 AS leaves, 0L AS held),
            (n, size) -> struct(n.leaves + int(n.held <= {self.k}) AS leaves, n.held + size AS held)
        ).leaves"""
        n_visited = F.least(
            F.greatest(F.lit(visits), F.expr(min_leaves_sql)), F.size("queue")
        )
        return (
            queues.withColumn("queue", F.sort_array(F.flatten("pages.leaves")))
            .withColumn(
                "reach", F.element_at("queue", n_visited.cast("int"))["distance"]
            )
            .selectExpr("query_id", "reach", "inline(pages)")
            .filter("array_min(leaves.distance) <= reach")
            .selectExpr(
                "query_id",
                "page",
                "filter(leaves, it -> it.distance <= reach) AS leaves",
            )
        )

    def _true_leaves(self, probes: DataFrame) -> DataFrame:
        """Return the leaf paths of each probe's true neighbours, using a single full scan."""
        broadcast_probes = probes.sparkSession.sparkContext.broadcast(probes.toArrow())
        k = self.k

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from tree_pages.brute_force_search(
                    broadcast_probes.value, batch, k
                )

        neighbours = self._nearest(
            self.rows.mapInArrow(search_partition, tree_pages.NEIGHBOURS_SCHEMA)
        )
        path = F.format_string("%s/%d/", "page", "leaf")
        ground_truth = materialize_and_release(
            neighbours.groupBy("query_id").agg(
                F.collect_list(path).alias("true_leaves")
            )
        )
        broadcast_probes.destroy()
        return ground_truth

    def _nearest(self, candidates: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.withColumn("rank", rank).filter(F.col("rank") <= self.k)


def _valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors, deduplicate by id and assign the root ``page`` for each dimension."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return (
        vectors.select(F.col("vec_id").cast("long"), "embedding")
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("page", F.size("embedding").cast("string"))
    )


def _queries_at_root(queries: DataFrame) -> DataFrame:
    columns = "vec_id AS query_id", "page", "0D AS distance", "0L AS size", "embedding"
    return _valid_vectors(queries).selectExpr(*columns)


def _to_child_pages(selected: DataFrame) -> DataFrame:
    """Explode the selected ``leaves`` and map each one to its child ``page``."""
    child_page_sql = "if(leaf < 0, page, page || '/' || leaf) AS page"
    leaves = selected.selectExpr("query_id", "page", "inline(leaves)")
    return leaves.selectExpr("query_id", child_page_sql, "distance", "size")


def _join_query_vectors(frontier: DataFrame, query_vectors: DataFrame) -> DataFrame:
    return frontier.join(query_vectors.select("query_id", "embedding"), "query_id")


def _apply_per_page(
    rows: DataFrame,
    page_data: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to bounded batches of each page's rows, replicating its data per batch."""
    batch_size = max(settings.rows_per_task(rows.sparkSession) // _ROWS_PER_VECTOR, 32)
    n_batches = F.ceil(F.count("*") / batch_size).alias("n_batches")
    batch_counts = rows.groupBy("page").agg(n_batches)
    batch_counts, stats = measure(batch_counts, n=F.count("*"), most=F.max("n_batches"))
    batches, replicas = (
        broadcast_or_salted_join(df, batch_counts, stats.n, ["page"])
        for df in (rows, page_data)
    )
    batches = batches.withColumn(
        "batch", F.pmod(F.xxhash64(*rows.columns), "n_batches")
    )
    if (stats.most or 0) > _COPIES_PER_TASK:
        replicas = explode_range(
            replicas, "batch", "0L", "n_batches - 1", _COPIES_PER_TASK
        )
    else:
        replicas = replicas.withColumn(
            "batch", F.expr("explode(sequence(0L, n_batches - 1))")
        )
    # Both sides may share lineage, so re-alias the columns to avoid ambiguous references.
    left, right = (
        df.toDF(*df.columns).groupBy("page", "batch") for df in (batches, replicas)
    )
    return left.cogroup(right).applyInArrow(
        lambda batch, page: func(batch, page), schema
    )


def _visits_for_recall(leaf_ranks: pa.Table, recall: float) -> float:
    """Return the visits needed for ``recall``, given the queue rank of each true neighbour's leaf."""
    if not len(leaf_ranks):
        return math.inf
    probe_indices = np.unique(leaf_ranks["query_id"], return_inverse=True)[1]
    ranks = np.nan_to_num(leaf_ranks["place"].to_numpy(), nan=math.inf)
    visits = 1
    while visits < ranks[ranks < math.inf].max(initial=1):
        recalls = np.bincount(probe_indices, ranks <= visits) / np.bincount(
            probe_indices
        )
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
            break
        visits = math.ceil(1.1 * visits)
    return visits
