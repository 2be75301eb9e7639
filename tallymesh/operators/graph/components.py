"""Connected components, with a bipartiteness check for each.

Each task merges its edges into local components, like a combiner. A vertex that appears in several
tasks connects their components, and these cross-task edges form the next, smaller graph. Edges are
partitioned so that those sharing a vertex tend to be co-located, which shrinks even a long chain
by a constant factor per level. The number of levels is therefore logarithmic in the graph's size
rather than proportional to its diameter.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallymesh import settings
from tallymesh.plans.joins import HotKeys
from tallymesh.plans.scratch import materialize, measure, release
from tallymesh.plans.tasks import map_chunks, rebalance, shipped

# Partitioning ignores this many low bits of an id, since neighbours often have nearby ids.
_RUN_BITS = 10

_log = logging.getLogger(__name__)


def connected_components(links: DataFrame) -> DataFrame:
    """Label each vertex ``id`` with its ``component``, the smallest id it is connected to.

    ``links`` must have non-null ``src, dst``. ``odd_cycle`` is true for some of a component's
    vertices if and only if it has an odd-length cycle. Otherwise ``parity`` is a two-colouring:
    0 or 1 for an even or odd distance from the smallest id.
    """
    links = links.select("src", "dst", F.lit(1).alias("parity"))
    levels = []
    while True:
        labels, metrics = _label_locally(links, len(levels))
        _log.info("Level %d leaves %d ties between tasks", len(levels), metrics.n_ties)
        if not metrics.n_ties:
            result = labels.drop("is_first", "first")
            break
        levels.append((labels, metrics.n_labels))
        cross_edges = labels.filter(~F.col("is_first")).selectExpr(
            "component AS src",
            "first.component AS dst",
            "parity ^ first.parity AS parity",
        )
        cross_edges = cross_edges.filter("src <> dst OR parity = 1")
        if metrics.n_ties <= settings.rows_per_task(links.sparkSession):
            result = _label_chunks(cross_edges.repartition(1))
            break
        links = cross_edges.distinct()
    for labels, n_labels in reversed(levels):
        parent_labels = result
        result = materialize(
            _propagate_labels(labels.filter("is_first"), n_labels, result)
        )
        release(labels, parent_labels)
    return result


def _label_locally(links: DataFrame, level: int) -> tuple[DataFrame, Row]:
    """Return one row per vertex and edge chunk, with the vertex's ``first`` label, and metrics."""

    def min_endpoint_hash(ignored_bits: int) -> Column:
        id_prefixes = (
            F.shiftright(endpoint, ignored_bits) for endpoint in ("src", "dst")
        )
        return F.least(*(F.xxhash64(prefix, F.lit(level)) for prefix in id_prefixes))

    # Rebalancing handles skew by splitting a hub's edges across as many tasks as needed.
    partitioned = rebalance(
        links.withColumn("route", min_endpoint_hash(_RUN_BITS)), "route"
    )
    local_labels = _label_chunks(
        partitioned.sortWithinPartitions("route", min_endpoint_hash(0)).drop("route")
    )
    vertex_window = Window.partitionBy("id").orderBy("component", "parity")
    unbounded_window = vertex_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    labels = local_labels.withColumns(
        {
            "is_first": F.row_number().over(vertex_window) == 1,
            "first": F.first(F.struct("component", "parity")).over(vertex_window),
            "odd_cycle": F.max("odd_cycle").over(unbounded_window),
        }
    )
    labels_and_metrics = measure(
        labels, n_labels=F.count("*"), n_ties=F.count_if(~F.col("is_first"))
    )
    release(local_labels)
    return labels_and_metrics


def _label_chunks(links: DataFrame) -> DataFrame:
    """Compute component labels within each chunk of edges.

    Chunk boundaries depend on row order, so the labels are materialized before downstream use.
    """
    schema = "id BIGINT, component BIGINT, parity INT, odd_cycle BOOLEAN"
    return materialize(map_chunks(links, _union_find_chunk, schema))


def _propagate_labels(
    labels: DataFrame, n_labels: int, parent_labels: DataFrame
) -> DataFrame:
    """Relabel vertices with the final components computed at the higher levels."""
    fits_one_task = n_labels <= settings.rows_per_task(labels.sparkSession)
    hot_components = (
        HotKeys() if fits_one_task else HotKeys.from_sample(labels, ["component"])
    )
    final_labels = parent_labels.toDF(
        "component", "final", "final_parity", "final_odd_cycle"
    )
    return hot_components.join(labels, final_labels, ["component"], "left").selectExpr(
        "id",
        "coalesce(final, component) AS component",
        "parity ^ coalesce(final_parity, 0) AS parity",
        "odd_cycle OR coalesce(final_odd_cycle, false) AS odd_cycle",
    )


@shipped
def _union_find_chunk(links: pa.Table) -> pa.Table:
    """Run union-find on two copies of each vertex, one per parity; an odd cycle merges the two."""
    endpoints = np.concatenate([links["src"].to_numpy(), links["dst"].to_numpy()])
    ids, index = np.unique(endpoints, return_inverse=True)
    src = 2 * index[: len(links)]
    dst = 2 * index[len(links) :] + links["parity"].to_numpy()
    src = np.concatenate([src, src ^ 1])
    dst = np.concatenate([dst, dst ^ 1])
    root = np.arange(2 * len(ids))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        src, dst = root[src], root[dst]
    even_root, odd_root = root[0::2], root[1::2]
    return pa.table(
        {
            "id": ids,
            "component": ids[even_root >> 1],
            "parity": (even_root & 1).astype(np.int32),
            "odd_cycle": even_root == odd_root,
        }
    )
