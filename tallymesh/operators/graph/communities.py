"""Community detection in a weighted graph by local modularity optimisation (Newman, 2004).

Communities are initialised by linking each vertex to its highest-weight neighbour. Each iteration
finds every vertex's best community and moves a fraction of the improvable vertices in parallel.
Parallel moves can conflict, so an iteration is accepted only if modularity increases; otherwise it
is retried with a smaller fraction. A single move always improves modularity, which guarantees
termination. Sums are exact and sampling is hash-based, so the result is independent of row order
and partitioning.
"""

import itertools
import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallymesh.functions.numbers import uniform
from tallymesh.operators.graph.components import connected_components
from tallymesh.plans.joins import HotKeys, join_group_summary, materialize_with_hot_keys
from tallymesh.plans.scratch import materialize, measure, release

# Below 1 to prevent oscillation: if all vertices moved at once, two could keep swapping communities.
_MAX_MOVE_PROBABILITY = 0.75

_log = logging.getLogger(__name__)


def detect_communities(links: DataFrame, max_restless: float = 0.02) -> DataFrame:
    """Return each vertex ``id`` with its ``community`` (smallest member id) and community ``size``.

    ``links`` must have non-null ``src, dst`` and a positive integer weight ``n``. Weights of
    reversed and duplicate edges are summed, and self-loops are ignored. ``max_restless`` is the
    maximum fraction of vertices in the result that could still increase modularity by moving
    individually to a neighbour's community.
    """
    symmetric_edges = materialize(
        links.filter("src <> dst")
        .selectExpr("stack(2, src, dst, dst, src) AS (id, peer)", "n")
        .groupBy("id", "peer")
        .agg(F.sum("n").alias("n"))
    )
    vertices, graph_metrics = measure(
        symmetric_edges.groupBy("id").agg(
            F.sum("n").alias("degree"),
            F.count("*").alias("n_peers"),
            F.min(F.struct(-F.col("n"), "peer"))["peer"].alias("strongest"),
        ),
        n_vertices=F.count("*"),
        n_ends=F.sum("degree"),
        most_peers=F.max("n_peers"),
    )
    hubs = HotKeys.from_counts(vertices, ["id"], "n_peers", graph_metrics.most_peers)
    degrees = vertices.drop("strongest")
    # A zero-weight self-loop makes each vertex's current community one of its candidates.
    self_loops = degrees.selectExpr("*", "id AS peer", "0L AS n")
    adjacency = materialize(
        hubs.join(symmetric_edges, degrees, ["id"]).unionByName(self_loops)
    )
    components = connected_components(
        vertices.selectExpr("id AS src", "strongest AS dst")
    )
    initial_members = degrees.join(
        components.selectExpr("id", "component AS group"), "id"
    )
    members, metrics = _with_best_communities(
        materialize(initial_members), adjacency, hubs, graph_metrics.n_ends or 0
    )
    release(symmetric_edges, vertices)

    move_probability = _MAX_MOVE_PROBABILITY
    attempts = itertools.count()
    while metrics.n_restless > max_restless * graph_metrics.n_vertices:
        _log.info(
            "%d of %d vertices would gain by moving",
            metrics.n_restless,
            graph_metrics.n_vertices,
        )
        random_value = uniform(F.struct("id", F.lit(next(attempts))))
        should_move = (random_value < move_probability) | (
            F.col("id") == metrics.first_restless
        )
        moved = members.withColumn(
            "group", F.when(should_move, F.col("best")).otherwise(F.col("group"))
        )
        trial, trial_metrics = _with_best_communities(
            moved, adjacency, hubs, graph_metrics.n_ends
        )
        if trial_metrics.quality > metrics.quality:
            release(members)
            members = trial
            metrics = trial_metrics
            move_probability = min(2 * move_probability, _MAX_MOVE_PROBABILITY)
        else:
            release(trial)
            move_probability /= 2
    release(adjacency)
    communities = members.groupBy("group").agg(
        F.min("id").alias("community"), F.count("*").alias("size")
    )
    return join_group_summary(members, communities, ["group"], "size").select(
        "id", "community", "size"
    )


def _with_best_communities(
    members: DataFrame, adjacency: DataFrame, hubs: HotKeys, total_degree: int
) -> tuple[DataFrame, Row]:
    """Return the members with their ``best`` community, and convergence metrics.

    A vertex's score for a community is its edge weight into it minus the weight expected by chance,
    scaled by ``total_degree``. Ties favour the current community. The ``quality`` metric sums the
    scores for the current communities and increases with modularity.
    """
    community_totals, hot_communities = materialize_with_hot_keys(
        members.groupBy("group").agg(
            F.sum("degree").alias("volume"), F.sum("n_peers").alias("n_links")
        ),
        ["group"],
        "n_links",
    )
    candidates = (
        hubs.join(adjacency, members.selectExpr("id AS peer", "group"), ["peer"])
        .groupBy("id", "degree", "n_peers", "group")
        .agg(F.sum("n").alias("n"), F.max(F.col("id") == F.col("peer")).alias("is_own"))
    )
    score = F.expr(
        f"""CAST(n AS DECIMAL(18)) * CAST({total_degree} AS DECIMAL(18))
            - CAST(degree AS DECIMAL(18)) * CAST(volume - if(is_own, degree, 0) AS DECIMAL(18))"""
    )
    is_current = F.col("is_own")
    is_improvable = F.col("best") != F.col("group")
    members_and_metrics = measure(
        hot_communities.join(candidates, community_totals, ["group"])
        .groupBy("id", "degree", "n_peers")
        .agg(
            F.max(F.when(is_current, F.col("group"))).alias("group"),
            F.max(F.when(is_current, score)).alias("score"),
            F.max(F.struct(score, "is_own", "group"))["group"].alias("best"),
        ),
        quality=F.sum("score"),
        n_restless=F.count_if(is_improvable),
        first_restless=F.min(F.when(is_improvable, F.col("id"))),
    )
    release(community_totals, members)
    return members_and_metrics
