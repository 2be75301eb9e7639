"""Link prediction by triadic closure, using a Poisson regression on two-hop paths.

The model assigns a closure rate to each path from a vertex, ``via`` a neighbour, to a candidate.
A candidate's score is the sum over all its paths, including those through hubs. The rate depends
only on the path's second edge, so training counts paths per edge without enumerating them.

For the same reason, each adjacency list is sorted by rate once and reused by all queries. The
exact top k is then found with the threshold algorithm (Fagin, Lotem and Naor 2001): scan a prefix
of each list, and scan deeper only while an unseen candidate could still enter the top k. Only hub
lists extend past the first prefix, so vertices with the same hubs share one deeper search.
"""

import logging
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymesh.functions import times
from tallymesh.models.holdout import holdout_cutoff
from tallymesh.operators.graph.simple import Graph, degrees, simple_edges
from tallymesh.operators.graph.triangles import (
    triangle_sides,
    triangles,
    triangles_with_side_labels,
)
from tallymesh.plans.joins import HotKeys, join_group_summary, join_in_blocks
from tallymesh.plans.running import with_position
from tallymesh.plans.scratch import materialize, measure, release
from tallymesh.sources.files import overwrite_parquet

MODEL_SCHEMA = "weights MAP<STRING, DOUBLE>"

# Features of the edge from `via` to `other_id`. `support` is its triangle count; `age` is in days.
_FEATURES = {
    "constant": "1D",
    "via_degree": "ln(degree)",
    "candidate_degree": "ln(other_degree)",
    "closeness": "log1p(support)",
    "idle": "log1p(age)",
}
# Without training data, the resource allocation index (1 / degree) is the best known heuristic.
_PRIOR_WEIGHTS = {"via_degree": -1.0}
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 100
# Rates are summed as fixed-point integers with this scale, so that sums and ties are exact.
_SCORE_SCALE = 1 << 32
_DEPTH_GROWTH_FACTOR = 4
# A vertex gets its own search if its hubs, or its common neighbours with them, exceed this count.
_MAX_SHARED_NEIGHBOURS = 128

_log = logging.getLogger(__name__)


def train(links: DataFrame, model_path: str, horizon_hours: int = 96) -> None:
    """Fit closure rates to the open paths closed in the last ``horizon_hours``; save the weights."""
    is_before_cutoff = F.col("added_at") < holdout_cutoff(
        links, "added_at", horizon_hours
    )
    labelled_edges = materialize(
        _edges_with_added_at(links).withColumn("label", (~is_before_cutoff).cast("int"))
    )
    closure_counts = (
        triangles_with_side_labels(
            labelled_edges.selectExpr("a AS src", "b AS dst", "label")
        )
        .filter("low_label + middle_label + high_label = 1")
        .withColumn(
            "via", F.expr("low * low_label + middle * middle_label + high * high_label")
        )
        .selectExpr("via", "stack(3, low, middle, high) AS other_id")
        .filter("via <> other_id")
        .groupBy("via", "other_id")
        .count()
    )
    # Rounded log features have low cardinality, so there are few bins for a graph of any size.
    feature_bins = (
        _directed_edge_features(
            Graph.from_edges(labelled_edges.filter(is_before_cutoff))
        )
        .filter("degree - 1 > support")
        .join(closure_counts, ["via", "other_id"], "left")
        .groupBy(*(F.expr(f"rint(2 * {expr}) / 2") for expr in _FEATURES.values()))
        .agg(F.expr("sum(degree - 1D - support)"), F.expr("sum(coalesce(count, 0))"))
    )
    training_data = np.array(sorted(feature_bins.collect()), float).reshape(
        -1, len(_FEATURES) + 2
    )
    weights = _fit_rates(
        training_data[:, :-2], training_data[:, -2], training_data[:, -1]
    ).tolist()
    weights_col = F.map_from_arrays(F.lit(list(_FEATURES)), F.lit(weights)).alias(
        "weights"
    )
    overwrite_parquet(
        links.sparkSession.range(1, numPartitions=1).select(weights_col), model_path
    )


def propose(
    links: DataFrame, model_path: str, k: int = 3, depth: int = 32
) -> DataFrame:
    """Return the top ``k`` new links per ``id`` among its two-hop neighbours, ranked by ``place``.

    Ties go to the smaller ``other_id``. ``depth`` is the initial prefix length scanned in each
    adjacency list; it affects performance only, never the result.
    """
    graph = Graph.from_edges(_edges_with_added_at(links))
    hubs = graph.hubs
    sort_order = [F.desc("points"), "other_id"]
    scored_arcs = _directed_edge_features(graph).select(
        "via", "other_id", _score_column(graph, model_path), "support"
    )
    ranked_arcs = materialize(
        with_position(scored_arcs, ["via"], sort_order, "rank", bool(hubs))
    )
    neighbours = ranked_arcs.selectExpr("other_id AS id", "via", "support")
    ranked_arcs = ranked_arcs.drop("support")
    queries = neighbours.select("id", "via", F.lit(k).alias("wanted"))
    top_k, pending, n_pending = _search_list_prefixes(
        queries, _excluded_candidates(neighbours), ranked_arcs, hubs, k, depth
    )
    if n_pending:
        pending = pending.join(neighbours, ["id", "via"])
        top_k = _merge_search_results(
            [
                top_k,
                _candidates_via_hubs(pending, neighbours, ranked_arcs, hubs, k, depth),
            ],
            k,
        )
    return top_k.select("id", "place", "other_id")


def score_arcs(graph: Graph, model_path: str) -> DataFrame:
    """Return the saved model's score (``points``) for any path through ``via`` to ``other_id``."""
    return _directed_edge_features(graph).select(
        "via", "other_id", _score_column(graph, model_path)
    )


def _score_column(graph: Graph, model_path: str) -> Column:
    model_df = graph.edges.sparkSession.read.schema(MODEL_SCHEMA).parquet(model_path)
    weights = model_df.first().weights
    log_rate = sum(F.expr(expr) * weights[name] for name, expr in _FEATURES.items())
    return (F.floor(F.exp(F.least(log_rate, F.lit(0.0))) * _SCORE_SCALE) + 1).alias(
        "points"
    )


def _edges_with_added_at(links: DataFrame) -> DataFrame:
    return simple_edges(links, F.min("added_at").alias("added_at"))


def _directed_edge_features(graph: Graph) -> DataFrame:
    """Return each edge in both directions, with its endpoint degrees, support and age."""
    max_added_at = graph.edges.agg(F.max("added_at")).scalar()
    age = (times.to_micros(max_added_at) - times.to_micros("added_at")) / times.DAY
    both_directions = "stack(2, a, degree_a, b, degree_b, b, degree_b, a, degree_a)"
    return (
        graph.join_ends(graph.edges.withColumn("age", age), degrees(graph.edges))
        .join(
            triangle_sides(triangles(graph)).groupBy("a", "b").count(),
            ["a", "b"],
            "left",
        )
        .withColumn("support", F.expr("coalesce(count, 0)"))
        .selectExpr(
            f"{both_directions} AS (via, degree, other_id, other_degree)",
            "support",
            "age",
        )
    )


def _fit_rates(
    features: np.ndarray, n_open: np.ndarray, n_closed: np.ndarray
) -> np.ndarray:
    """Fit the weights by damped Newton steps, each changing any rate by at most a factor of e."""
    weights = prior = np.array([_PRIOR_WEIGHTS.get(name, 0.0) for name in _FEATURES])
    for _ in range(_NEWTON_STEPS):
        expected = n_open * np.exp(features @ weights)
        gradient = features.T @ (n_closed - expected) - _RIDGE_PENALTY * (
            weights - prior
        )
        neg_hessian = features.T * expected @ features + _RIDGE_PENALTY * np.eye(
            len(prior)
        )
        step = np.linalg.solve(neg_hessian, gradient)
        weights = weights + step / np.abs(features @ step).max(initial=1.0)
    return weights


def _excluded_candidates(neighbours: DataFrame) -> DataFrame:
    """Return the candidates to exclude for each ``id``: itself and its existing neighbours."""
    self_pairs = neighbours.select("id", F.col("id").alias("other_id")).distinct()
    return self_pairs.union(neighbours.select("id", "via"))


def _candidates_via_hubs(
    pending: DataFrame,
    neighbours: DataFrame,
    ranked_arcs: DataFrame,
    hubs: HotKeys,
    k: int,
    depth: int,
) -> DataFrame:
    """Return at least the top ``k`` candidates per ``id`` from its ``pending`` adjacency lists."""
    members, metrics = measure(
        _group_shared_searches(pending, hubs, k), most=F.max("wanted")
    )
    representatives = members.filter("id = searcher")
    queries = hubs.join(
        pending.select("id", "via"), representatives.select("id", "wanted"), ["id"]
    )
    queries = materialize(queries)
    unshared_neighbours = hubs.join(
        neighbours, representatives.filter("is_alone"), ["id"], "semi"
    )
    excluded = materialize(_excluded_candidates(unshared_neighbours))
    results = []
    n_pending = 1
    while n_pending:
        depth *= _DEPTH_GROWTH_FACTOR
        top_k, queries, n_pending = _search_list_prefixes(
            queries, excluded, ranked_arcs, hubs, metrics.most, depth
        )
        results.append(top_k)
    candidates = _merge_search_results(results, metrics.most, "wanted").filter(
        "place <= wanted"
    )
    candidates = candidates.selectExpr("id AS searcher", "other_id", "score")
    member_candidates = join_in_blocks(
        members.select("searcher", "id"), materialize(candidates), ["searcher"]
    )
    return member_candidates.join(
        _excluded_candidates(neighbours), ["id", "other_id"], "anti"
    ).drop("searcher")


def _group_shared_searches(pending: DataFrame, hubs: HotKeys, k: int) -> DataFrame:
    """Assign each ``id`` a representative (``searcher``) and a candidate limit (``wanted``).

    A shared search excludes no candidates, so its limit must leave room for the member itself and
    its neighbours in those hubs' lists.
    """
    vertices = materialize(
        pending.groupBy("id").agg(
            (F.greatest(F.count("*"), F.sum("support")) > _MAX_SHARED_NEIGHBOURS).alias(
                "is_alone"
            ),
            F.pow(2, F.ceil(F.log2(k + 1 + F.sum("support"))))
            .cast("long")
            .alias("wanted"),
        )
    )
    shared = materialize(
        hubs.join(pending.select("id", "via"), vertices.filter("NOT is_alone"), ["id"])
        .groupBy("id", "is_alone", "wanted")
        .agg(F.sort_array(F.collect_list("via")).alias("hubs"))
    )
    group_keys = ["hubs", "wanted"]
    groups = shared.groupBy(*group_keys).agg(
        F.min("id").alias("searcher"), F.count("*").alias("n")
    )
    unshared = vertices.filter("is_alone").withColumns(
        {"wanted": F.lit(k), "searcher": F.col("id")}
    )
    return unshared.unionByName(
        join_group_summary(shared, groups, group_keys, "n").drop("hubs", "n")
    )


def _search_list_prefixes(
    queries: DataFrame,
    excluded: DataFrame,
    ranked_arcs: DataFrame,
    hubs: HotKeys,
    max_k: int,
    depth: int,
) -> tuple[DataFrame, DataFrame, int]:
    """Return the top ``wanted`` candidates per ``id`` in its list prefixes, ranked by full score.

    Also return the rows of ``queries`` whose lists need a deeper scan, and their count.
    """
    rank = F.col("rank")
    is_kth = F.col("place") == F.col("wanted")
    tails = materialize(
        hubs.join(queries, ranked_arcs.filter(rank == depth + 1), ["via"])
    )
    candidates, candidate_metrics = measure(
        join_in_blocks(queries, ranked_arcs.filter(rank <= depth), ["via"])
        .groupBy("id", "other_id")
        .agg(F.max("wanted").alias("wanted"), F.sum("points").alias("score"))
        .join(excluded, ["id", "other_id"], "anti"),
        n=F.count("*"),
    )
    thresholds = (
        _top_k_candidates(candidates, max_k)
        .filter(is_kth)
        .selectExpr("id", "score AS to_beat")
    )
    bounds = materialize(thresholds.join(_tail_score_bounds(tails), "id", "left"))
    viable_candidates = materialize(
        HotKeys.from_sample(candidates, ["id"])
        .join(candidates, bounds, ["id"], "left")
        .filter("to_beat IS NULL OR score + coalesce(bound, 0) >= to_beat")
        .select(*candidates.columns)
    )
    tail_matches = join_in_blocks(
        viable_candidates.drop("score"), tails.select("id", "via"), ["id"]
    ).join(ranked_arcs.filter(rank > depth), ["via", "other_id"])
    partial_scores = viable_candidates.union(
        tail_matches.select("id", "other_id", "wanted", "points")
    )
    scores = partial_scores.groupBy("id", "other_id", "wanted").agg(
        F.sum("score").alias("score")
    )
    top_k = materialize(_top_k_candidates(scores, max_k).filter("place <= wanted"))
    # An unseen candidate can reach the bound only by tying with the first entry of every tail,
    # so its id cannot be smaller than any of theirs.
    is_final = "score > bound OR (score = bound AND other_id <= least_unseen)"
    pending_ids = _tail_score_bounds(tails).join(top_k.filter(is_kth), "id", "left")
    pending_ids = pending_ids.filter(f"({is_final}) IS NOT TRUE").select("id")
    pending = hubs.join(
        tails.select("id", "via", "wanted"), pending_ids, ["id"], "semi"
    )
    pending, pending_metrics = measure(pending, n=F.count("*"))
    _log.info(
        "Depth %d gave %d candidates; %d lists must be read on",
        depth,
        candidate_metrics.n,
        pending_metrics.n,
    )
    release(tails, candidates, bounds, viable_candidates)
    return top_k, pending, pending_metrics.n


def _merge_search_results(results: list[DataFrame], k: int, *columns: str) -> DataFrame:
    """Merge successive search rounds, keeping each candidate's maximum score.

    A later round covers only the lists still pending, but it underestimates a score only if an
    earlier round already scored that candidate in full.
    """
    combined = reduce(
        DataFrame.union, (df["id", "other_id", *columns, "score"] for df in results)
    )
    return _top_k_candidates(
        combined.groupBy("id", "other_id", *columns).agg(F.max("score").alias("score")),
        k,
    )


def _tail_score_bounds(tails: DataFrame) -> DataFrame:
    """Return, per ``id``, an upper bound on what its unscanned list tails can add to any score."""
    return tails.groupBy("id").agg(
        F.sum("points").alias("bound"), F.max("other_id").alias("least_unseen")
    )


def _top_k_candidates(candidates: DataFrame, k: int) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("score"), "other_id")
    )
    return candidates.withColumn("place", row_number).filter(F.col("place") <= k)
