"""Two-colour a graph's edges so that few triangles are monochromatic."""

import itertools
import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallymesh.functions.numbers import uniform
from tallymesh.operators.graph.simple import Graph
from tallymesh.operators.graph.triangles import triangle_sides, triangles
from tallymesh.plans.joins import HotKeys, materialize_with_hot_keys
from tallymesh.plans.scratch import measure, release

_EDGE = ["a", "b"]
# Below 1 to prevent oscillation: a triangle's three edges would otherwise keep flipping together.
_MAX_FLIP_PROBABILITY = 0.7

_log = logging.getLogger(__name__)


def edge_coloring_few_monochrome(
    links: DataFrame, max_improvable: float = 0.01
) -> DataFrame:
    """Return each edge ``a < b`` with its ``n_triangles`` and a ``color`` of 0 or 1.

    At most a quarter of the triangles end up monochromatic, and at most the fraction
    ``max_improvable`` of the edges could reduce that count by flipping individually.

    Uses parallel local search. Flips within one triangle can cancel out, so an edge's flip
    probability is its gain per triangle times a step size. The step size grows after each accepted
    iteration; an iteration that worsens the colouring is discarded and halves it. The search
    terminates because any local optimum meets both conditions.
    """
    graph = Graph.from_links(links)
    triangles_df, triangle_metrics = measure(triangles(graph), n=F.count("*"))
    triangle_counts, hot_edges = materialize_with_hot_keys(
        triangle_sides(triangles_df).groupBy(*_EDGE).count(), _EDGE, "count"
    )
    initial_colors = triangle_counts.selectExpr(
        *_EDGE, "int(xxhash64(a, b) & 1) AS color"
    )
    edges, metrics = _compute_flip_gains(triangles_df, initial_colors, hot_edges)
    step_size = 1.0
    for seed in itertools.count():
        _log.info(
            "%d monochromatic, %d edges could gain",
            metrics.mono_sides // 3,
            metrics.improvable,
        )
        within_mono_limit = 4 * (metrics.mono_sides // 3) <= triangle_metrics.n
        if within_mono_limit and metrics.improvable <= max_improvable * graph.n_edges:
            break
        flip_probability = F.least(
            step_size * F.col("gain") / F.col("n_triangles"),
            F.lit(_MAX_FLIP_PROBABILITY),
        )
        flip = (uniform(*_EDGE, seed=seed) < flip_probability).cast("int")
        flipped = edges.select("a", "b", F.col("color").bitwiseXOR(flip).alias("color"))
        trial, trial_metrics = _compute_flip_gains(triangles_df, flipped, hot_edges)
        if trial_metrics.mono_sides <= metrics.mono_sides:
            release(edges)
            edges = trial
            metrics = trial_metrics
            step_size = step_size * 1.2
        else:
            release(trial)
            step_size /= 2
    return (
        graph.edges.join(edges, _EDGE, "left")
        .select("a", "b", "n_triangles", "color")
        .fillna(0, ["n_triangles", "color"])
    )


def _compute_flip_gains(
    triangles_df: DataFrame, colors: DataFrame, hot_edges: HotKeys
) -> tuple[DataFrame, Row]:
    """Compute, per edge, the net reduction in monochromatic triangles from flipping only it."""
    for u, v in ("ab", "ac", "bc"):
        triangles_df = hot_edges.join(triangles_df, colors.toDF(u, v, u + v), [u, v])
    sides = triangles_df.selectExpr(
        "stack(3, a, b, ab, ac, bc, a, c, ac, ab, bc, b, c, bc, ab, ac) AS (a, b, color, x, y)"
    )
    edges = sides.groupBy("a", "b", "color").agg(
        F.count("*").alias("n_triangles"),
        F.expr("count_if(x = y AND x = color)").alias("n_mono"),
        F.expr("count_if(x = y AND x = color) - count_if(x = y AND x <> color)").alias(
            "gain"
        ),
    )
    return measure(
        edges,
        mono_sides=F.coalesce(F.sum("n_mono"), F.lit(0)),
        improvable=F.count_if(F.col("gain") > 0),
    )
