"""Weighted PageRank with a guaranteed error bound on every score.

Scores are proportional to the solution of x = 1 + Mx, where M is the damped transition matrix. If
every entry of the residual 1 + Mx - x is at most e, every x has a relative error of at most e,
which gives the stopping criterion.

Each multiplication by M costs a shuffle. A cycle applies M to the residual several times and adds
the linear combination of these vectors that minimises the new residual (restarted GMRES; Saad and
Schultz 1986). This takes about a third as many steps as power iteration.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallymesh.plans.joins import HotKeys, materialize_with_hot_keys
from tallymesh.plans.scratch import materialize, measure, release

_STEPS_PER_CYCLE = 8
_TERMS = [f"term_{step}" for step in range(_STEPS_PER_CYCLE + 1)]

_log = logging.getLogger(__name__)


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Return the PageRank ``score`` of each vertex ``id``.

    ``links`` must hold distinct edges ``src, dst, weight`` with no self-loops. Scores are the
    stationary distribution of a random walk that follows an edge with probability ``damping``, and
    otherwise, or from a dangling vertex, teleports to a random vertex. Scores sum to 1, and each
    has a relative error of at most ``tolerance``.
    """
    links = materialize(links)
    vertices, hubs = materialize_with_hot_keys(
        links.selectExpr("stack(2, src, weight, dst, NULL) AS (src, weight)")
        .groupBy("src")
        .agg(F.sum("weight").alias("total"), F.count("weight").alias("n_links")),
        ["src"],
        "n_links",
    )
    # A zero-weight self-loop on each vertex preserves its state columns through each step.
    transitions = materialize(
        hubs.join(links, vertices, ["src"])
        .select(
            "src", "dst", (damping * F.col("weight") / F.col("total")).alias("share")
        )
        .unionByName(vertices.selectExpr("src", "src AS dst", "0D AS share"))
    )
    state = vertices.selectExpr("src", "0D AS value", "1D AS term_0")
    checkpoint = state
    while True:
        previous_checkpoint, (checkpoint, state, metrics) = checkpoint, _run_cycle(
            state, transitions, hubs
        )
        release(previous_checkpoint)
        error = _error_bound(metrics, damping)
        _log.info("Scores are within %.2g of the truth", error)
        if error <= tolerance:
            score = F.col("value") / (metrics.total or 1)
            return state.select(F.col("src").alias("id"), score.alias("score"))


def _error_bound(metrics: Row, damping: float) -> float:
    """Bound any score's relative error by combining the errors in its value and in the total."""
    if metrics.total is None:
        return 0.0
    normalisation_error = metrics.summed / (1 - damping) / abs(metrics.total)
    return (1 + metrics.largest) * (1 + normalisation_error) - 1


def _run_cycle(
    state: DataFrame, transitions: DataFrame, hubs: HotKeys
) -> tuple[DataFrame, DataFrame, Row]:
    """Run one GMRES cycle.

    Return the materialized table, the updated state derived from it (``value`` and residual
    ``term_0``), and the convergence metrics.
    """
    for previous_term, term in zip(_TERMS, _TERMS[1:]):
        passthrough_exprs = [
            f"sum(if(src = dst, {name}, NULL)) AS {name}" for name in state.columns[1:]
        ]
        state = (
            hubs.join(transitions, state, ["src"])
            .groupBy("dst")
            .agg(
                *map(
                    F.expr,
                    [*passthrough_exprs, f"sum(share * {previous_term}) AS {term}"],
                )
            )
            .withColumnRenamed("dst", "src")
        )
    upper_indices = list(zip(*np.triu_indices(len(_TERMS))))
    state, dot_products = measure(
        state,
        **{
            f"p_{i}_{j}": F.expr(f"sum({_TERMS[i]} * {_TERMS[j]})")
            for i, j in upper_indices
        },
    )
    gram = np.zeros((len(_TERMS), len(_TERMS)))
    for i, j in upper_indices:
        gram[i, j] = gram[j, i] = dot_products[f"p_{i}_{j}"] or 0.0

    # Adding a term to the value subtracts that term from the residual and adds the next term.
    shape = len(_TERMS), _STEPS_PER_CYCLE
    residual_map = np.eye(*shape) - np.eye(*shape, k=-1)
    gmres_weights = np.linalg.lstsq(
        residual_map.T @ gram @ residual_map, residual_map.T @ gram[:, 0]
    )[0]
    # Power iteration always shrinks the L1 residual, so taking the better update ensures convergence.
    updates = [
        (
            F.col("value") + _linear_combination(weights),
            F.col("term_0") - _linear_combination(residual_map @ weights),
        )
        for weights in (gmres_weights, np.ones(_STEPS_PER_CYCLE))
    ]
    update_metrics = state.agg(
        *(_convergence_metrics(*update) for update in updates)
    ).first()
    (value, residual), metrics = min(
        zip(updates, update_metrics), key=lambda pair: pair[1].summed or 0
    )
    return (
        state,
        state.select("src", value.alias("value"), residual.alias("term_0")),
        metrics,
    )


def _linear_combination(weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(f"{weight:.17e} * {term}" for weight, term in zip(weights, _TERMS))
    )


def _convergence_metrics(value: Column, residual: Column) -> Column:
    return F.struct(
        F.sum(value).alias("total"),
        F.sum(F.abs(residual)).alias("summed"),
        F.max(F.abs(residual)).alias("largest"),
    )
