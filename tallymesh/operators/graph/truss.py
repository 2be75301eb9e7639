"""Compute the 4-truss: the maximal subgraph in which every edge is in at least two triangles.

A triangle is removed if it is the only one left on one of its edges. Two triangles that are the
only ones on an edge therefore depend on each other, and each iteration removes entire connected
components of these dependencies (``ties``). An open triangulated surface of any length is peeled in
one iteration, regardless of its vertex ids.

The first iteration assigns each triangle to a group. Later iterations are incremental: they reuse
the edge supports, and write only the support decrements caused by the removed triangles and the
resulting new dependencies. Supports are fully recounted only once enough changes have accumulated.
"""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallymesh.operators.graph.components import connected_components
from tallymesh.operators.graph.triangles import list_triangles, triangle_sides
from tallymesh.plans.joins import broadcast_or_salted_join
from tallymesh.plans.scratch import measure, release

# Group ids are non-negative. A group with the only triangle on an edge is linked to this id.
_REMOVED_SENTINEL = -1
# Recount when there is over one dependency per this many triangles, or after this many iterations.
_RECOUNT_THRESHOLD = 16

_EDGE = ["a", "b"]
_IS_DEPENDENCY = "support = 1 OR (support = 2 AND src <> dst)"

_log = logging.getLogger(__name__)


def triangle_truss(links: DataFrame) -> DataFrame:
    """Return the truss edges ``a < b`` with their ``support``, the triangle count in the truss."""
    core = _Core(
        list_triangles(links).withColumn("group", F.monotonically_increasing_id())
    )
    is_first_iteration = True
    while core.n_loose:
        _log.info("%d edges lie in one triangle only", core.n_loose)
        components = connected_components(core.ties)
        if is_first_iteration or core.is_recount_due:
            core = core.recounted(components)
            is_first_iteration = False
        else:
            core.wear_down(components)
    return core.edges()


class _Core:
    """Peeling state: grouped triangles and edge supports at the last recount, plus later deltas."""

    def __init__(self, triangles: DataFrame):
        self._triangles, triangle_stats = measure(triangles, n=F.count("*"))
        self._supports, support_stats = _supports(
            triangle_sides(self._triangles, "group")
        )
        self._n_triangles = triangle_stats.n
        self._n_ties = support_stats.n_ties
        self.n_loose = support_stats.n_loose
        self._fallen: list[DataFrame] = []
        self._losses: list[DataFrame] = []
        self._working = [self._triangles]
        self.ties = _dependency_links(self._supports)

    @property
    def is_recount_due(self) -> bool:
        """Whether maintaining the accumulated deltas costs as much as a full recount."""
        return (
            _RECOUNT_THRESHOLD * self._n_ties > self._n_triangles
            or len(self._losses) >= _RECOUNT_THRESHOLD
        )

    def recounted(self, components: DataFrame) -> "_Core":
        """Merge groups by ``components``, drop the removed ones, and return a recounted core."""
        regrouped = self._join_groups(
            self._standing(), components.select("id", "component"), "left"
        )
        regrouped = regrouped.selectExpr(
            "a", "b", "c", "coalesce(component, group) AS group"
        )
        core = _Core(regrouped.filter(F.col("group") != _REMOVED_SENTINEL))
        release(components, self._supports, *self._losses, *self._working)
        return core

    def wear_down(self, components: DataFrame) -> None:
        """Incrementally remove the groups in the sentinel's component and update dependencies."""
        removed_groups = components.filter(
            F.col("component") == _REMOVED_SENTINEL
        ).select("id")
        removed_sides = triangle_sides(
            self._join_groups(self._triangles, removed_groups, "semi")
        )
        decrements, decrement_stats = measure(
            removed_sides.groupBy(*_EDGE).count(), n=F.count("*")
        )
        self._fallen.append(removed_groups)
        self._losses.append(decrements)
        sides = triangle_sides(self._standing(), "group")
        sides = broadcast_or_salted_join(
            sides, decrements, decrement_stats.n, _EDGE, "semi"
        )
        updated_supports, support_stats = _supports(sides, keep=F.expr(_IS_DEPENDENCY))
        retained_dependencies = components.filter(
            f"component NOT IN (id, {_REMOVED_SENTINEL})"
        ).select("id", "component")
        self.ties, self.n_loose = (
            _dependency_links(updated_supports).union(retained_dependencies),
            support_stats.n_loose,
        )
        self._n_ties += support_stats.n_ties
        self._working += [components, updated_supports]

    def edges(self) -> DataFrame:
        """Return the edges with positive support, and release the intermediate tables."""
        release(*self._working)
        edges = self._supports.select(*_EDGE, "support")
        if not self._losses:
            return edges
        decrements = (
            reduce(DataFrame.union, self._losses)
            .groupBy(*_EDGE)
            .agg(F.sum("count").alias("n"))
        )
        joined = edges.join(decrements, _EDGE, "left")
        return joined.selectExpr(*_EDGE, "support - ifnull(n, 0) AS support").filter(
            "support > 0"
        )

    def _standing(self) -> DataFrame:
        if not self._fallen:
            return self._triangles
        return self._join_groups(
            self._triangles, reduce(DataFrame.union, self._fallen), "anti"
        )

    def _join_groups(
        self, triangles: DataFrame, groups: DataFrame, how: str
    ) -> DataFrame:
        """Join triangles to groups that changed since the last recount.

        Every such group is an endpoint of a dependency, which bounds the size of ``groups``.
        """
        groups = groups.withColumnRenamed("id", "group")
        return broadcast_or_salted_join(
            triangles, groups, 2 * self._n_ties, ["group"], how
        )


def _supports(sides: DataFrame, keep: Column | None = None) -> tuple[DataFrame, Row]:
    """Compute each edge's ``support``, and its min and max group ids as ``src`` and ``dst``."""
    group_bounds = F.min("group").alias("src"), F.max("group").alias("dst")
    return measure(
        sides.groupBy(*_EDGE).agg(F.count("*").alias("support"), *group_bounds),
        keep,
        n_loose=F.count_if(F.col("support") == 1),
        n_ties=F.count_if(F.expr(_IS_DEPENDENCY)),
    )


def _dependency_links(supports: DataFrame) -> DataFrame:
    return supports.filter(_IS_DEPENDENCY).selectExpr(
        "src", f"if(support = 1, {_REMOVED_SENTINEL}, dst) AS dst"
    )
