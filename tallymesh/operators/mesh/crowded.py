"""First-fit colouring for crowded sides, which are shared by very many triangles.

Triangles on the same side all need different colours, so colouring them sequentially would take
either a single task or one pass per triangle. Instead, a side's uncoloured triangles form a group
(a "team"). The group's triangles and the side's available colours are both ranked by a distributed
sort and joined on rank. This matches first fit up to the first triangle whose colour is forbidden
by its other two sides; the rest of the group is deferred to the next pass.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymesh.operators.mesh.topology import SIDE, sides
from tallymesh.plans.joins import HotKeys, join_in_blocks, materialize_with_hot_keys
from tallymesh.plans.running import with_position
from tallymesh.plans.scratch import materialize, release
from tallymesh.plans.tasks import explode_range

_GROUP_KEYS = ["team_u", "team_v"]


def color_teams(
    pending: DataFrame, used_colors: DataFrame, crowded: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the pending triangles, with a ``color`` for at least one on a ``crowded`` side.

    ``crowded`` has each side's triangle count ``n``, and ``hot_keys`` identifies the sides too large
    for one task. ``used_colors`` has a ``u, v, color`` row for each colour already used on a side.
    """
    groups = _independent_groups(pending, crowded, hot_keys)
    assignments = _assign_group_colors(groups, used_colors, hot_keys)
    release(groups)
    return pending.join(assignments, "tri_id", "left").withColumn(
        "color", F.col("dealt")
    )


def _independent_groups(
    pending: DataFrame, crowded: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Select mutually non-adjacent groups, as rows of ``tri_id``, group side and ``apex``.

    Each triangle is grouped by its most crowded side, and is skipped in this pass if it is adjacent
    to a higher-priority group.
    """
    priority = F.struct("n", F.xxhash64(*SIDE).alias("lot"), *SIDE)
    members = (
        hot_keys.join(sides(pending, "tri_id", "a", "b", "c"), crowded, SIDE)
        .groupBy("tri_id", "a", "b", "c")
        .agg(
            F.max(priority).alias("team"), F.max_by("apex", priority).alias("team_apex")
        )
    )
    member_sides = materialize(sides(members, "tri_id", "team", "team_apex"))
    top_group_per_side = materialize(
        member_sides.groupBy(*SIDE).agg(F.max("team").alias("leader"))
    )
    groups = materialize(
        hot_keys.join(member_sides, top_group_per_side, SIDE)
        .filter(F.col("team") == F.col("leader"))
        .groupBy("tri_id", "team", "team_apex")
        .count()
        .filter(F.col("count") == 3)
        .selectExpr(
            "tri_id", "team.u AS team_u", "team.v AS team_v", "team_apex AS apex"
        )
    )
    release(member_sides, top_group_per_side)
    return groups


def _assign_group_colors(
    groups: DataFrame, used_colors: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Assign a colour to at least one triangle per group, as rows of ``tri_id`` and ``dealt``."""
    group_side_colors = used_colors.selectExpr("u AS team_u", "v AS team_v", "color")
    # Duplicate triangles have the same forbidden colours, so compute those once per apex.
    apexes, hot_apexes = materialize_with_hot_keys(
        groups.groupBy(*_GROUP_KEYS, "apex").count(), [*_GROUP_KEYS, "apex"], "count"
    )
    apex_sides = apexes.selectExpr(
        *_GROUP_KEYS, "apex", "explode(array(team_u, team_v)) AS corner"
    )
    apex_sides = apex_sides.selectExpr(
        "*", "least(corner, apex) AS u", "greatest(corner, apex) AS v"
    )
    forbidden = materialize(
        join_in_blocks(apex_sides, used_colors, SIDE)
        .join(group_side_colors, [*_GROUP_KEYS, "color"], "anti")
        .select(*_GROUP_KEYS, "apex", "color")
        .distinct()
    )
    rank_within_group = partial(
        with_position, keys=_GROUP_KEYS, name="turn", sliced=bool(hot_keys)
    )
    ranked_colors = rank_within_group(
        _available_colors(apexes, forbidden, group_side_colors), order=["color"]
    )

    # Sort by lowest forbidden colour, descending, so the first triangle can take the first colour.
    min_forbidden = materialize(
        forbidden.groupBy(*_GROUP_KEYS, "apex").agg(F.min("color").alias("first_ban"))
    )
    ranked_triangles = hot_apexes.join(
        groups, min_forbidden, [*_GROUP_KEYS, "apex"], "left"
    )
    ranked_triangles = rank_within_group(
        ranked_triangles, order=[F.desc_nulls_first("first_ban"), "tri_id"]
    )
    candidates = materialize(
        ranked_triangles.join(ranked_colors, [*_GROUP_KEYS, "turn"]).join(
            forbidden.withColumn("banned", F.lit(True)),
            [*_GROUP_KEYS, "apex", "color"],
            "left",
        )
    )
    first_conflicts = materialize(
        candidates.filter("banned")
        .groupBy(*_GROUP_KEYS)
        .agg(F.min("turn").alias("stop"))
    )
    assignments = materialize(
        hot_keys.join(candidates, first_conflicts, _GROUP_KEYS, "left")
        .filter("stop IS NULL OR turn < stop")
        .selectExpr("tri_id", "color AS dealt")
    )
    release(apexes, forbidden, min_forbidden, candidates, first_conflicts)
    return assignments


def _available_colors(
    apexes: DataFrame, forbidden: DataFrame, group_side_colors: DataFrame
) -> DataFrame:
    """Return each group's lowest colours usable by at least one member, enough for all members."""
    group_sizes = materialize(
        apexes.groupBy(*_GROUP_KEYS).agg(
            F.count("*").alias("n_apexes"), F.sum("count").alias("needed")
        )
    )
    forbidden_for_all = (
        forbidden.groupBy(*_GROUP_KEYS, "color")
        .agg(F.count("*").alias("n_apexes"))
        .join(group_sizes, [*_GROUP_KEYS, "n_apexes"], "semi")
    )
    unavailable = materialize(
        group_side_colors.join(group_sizes, _GROUP_KEYS, "semi").unionByName(
            forbidden_for_all.drop("n_apexes")
        )
    )
    upper_bounds = (
        group_sizes.drop("n_apexes")
        .unionByName(unavailable.select(*_GROUP_KEYS, F.lit(1).alias("needed")))
        .groupBy(*_GROUP_KEYS)
        .agg((F.sum("needed") - 1).cast("int").alias("last"))
    )
    colors = explode_range(upper_bounds, "color", "0", "last").drop("last")
    return colors.join(unavailable, [*_GROUP_KEYS, "color"], "anti")
