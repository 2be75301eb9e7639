"""Connected components of a mesh: patches of adjacent triangles and same-paint regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymesh.operators.graph.components import connected_components
from tallymesh.operators.mesh.topology import SharedSides, valid_triangles
from tallymesh.plans.joins import join_group_summary


def mesh_paint_regions(mesh: DataFrame) -> DataFrame:
    """Return each same-paint (flood fill) region with its triangle and boundary side counts."""
    painted = valid_triangles(mesh).filter(F.col("paint").isNotNull())
    shared_sides = SharedSides(painted, within=["paint"])
    regions = connected_components(shared_sides.links()).selectExpr(
        "id AS tri_id", "component"
    )
    # Count three sides per triangle, then subtract each shared side once per incident triangle.
    side_counts = painted.selectExpr(
        "tri_id", "paint", "1 AS n_triangles", "3L AS n_sides"
    )
    shared_side_adjustments = shared_sides.table.selectExpr("first", "paint", "0", "-n")
    return (
        side_counts.union(shared_side_adjustments)
        .join(regions, "tri_id", "left")
        .groupBy(F.coalesce("component", "tri_id").alias("region_id"), "paint")
        .agg(
            F.sum("n_triangles").alias("n_triangles"),
            F.sum("n_sides").alias("n_outline_sides"),
        )
    )


def mesh_two_coloring(mesh: DataFrame) -> DataFrame:
    """Return each triangle's patch and, if the patch is bipartite, its color (0 or 1)."""
    triangles = valid_triangles(mesh)
    components = connected_components(SharedSides(triangles).links())
    patches = components.groupBy("component").agg(
        F.count("*").alias("n"), (~F.max("odd_cycle")).alias("two_colorable")
    )
    labels = join_group_summary(
        components, patches, ["component"], "n"
    ).withColumnRenamed("id", "tri_id")
    # An isolated triangle has no component label and forms its own patch.
    return triangles.join(labels, "tri_id", "left").selectExpr(
        "tri_id",
        "coalesce(component, tri_id) AS patch_id",
        "two_colorable IS NOT FALSE AS two_colorable",
        "if(two_colorable IS FALSE, NULL, coalesce(parity, 0)) AS color",
    )
