"""Streaming triangle jobs: incremental triangle counting on a graph, and rasterization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymesh.functions import times
from tallymesh.operators.graph.simple import symmetrize_edges, simple_edges
from tallymesh.operators.raster.paint import color_areas, fill_triangles
from tallymesh.plans.joins import HotKeys, join_in_blocks, materialize_with_hot_keys
from tallymesh.plans.running import with_total_to_date
from tallymesh.plans.scratch import materialize
from tallymesh.sources.store import Store, Table
from tallymesh.sources.tables import SCHEMAS
from tallymesh.streaming.base import StoreJob

# Each edge is stored in both directions, and appended again only if it arrives with an earlier hour.
ARCS = Table(
    "arcs", "id BIGINT, other BIGINT, hour_start TIMESTAMP_NTZ", hashed_by="id"
)
CLOSURES = Table(
    "closures",
    "hour_start TIMESTAMP_NTZ, n_closed BIGINT",
    combine="""SELECT hour_start, sum(n_closed) AS n_closed
               FROM {rows} GROUP BY hour_start HAVING sum(n_closed) <> 0""",
)
CANVAS = Table(
    "cells",
    "x BIGINT, y BIGINT, tri_id BIGINT, color INT",
    hashed_by="shiftright(x, 8), shiftright(y, 8)",
    combine="""SELECT x, y, max(tri_id) AS tri_id, max_by(color, tri_id) AS color
               FROM {rows} GROUP BY ALL""",
)


class TriangleClosures(StoreJob):
    """Counts the triangles closed per hour in a stream of edges that may arrive out of order.

    Each batch reads only the buckets of its vertices, and searches only from edges that are new or
    backdated. A backdated edge can move a triangle to an earlier hour.
    """

    schema = SCHEMAS["graph_edges"]

    def absorb(self, batch: DataFrame, batch_id: int, store: Store) -> None:
        first_hour = times.truncate(F.min("added_at"), times.HOUR).alias("hour_start")
        batch_arcs, partitions = store.locate(
            ARCS, symmetrize_edges(simple_edges(batch, first_hour), "hour_start")
        )
        stored_arcs = store.read(ARCS, partitions)
        vertices = materialize(batch_arcs.select("id").distinct())
        existing_arcs = HotKeys.from_sample(stored_arcs, ["id"]).join(
            stored_arcs, vertices, ["id"], "semi"
        )
        hours = F.struct(
            F.min("known").alias("before"), F.min("hour_start").alias("now")
        )
        arcs = materialize(
            existing_arcs.withColumn("known", F.col("hour_start"))
            .unionByName(batch_arcs, allowMissingColumns=True)
            .groupBy("id", "other")
            .agg(hours.alias("hours"))
        )
        previous_hour_sql = "if(array_size(array_compact(sides.before)) = 3, array_max(sides.before), NULL)"
        count_deltas = find_changed_triangles(arcs).selectExpr(
            f"stack(2, array_max(sides.now), 1L, {previous_hour_sql}, -1L) AS (hour_start, n_closed)"
        )
        store.append(CLOSURES, count_deltas.dropna())
        changed_arcs = arcs.filter(_has_changed("hours"))
        store.append(
            ARCS, changed_arcs.selectExpr("id", "other", "hours.now AS hour_start")
        )

    def result(self) -> DataFrame:
        hourly_counts = self.store().read(CLOSURES)
        return with_total_to_date(
            hourly_counts, "hour_start", "n_closed", F.sum, "n_total"
        )


def find_changed_triangles(arcs: DataFrame) -> DataFrame:
    """Return one row per triangle with a changed edge, with its edges' ``hours`` in ``sides``.

    ``arcs`` must contain every edge incident to either endpoint of a changed edge. The search
    starts from the lower-degree endpoint.
    """
    degrees, hot_keys = materialize_with_hot_keys(
        arcs.groupBy("id").count(), ["id"], "count"
    )
    changed_arcs = arcs.filter(_has_changed("hours"))
    for endpoint in ("id", "other"):
        changed_arcs = hot_keys.join(
            changed_arcs, degrees.toDF(endpoint, f"{endpoint}_degree"), [endpoint]
        )
    oriented_arcs = materialize(
        changed_arcs.filter("array(id_degree, id) < array(other_degree, other)")
    )
    triangles = join_in_blocks(
        oriented_arcs, arcs.toDF("id", "apex", "near"), ["id"]
    ).join(arcs.toDF("other", "apex", "far"), ["other", "apex"])
    # Deduplicate: if several edges changed, keep the one whose opposite vertex has the smallest id.
    return (
        triangles.filter(~_has_changed("near") | F.expr("apex < other"))
        .filter(~_has_changed("far") | F.expr("apex < id"))
        .select(F.array("hours", "near", "far").alias("sides"))
    )


def _has_changed(hours_col: str) -> Column:
    return F.expr(f"{hours_col}.before IS DISTINCT FROM {hours_col}.now")


class Canvas(StoreJob):
    """Incrementally rasterizes shapes that may arrive out of order, and reports area per colour.

    Cells are bucketed by region, and each batch writes only the cells that it covers.
    """

    schema = SCHEMAS["shapes"]

    def absorb(self, batch: DataFrame, batch_id: int, store: Store) -> None:
        store.append(CANVAS, fill_triangles(batch), is_combined=True)

    def cells(self) -> DataFrame:
        """Return the current cells of the canvas."""
        return self.store().read(CANVAS)

    def result(self) -> DataFrame:
        return color_areas(self.cells())
