"""Build a simple undirected graph from a table of raw links."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymesh.plans.joins import HotKeys
from tallymesh.plans.scratch import measure

# Most vertices have at most this many neighbours and need no special handling.
LOW_DEGREE_THRESHOLD = 16


def simple_edges(links: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate links ``src, dst`` into edges ``a < b``, with optional per-edge aggregates.

    Self-loops and links with a null endpoint are dropped.
    """
    valid_links = links.filter(F.col("src") != F.col("dst"))
    endpoints = F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    return (
        valid_links.groupBy(*endpoints).agg(*aggregates)
        if aggregates
        else valid_links.select(*endpoints).distinct()
    )


def symmetrize_edges(edges: DataFrame, *columns: str) -> DataFrame:
    """Return each edge ``a, b`` in both directions, as ``id, other`` plus the given columns."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (id, other)", *columns)


def degrees(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` of each vertex ``id``, given distinct edges ``a, b``."""
    return symmetrize_edges(edges).groupBy("id").agg(F.count("*").alias("degree"))


def choose_two(count: str) -> Column:
    """Return the binomial coefficient C(``count``, 2), as a decimal to avoid overflow."""
    return F.expr(
        f"CAST({count} div 2 AS DECIMAL(18, 0)) * ({count} - 1 + {count} % 2)"
    )


def join_ends(
    edges: DataFrame, vertices: DataFrame, hubs: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join ``vertices`` to both endpoints, adding each column ``x`` as ``x_a`` and ``x_b``.

    If an endpoint matches no ``id``, an inner join drops the edge and a left join yields nulls.
    """
    for endpoint in "ab":
        names = [
            endpoint if name == "id" else f"{name}_{endpoint}"
            for name in vertices.columns
        ]
        edges = hubs.join(edges, vertices.toDF(*names), [endpoint], how)
    return edges


@dataclass(frozen=True)
class Graph:
    """Materialized ``edges`` (``a < b``) with statistics from a single degree aggregation.

    ``heavy`` holds the ``id`` and ``degree`` of the few vertices above ``LOW_DEGREE_THRESHOLD``.
    ``hubs`` is the subset whose edges do not fit in one task. A wedge is a pair of edges that share
    a vertex.
    """

    edges: DataFrame
    heavy: DataFrame
    hubs: HotKeys
    n_edges: int
    n_vertices: int
    n_wedges: int

    @classmethod
    def from_links(cls, links: DataFrame) -> "Graph":
        """Build a graph from raw links ``src, dst``."""
        return cls.from_edges(simple_edges(links))

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "Graph":
        """Build a graph from distinct edges ``a < b``, which may have additional columns."""
        edges, edge_stats = measure(edges, n=F.count("*"))
        heavy, degree_stats = measure(
            degrees(edges),
            keep=F.col("degree") > LOW_DEGREE_THRESHOLD,
            n=F.count("*"),
            largest=F.max("degree"),
            n_wedges=F.sum(choose_two("degree")).cast("string"),
        )
        hubs = HotKeys.from_counts(heavy, ["id"], "degree", degree_stats.largest)
        return cls(
            edges,
            heavy,
            hubs,
            edge_stats.n,
            degree_stats.n,
            int(degree_stats.n_wedges or 0),
        )

    def join_ends(
        self, edges: DataFrame, vertices: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Call the module-level ``join_ends`` with this graph's hubs."""
        return join_ends(edges, vertices, self.hubs, how)
