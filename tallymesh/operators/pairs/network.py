"""Graph analytics on IP pairs: components, PageRank, communities and temporal reachability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymesh.functions import ipv4
from tallymesh.operators.graph.communities import detect_communities
from tallymesh.operators.graph.components import connected_components
from tallymesh.operators.graph.rank import page_rank
from tallymesh.operators.graph.reach import earliest_arrivals
from tallymesh.operators.pairs.counts import ip_pair_count, valid_pairs
from tallymesh.plans.joins import join_group_summary


def address_links(flows: DataFrame) -> DataFrame:
    """Return one edge per valid directed pair, with numeric ``src, dst`` and row count ``n``."""
    return ip_pair_count(flows).select(
        ipv4.to_number("src_ip").alias("src"),
        ipv4.to_number("dst_ip").alias("dst"),
        "n",
    )


def ip_components(flows: DataFrame) -> DataFrame:
    """Return each address's connected component, labeled by its smallest address, and its size."""
    components = connected_components(address_links(flows)).select("id", "component")
    sizes = components.groupBy("component").agg(F.count("*").alias("n_addresses"))
    return join_group_summary(components, sizes, ["component"], "n_addresses").select(
        ipv4.to_dotted_quad("id").alias("ip"),
        ipv4.to_dotted_quad("component").alias("component"),
        "n_addresses",
    )


def ip_rank(flows: DataFrame) -> DataFrame:
    """Return each address's PageRank ``score``, weighting edges by row count, without self-loops."""
    edges = address_links(flows.filter("src_ip <> dst_ip")).withColumnRenamed(
        "n", "weight"
    )
    return page_rank(edges).select(ipv4.to_dotted_quad("id").alias("ip"), "score")


def ip_communities(flows: DataFrame) -> DataFrame:
    """Return the community and community size for each address that has a peer.

    A community is labeled by its smallest address. Edges are undirected and weighted by row count,
    and self-loops are ignored.
    """
    return detect_communities(address_links(flows)).select(
        ipv4.to_dotted_quad("id").alias("ip"),
        ipv4.to_dotted_quad("community").alias("community"),
        F.col("size").alias("n_addresses"),
    )


def ip_exposure_trace(flows: DataFrame) -> DataFrame:
    """Return the addresses reachable from a hostile flow via flows with increasing start times.

    Each address has its earliest exposure time and minimum hop count. The source of a hostile flow
    is included only if such a path also reaches it. Self-loops and flows without a start time are
    ignored.
    """
    edges = valid_pairs(
        flows.filter("src_ip <> dst_ip AND started_at IS NOT NULL")
    ).select(
        ipv4.to_number("src_ip").alias("src"),
        ipv4.to_number("dst_ip").alias("dst"),
        F.col("started_at").alias("time"),
        (F.col("hostile") == 1).alias("is_start"),
    )
    return earliest_arrivals(edges).select(
        ipv4.to_dotted_quad("id").alias("ip"),
        F.col("arrival").alias("exposed_at"),
        F.col("hops").alias("min_hops"),
    )
