"""Map IP addresses to network zones and aggregate traffic by zone."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymesh.functions import ipv4
from tallymesh.operators.graph.triangles import triangles_with_corner_labels
from tallymesh.operators.pairs.counts import PAIR_KEYS, pair_traffic
from tallymesh.operators.pairs.network import address_links
from tallymesh.plans.joins import broadcast_if_small
from tallymesh.plans.running import with_position
from tallymesh.plans.scratch import materialize

# Prefix lengths used for address lookups, most specific first.
_PREFIX_LENGTHS = (32, 24, 16, 8)


def with_zones(
    df: DataFrame, subnets: DataFrame, zone_columns: Mapping[str, str]
) -> DataFrame:
    """Add each address's zone by longest prefix match, or null if no subnet matches.

    ``zone_columns`` maps each output column to a column of numeric addresses. Each lookup uses
    four equi-joins instead of a range join.
    """
    index = broadcast_if_small(_prefix_index(subnets))
    for zone_col, address_col in zone_columns.items():
        columns = df.columns
        for prefix_len in _PREFIX_LENGTHS:
            prefix_key = F.shiftright(address_col, 32 - prefix_len) + (1 << prefix_len)
            lookup = index.toDF(f"_slot_{prefix_len}", f"_block_{prefix_len}")
            df = df.join(lookup, prefix_key == F.col(f"_slot_{prefix_len}"), "left")
        longest_match = F.coalesce(
            *(f"_block_{prefix_len}" for prefix_len in _PREFIX_LENGTHS)
        )
        df = df.select(*columns, longest_match["zone_name"].alias(zone_col))
    return df


def _prefix_index(subnets: DataFrame) -> DataFrame:
    """Expand CIDR blocks to octet-aligned prefixes, keeping the most specific block per prefix.

    The join key ``slot`` is the prefix with a leading 1 bit, so prefixes of different lengths
    cannot collide.
    """
    blocks = subnets.select(
        ipv4.to_number(F.substring_index("cidr", "/", 1)).alias("network"),
        F.substring_index("cidr", "/", -1).cast("int").alias("length"),
        "zone_name",
    ).withColumn("level", F.expr("greatest(8, (length + 7) & -8)"))
    first_slot = F.expr("shiftright(network, 32 - level) + shiftleft(1L, level)")
    last_slot = first_slot + F.expr("shiftleft(1L, level - length) - 1")
    return (
        blocks.withColumn("slot", F.explode(F.sequence(first_slot, last_slot)))
        .groupBy("slot")
        .agg(F.max(F.struct("length", "zone_name")).alias("block"))
    )


def zone_traffic_matrix(flows: DataFrame, subnets: DataFrame) -> DataFrame:
    """Return the row count, distinct pair count and mean bytes per source and destination zone.

    Unmatched addresses are grouped under a null zone.
    """
    pairs = pair_traffic(flows).withColumns(
        {ip: ipv4.to_number(ip) for ip in PAIR_KEYS}
    )
    return (
        with_zones(pairs, subnets, {"src_zone": "src_ip", "dst_zone": "dst_ip"})
        .groupBy("src_zone", "dst_zone")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_pairs"),
            F.try_divide(F.sum("bytes"), F.sum("n_sized")).alias("mean_bytes"),
        )
    )


def ip_triangles_by_zone(flows: DataFrame, subnets: DataFrame) -> DataFrame:
    """Count the triangles in the IP communication graph for each combination of zones."""
    edges = materialize(address_links(flows).drop("n"))
    zones = subnets.select("zone_name").dropna().distinct()
    zones = broadcast_if_small(with_position(zones, [], ["zone_name"], "number"))
    encoded = subnets.join(zones, "zone_name", "left").selectExpr(
        "cidr", "number AS zone_name"
    )
    addresses = edges.selectExpr("stack(2, src, dst) AS id").distinct()
    labels = F.sort_array(F.array("low_label", "middle_label", "high_label"))
    counts = (
        triangles_with_corner_labels(
            edges, with_zones(addresses, encoded, {"label": "id"})
        )
        .groupBy(*(labels[i].alias(vertex) for i, vertex in enumerate("abc")))
        .agg(F.count("*").alias("n_triangles"))
    )
    for vertex in "abc":
        counts = counts.join(zones.toDF(f"zone_{vertex}", vertex), vertex)
    n_colors = F.size(F.array_distinct(F.array("a", "b", "c"))).alias("n_colors")
    return counts.select("zone_a", "zone_b", "zone_c", n_colors, "n_triangles")
