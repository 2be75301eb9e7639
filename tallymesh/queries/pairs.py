"""Queries that analyze IP address pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymesh.jobs.pairs import (
    attribute_log_lines,
    count_log_pairs,
    pair_means_to_database,
    share_pair_counts,
)
from tallymesh.operators.pairs import (
    activity,
    counts,
    logs,
    network,
    similarity,
    sketches,
    zones,
)
from tallymesh.operators.pairs.aliases import with_real_addresses
from tallymesh.plans.scratch import new_folder
from tallymesh.queries.workspace import (
    create_temp_paths,
    allocate_temp_table,
    restore_files,
)
from tallymesh.sources.files import overwrite_parquet
from tallymesh.sources.tables import load_table, table_path

# This key is public and provides no protection. Use a secret key for any export that is shared.
_EXAMPLE_KEY = b"example key"


def ip_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count directed pairs in raw text logs and write the counts, quarantining invalid lines."""
    input_path = restore_files(spark, data_dir, "log_lines")
    return count_log_pairs(
        spark, input_path, *create_temp_paths(spark, "pairs", "counts", "quarantine")
    )


def parse_ip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid log lines with their parsed source and destination IPs."""
    return logs.parse_ip_pairs(load_table(spark, data_dir, "log_lines"))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid lines per log file, broken down by rejection reason."""
    return logs.log_quality_report(load_table(spark, data_dir, "log_lines"))


def log_user_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each valid log line enriched with the user last seen at its source IP."""
    input_paths = (table_path(data_dir, name) for name in ("log_lines", "flows"))
    return attribute_log_lines(
        spark, *input_paths, new_folder(spark, "attributed-lines")
    )


def ip_pair_means_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each logged pair's count and mean transfer size to a database table."""
    log_lines = load_table(spark, data_dir, "log_lines")
    return pair_means_to_database(log_lines, *allocate_temp_table(spark, "pair_means"))


def ip_pair_count_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows per undirected IP pair."""
    return counts.ip_pair_count_undirected(load_table(spark, data_dir, "flows"))


def ip_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, mean, min and max of bytes sent per directed pair."""
    return counts.ip_pair_stats(load_table(spark, data_dir, "flows"))


def ip_pair_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's service count and top service, to distinguish clients from port scans."""
    return counts.ip_pair_services(load_table(spark, data_dir, "flows"))


def ip_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often two IPs are contacted by the same user on the same day."""
    flows = load_table(spark, data_dir, "flows").withColumn(
        "day", F.col("started_at").cast("date")
    )
    return counts.ip_pair_cooccurrence(flows, ["user_id", "day"], "dst_ip")


def top_ip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 pairs by flow count, with their share of all flows."""
    return counts.top_ip_pairs(load_table(spark, data_dir, "flows"))


def top_peers_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent destinations for each source."""
    return counts.top_peers_per_source(load_table(spark, data_dir, "flows"))


def ip_address_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each IP's inbound and outbound traffic, fan-out, fan-in and mutual peer count."""
    return counts.ip_address_profile(load_table(spark, data_dir, "flows"))


def ip_prefix_pair_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up pair counts to /24, /16 and /8 networks."""
    return counts.ip_prefix_pair_rollup(load_table(spark, data_dir, "flows"))


def zone_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow count, distinct pair count and mean bytes by source and destination zone."""
    flows, subnets = (
        load_table(spark, data_dir, name) for name in ("flows", "subnets")
    )
    return zones.zone_traffic_matrix(flows, subnets)


def ip_triangles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles in the IP graph, grouped by the zones of their vertices."""
    flows, subnets = (
        load_table(spark, data_dir, name) for name in ("flows", "subnets")
    )
    return zones.ip_triangles_by_zone(flows, subnets)


def ip_pair_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each pair's flows using a 30-minute inactivity gap."""
    return activity.ip_pair_sessions(load_table(spark, data_dir, "flows"))


def ip_pair_daily_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, retained and churned pairs per day."""
    return activity.ip_pair_daily_churn(load_table(spark, data_dir, "flows"))


def ip_pair_count_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each pair's daily flow count relative to the preceding week's mean."""
    return activity.ip_pair_count_spikes(load_table(spark, data_dir, "flows"))


def ip_pair_mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's mean inter-arrival time and its variation, to find timers and beacons."""
    return activity.ip_pair_mean_gap(load_table(spark, data_dir, "flows"))


def ip_pair_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent connections per pair, for sizing connection limits."""
    return activity.ip_pair_peak_concurrency(load_table(spark, data_dir, "flows"))


def ip_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the IP graph."""
    return network.ip_components(load_table(spark, data_dir, "flows"))


def ip_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each IP's PageRank, with edges weighted by pair counts."""
    return network.ip_rank(load_table(spark, data_dir, "flows"))


def ip_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the IP graph, as a basis for network segmentation."""
    return network.ip_communities(load_table(spark, data_dir, "flows"))


def ip_exposure_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every IP an intruder could reach from hostile flows, with its earliest exposure time."""
    return network.ip_exposure_trace(load_table(spark, data_dir, "flows"))


def ip_pair_pseudonymized_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export pair counts with prefix-preserving pseudonyms and return them with the real IPs."""
    flows_path = table_path(data_dir, "flows")
    output_path = new_folder(spark, "shared-pairs")
    return with_real_addresses(
        share_pair_counts(spark, flows_path, output_path, _EXAMPLE_KEY), _EXAMPLE_KEY
    )


def approx_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct pair counts from stored daily sketches."""
    daily_sketches = sketches.daily_pair_sketches(load_table(spark, data_dir, "flows"))
    return sketches.distinct_pairs_to_date(
        overwrite_parquet(daily_sketches, new_folder(spark, "pair-sketches"))
    )


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (pairs with at least 0.1% of all flows) using bounded counters."""
    return sketches.approx_heavy_pairs(load_table(spark, data_dir, "flows"))


def approx_similar_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sources whose destination sets have high Jaccard similarity."""
    return similarity.approx_similar_sources(load_table(spark, data_dir, "flows"))
