"""Counts and statistics per IP address pair.

Rows are partially aggregated before the shuffle, so a hot pair contributes only one row per task.
All aggregations exclude rows without two valid addresses.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymesh.functions import ColumnOrName, ipv4, numbers
from tallymesh.plans.joins import join_in_blocks
from tallymesh.plans.scratch import materialize

PAIR_KEYS = ("src_ip", "dst_ip")


def is_valid_pair() -> Column:
    """Return a predicate that is true when ``src_ip`` and ``dst_ip`` are both valid addresses."""
    return ipv4.is_valid("src_ip") & ipv4.is_valid("dst_ip")


def valid_pairs(flows: DataFrame) -> DataFrame:
    """Filter to rows where both addresses are valid."""
    return flows.filter(is_valid_pair())


def pair_to_numbers(df: DataFrame) -> DataFrame:
    """Convert a valid pair's addresses to integers, which are cheaper to shuffle and sort."""
    return df.withColumns({name: ipv4.to_number(name) for name in PAIR_KEYS})


def pair_to_text(df: DataFrame) -> DataFrame:
    """Invert :func:`pair_to_numbers`; this is lossless, as a valid address has one text form."""
    return df.withColumns({name: ipv4.to_dotted_quad(name) for name in PAIR_KEYS})


def aggregate_by_pair(
    flows: DataFrame, *aggs: Column, by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Compute the row count ``n`` and ``aggs`` per valid directed pair and extra keys ``by``.

    Addresses are validated once per group rather than once per row, which halves the cost of the
    scan. The check is embedded in ``n`` because Spark would push a plain filter down below the
    aggregation.
    """
    n = F.when(is_valid_pair(), F.count("*")).alias("n")
    return flows.groupBy(*PAIR_KEYS, *by).agg(n, *aggs).filter("n IS NOT NULL")


def pair_traffic(flows: DataFrame) -> DataFrame:
    """Return each directed pair's row count ``n``, total ``bytes`` and ``n_sized``.

    ``n_sized`` is the number of rows with a non-null byte count.
    """
    return aggregate_by_pair(
        flows,
        F.count("n_bytes").alias("n_sized"),
        F.sum(F.col("n_bytes").cast("double")).alias("bytes"),
    )


def ip_pair_count(
    flows: DataFrame, src: str = "src_ip", dst: str = "dst_ip"
) -> DataFrame:
    """Count the rows of each directed pair as ``src_ip, dst_ip, n``."""
    return aggregate_by_pair(_with_pair_columns(flows, F.col(src), F.col(dst)))


def ip_pair_count_undirected(
    flows: DataFrame, src: str = "src_ip", dst: str = "dst_ip"
) -> DataFrame:
    """Count both directions together as ``ip_a, ip_b, n``, with ``ip_a <= ip_b`` numerically."""
    # Normalize direction by string order, which is cheaper, then apply numeric order once per pair.
    normalized = _with_pair_columns(
        flows.dropna(subset=[src, dst]), F.least(src, dst), F.greatest(src, dst)
    )
    first_ip, second_ip = map(F.col, PAIR_KEYS)
    is_ordered = ipv4.to_number(first_ip) <= ipv4.to_number(second_ip)
    return aggregate_by_pair(normalized).select(
        F.when(is_ordered, first_ip).otherwise(second_ip).alias("ip_a"),
        F.when(is_ordered, second_ip).otherwise(first_ip).alias("ip_b"),
        "n",
    )


def ip_pair_stats(
    flows: DataFrame,
    src: str = "src_ip",
    dst: str = "dst_ip",
    value: str = "n_bytes",
    scale: int | None = None,
) -> DataFrame:
    """Return each directed pair's row count and the sum, mean, min and max of non-null values."""
    return aggregate_by_pair(
        _with_pair_columns(flows, F.col(src), F.col(dst)),
        numbers.total(value, scale).alias("total"),
        numbers.mean(value, scale).alias("mean"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def ip_pair_services(flows: DataFrame) -> DataFrame:
    """Return each directed pair's service count, most frequent service and its share of rows.

    A service is a case-insensitive protocol and a destination port; rows missing either are
    excluded. Many services with small shares indicate a port scan. Ties are broken by the smaller
    port, then by protocol.
    """
    service_flows = flows.dropna(subset=["protocol", "dst_port"])
    services = aggregate_by_pair(
        service_flows, by=[F.lower("protocol").alias("protocol"), "dst_port"]
    )
    top_service = F.min(F.struct(-F.col("n"), "dst_port", "protocol"))
    return services.groupBy(*PAIR_KEYS).agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_services"),
        top_service["protocol"].alias("main_protocol"),
        top_service["dst_port"].alias("main_port"),
        (F.max("n") / F.sum("n")).alias("main_share"),
    )


def ip_pair_cooccurrence(flows: DataFrame, keys: Sequence[str], ip: str) -> DataFrame:
    """Return the number of groups ``n`` in which each address pair ``ip_a < ip_b`` co-occurs.

    Rows with a null key are excluded. The output is quadratic in group size, so large groups are
    split into blocks that run in separate tasks.
    """
    members = materialize(
        flows.dropna(subset=list(keys))
        .filter(ipv4.is_valid(ip))
        .select(*keys, ipv4.to_number(ip).alias("ip_a"))
        .distinct()
    )
    return (
        join_in_blocks(members, members.withColumnRenamed("ip_a", "ip_b"), keys)
        .filter(F.col("ip_a") < F.col("ip_b"))
        .groupBy("ip_a", "ip_b")
        .agg(F.count("*").alias("n"))
        .withColumns({name: ipv4.to_dotted_quad(name) for name in ("ip_a", "ip_b")})
    )


def top_ip_pairs(flows: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` pairs by row count, with their share of all rows.

    Ties go to the numerically smaller addresses.
    """
    counts = ip_pair_count(flows)
    sort_key = F.struct(-F.col("n"), *map(ipv4.to_number, PAIR_KEYS)).alias("order")
    top_pairs = (
        counts.select(sort_key, *PAIR_KEYS, "n")
        .orderBy("order")
        .limit(k)
        .agg(F.sort_array(F.collect_list(F.struct("*"))).alias("leaders"))
    )
    return (
        top_pairs.withColumn("n_all", counts.agg(F.sum("n")).scalar())
        .select("*", F.posexplode("leaders").alias("index", "pair"))
        .selectExpr(
            "index + 1 AS place",
            "pair.src_ip",
            "pair.dst_ip",
            "pair.n",
            "pair.n / n_all AS share",
            "reduce(slice(leaders.n, 1, index + 1), 0L, (a, b) -> a + b) / n_all AS running_share",
        )
    )


def top_peers_per_source(flows: DataFrame, k: int = 3) -> DataFrame:
    """Return each source's ``k`` most frequent destinations, with their share of its rows.

    Spark rewrites the rank filter as a per-task top-k before the shuffle, so a source with
    millions of destinations shuffles only ``k`` rows from each task.
    """
    counts = ip_pair_count(flows)
    rank_window = Window.partitionBy("src_ip").orderBy(
        F.desc("n"), ipv4.to_number("dst_ip")
    )
    totals = counts.groupBy("src_ip").agg(F.sum("n").alias("n_source"))
    return (
        counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
        .join(totals.hint("merge"), "src_ip")
        .select(
            "src_ip",
            "place",
            "dst_ip",
            "n",
            (F.col("n") / F.col("n_source")).alias("share"),
        )
    )


def ip_address_profile(flows: DataFrame) -> DataFrame:
    """Count outbound and inbound rows and distinct targets, sources and mutual peers per address."""
    directed = flows.dropna(subset=list(PAIR_KEYS)).selectExpr(
        *PAIR_KEYS, "src_ip <= dst_ip AS up", "src_ip >= dst_ip AS down"
    )
    edges = aggregate_by_pair(
        _with_pair_columns(directed, F.least(*PAIR_KEYS), F.greatest(*PAIR_KEYS)),
        *(F.count_if(direction).alias(direction) for direction in ("up", "down")),
    )
    endpoints = edges.selectExpr(
        "src_ip <> dst_ip AS is_peer",
        "stack(2, src_ip, up, down, nullif(dst_ip, src_ip), down, up) AS (ip, sent, received)",
    ).filter(F.col("ip").isNotNull())
    is_target = F.col("is_peer") & (F.col("sent") > 0)
    is_source = F.col("is_peer") & (F.col("received") > 0)
    return endpoints.groupBy("ip").agg(
        F.sum("sent").alias("n_out"),
        F.sum("received").alias("n_in"),
        F.count_if(is_target).alias("n_targets"),
        F.count_if(is_source).alias("n_sources"),
        F.count_if(is_target & is_source).alias("n_mutual"),
    )


def ip_prefix_pair_rollup(
    flows: DataFrame, prefix_lens: Sequence[int] = (8, 16, 24)
) -> DataFrame:
    """Roll up row and distinct pair counts by subnet pair for each prefix length, in one scan."""
    counts = ip_pair_count(flows).withColumns(
        {ip: ipv4.to_number(ip) for ip in PAIR_KEYS}
    )
    levels = [
        F.struct(
            F.lit(length).alias("prefix_len"),
            ipv4.network_address("src_ip", length).alias("src_net"),
            ipv4.network_address("dst_ip", length).alias("dst_net"),
        )
        for length in prefix_lens
    ]
    return (
        counts.select(F.inline(F.array(*levels)), "n")
        .groupBy("prefix_len", "src_net", "dst_net")
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_pairs"))
        .withColumns({net: ipv4.to_dotted_quad(net) for net in ("src_net", "dst_net")})
    )


def _with_pair_columns(flows: DataFrame, src: Column, dst: Column) -> DataFrame:
    return flows.withColumns({"src_ip": src, "dst_ip": dst})
