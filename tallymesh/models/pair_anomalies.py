"""Unsupervised anomaly scoring for previously unseen IP address pairs.

The model estimates the probability that an address contacts a given peer: first the peer's /24
subnet, then the host within it. An address's own history is smoothed towards that of its subnet,
and that towards the global distribution, so an address with little history falls back on its
subnet. Distinct peers are counted in either direction, so high-volume pairs do not dominate and
a reply to a known peer is not anomalous.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymesh.functions import ipv4
from tallymesh.operators.pairs.counts import PAIR_KEYS, aggregate_by_pair
from tallymesh.operators.pairs.network import address_links
from tallymesh.plans.joins import HotKeys
from tallymesh.plans.scratch import materialize
from tallymesh.sources.files import overwrite_parquet

COUNTS_SCHEMA = "level STRING, chooser BIGINT, choice BIGINT, n_peers BIGINT"
KNOWN_PAIRS_SCHEMA = "src BIGINT, dst BIGINT"

# Source (`chooser`) and destination (`choice`) keys for each aggregation level. 0 is a wildcard.
_LEVELS = {
    "host_any": "src, 0L",
    "host_net": "src, dst >> 8",
    "host_host": "src, dst",
    "net_any": "src >> 8, 0L",
    "net_net": "src >> 8, dst >> 8",
    "any_net": "0L, dst >> 8",
    "any_host": "0L, dst",
}
_KEY = ("level", "chooser", "choice")
# Smoothing pseudocount: the prior has the weight of this many observed peers.
_PRIOR_WEIGHT = 4.0


def train(flows: DataFrame, model_path: str) -> None:
    """Save the known directed pairs and the peer counts at each aggregation level."""
    known_pairs = overwrite_parquet(
        address_links(flows).drop("n"), f"{model_path}/known"
    )
    peers = known_pairs.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)"
    ).distinct()
    counts = peers.select(_keys()).groupBy(*_KEY).agg(F.count("*").alias("n_peers"))
    overwrite_parquet(counts, f"{model_path}/counts")


def score(flows: DataFrame, model_path: str) -> DataFrame:
    """Return ``first_seen``, row count ``n`` and ``score`` per directed pair unseen in training.

    The score is the surprisal in bits: the negative base-2 log of the pair's probability.
    """
    reader = flows.sparkSession.read
    known_pairs = reader.schema(KNOWN_PAIRS_SCHEMA).parquet(f"{model_path}/known")
    counts = reader.schema(COUNTS_SCHEMA).parquet(f"{model_path}/counts")
    new_pairs = materialize(
        aggregate_by_pair(flows, F.min("received_at").alias("first_seen"))
        .withColumns({"src": ipv4.to_number("src_ip"), "dst": ipv4.to_number("dst_ip")})
        .join(known_pairs, ["src", "dst"], "anti")
    )
    lookups = new_pairs.select(*PAIR_KEYS, "first_seen", "n", _keys())
    hot_keys = HotKeys.from_sample(lookups, _KEY)
    total_peers = (
        counts.filter("level = 'any_net'").agg(F.sum("n_peers")).first()[0] or 0
    )

    def count_at(level: str) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("level") == level, F.col("n_peers"))), F.lit(0)
        )

    def smooth(hits: Column, trials: Column | int, prior: Column | float) -> Column:
        return (hits + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)

    p_subnet = smooth(count_at("any_net"), total_peers, 2.0**-24)
    p_subnet = smooth(
        count_at("host_net"),
        count_at("host_any"),
        smooth(count_at("net_net"), count_at("net_any"), p_subnet),
    )
    p_host = smooth(
        count_at("host_host"),
        count_at("host_net"),
        smooth(count_at("any_host"), count_at("any_net"), 2.0**-8),
    )
    return (
        hot_keys.join(lookups, counts, _KEY, "left")
        .groupBy(*PAIR_KEYS, "first_seen", "n")
        .agg((-F.log2(p_subnet * p_host)).alias("score"))
    )


def _keys() -> Column:
    stack_args = ", ".join(f"'{level}', {key}" for level, key in _LEVELS.items())
    return F.expr(f"stack({len(_LEVELS)}, {stack_args}) AS ({', '.join(_KEY)})")
