"""Detect hostile flows with a random forest trained on analyst labels and IP pair statistics."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymesh import settings
from tallymesh.operators.pairs.counts import PAIR_KEYS, valid_pairs
from tallymesh.plans.joins import HotKeys, join_group_summary, materialize_with_hot_keys
from tallymesh.plans.scratch import materialize
from tallymesh.sources.filesystem import replacing

# Impute nulls with a sentinel below every real value, so trees can split on them separately.
_MISSING_VALUE = -1.0

_FLOW_FEATURES = {
    "bytes": "log1p(n_bytes)",
    "packets": "n_packets",
    "duration": "duration_ms",
    "packet_size": "try_divide(n_bytes, n_packets)",
    "port": "dst_port",
    "is_tcp": "int(protocol RLIKE '(?i)^tcp$')",
    "has_user": "int(user_id IS NOT NULL)",
    "hour": "hour(received_at)",
}
# Per-flow expressions that are summed to produce the pair statistics.
_PAIR_SUMS = {
    "n_flows": "1",
    "n_with_user": "has_user",
    "n_sized": "bytes IS NOT NULL",
    "total": "bytes",
    "squares": "bytes * bytes",
}
PAIR_SUMS_SCHEMA = (
    "src_ip STRING, dst_ip STRING, last_received TIMESTAMP_NTZ, "
    + ", ".join(f"{name} DOUBLE" for name in _PAIR_SUMS)
)


class NoLabelsError(ValueError):
    """Raised when the training data contains no labelled flows."""


def train(flows: DataFrame, model_path: str, seed: int = 1) -> None:
    """Train and save a random forest on the flows whose ``hostile`` label is 0 or 1.

    Pair statistics include unlabelled flows and are saved alongside the model.
    """
    deduped_flows = _deduplicate_flows(flows)
    labelled_flows = deduped_flows.filter(F.col("hostile").isin(0, 1))
    if labelled_flows.isEmpty():
        raise NoLabelsError("No flow is labelled 0 or 1.")
    # Regression on 0/1 labels estimates a probability, and also works with only one class present.
    regressor = RandomForestRegressor(
        labelCol="hostile", numTrees=30, maxDepth=8, minInstancesPerNode=5, seed=seed
    )
    pair_sums = materialize(_sum_by_pair(_pair_sum_terms(deduped_flows)))
    # Bootstrap sampling depends on row order, so fix the order to make training reproducible.
    training_df = _build_features(labelled_flows, pair_sums).repartition(
        settings.shuffle_partitions(flows.sparkSession), "flow_id"
    )
    model = regressor.fit(training_df.sortWithinPartitions("flow_id"))
    with replacing(flows.sparkSession, model_path) as output_dir:
        pair_sums.write.parquet(f"{output_dir}/pairs")
        model.save(f"{output_dir}/forest")


def score(flows: DataFrame, model_path: str) -> DataFrame:
    """Return a ``score`` from 0 to 1 (most hostile) per valid ``flow_id``, using the saved model.

    Only flows newer than their pair's latest training flow are added to the saved statistics,
    so scores do not depend on how much the input overlaps the training period.
    """
    deduped_flows = _deduplicate_flows(flows)
    saved_sums = flows.sparkSession.read.schema(PAIR_SUMS_SCHEMA).parquet(
        f"{model_path}/pairs"
    )
    watermarks = saved_sums.selectExpr(*PAIR_KEYS, "last_received AS known_until")
    new_flows = HotKeys.from_sample(deduped_flows, PAIR_KEYS).join(
        deduped_flows, watermarks, PAIR_KEYS, "left"
    )
    new_flows = new_flows.filter("known_until IS NULL OR received_at > known_until")
    pair_sums = materialize(
        _sum_by_pair(saved_sums.unionByName(_pair_sum_terms(new_flows)))
    )
    model = RandomForestRegressionModel.load(f"{model_path}/forest")
    return model.transform(_build_features(deduped_flows, pair_sums)).selectExpr(
        "flow_id", "prediction AS score"
    )


def _deduplicate_flows(flows: DataFrame) -> DataFrame:
    feature_exprs = (f"{expr} AS {name}" for name, expr in _FLOW_FEATURES.items())
    flow_features = valid_pairs(flows).selectExpr(
        "flow_id", "received_at", "hostile", *PAIR_KEYS, *feature_exprs
    )
    return materialize(flow_features.distinct())


def _pair_sum_terms(flow_features: DataFrame) -> DataFrame:
    term_exprs = (f"double({expr}) AS {name}" for name, expr in _PAIR_SUMS.items())
    return flow_features.selectExpr(
        *PAIR_KEYS, "received_at AS last_received", *term_exprs
    )


def _sum_by_pair(terms: DataFrame) -> DataFrame:
    sum_cols = (F.sum(name).alias(name) for name in _PAIR_SUMS)
    return terms.groupBy(*PAIR_KEYS).agg(
        F.max("last_received").alias("last_received"), *sum_cols
    )


def _build_features(flow_features: DataFrame, pair_sums: DataFrame) -> DataFrame:
    """Return ``flow_id, hostile`` and a ``features`` vector of flow, pair and per-IP features."""
    pair_stats, hot_pairs = materialize_with_hot_keys(
        pair_sums.selectExpr(
            *PAIR_KEYS,
            "n_flows AS pair_flows",
            "try_divide(total, n_sized) AS pair_bytes",
            "sqrt(abs(try_divide(squares, n_sized) - pair_bytes * pair_bytes)) AS pair_spread",
            "n_with_user / n_flows AS pair_users",
        ),
        PAIR_KEYS,
        "pair_flows",
    )
    pair_features = pair_stats
    for ip_col in PAIR_KEYS:
        ip_stats = pair_stats.groupBy(ip_col).agg(
            F.count("*").alias(f"{ip_col}_peers"),
            F.avg("pair_flows").alias(f"{ip_col}_repeats"),
            F.avg("pair_bytes").alias(f"{ip_col}_bytes"),
        )
        pair_features = join_group_summary(
            pair_features, ip_stats, [ip_col], f"{ip_col}_peers"
        )
    feature_names = [
        *_FLOW_FEATURES,
        *(name for name in pair_features.columns if name not in PAIR_KEYS),
    ]
    # Floating-point means depend on summation order; round so the noise cannot change tree splits.
    feature_cols = (
        F.expr(f"coalesce(rint({name} * 1e4) / 1e4, {_MISSING_VALUE}D)")
        for name in feature_names
    )
    features_df = hot_pairs.join(flow_features, pair_features, PAIR_KEYS).select(
        "flow_id", "hostile", F.array(*feature_cols).alias("features")
    )
    return materialize(features_df).withColumn(
        "features", array_to_vector(F.col("features"))
    )
