"""Cluster source IP addresses by traffic behaviour using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymesh.operators.pairs.counts import pair_traffic
from tallymesh.sources.files import overwrite_parquet

FEATURES = ("log_flows", "log_targets", "log_bytes")
CENTRES_SCHEMA = "cluster INT, centre ARRAY<DOUBLE>"


def source_features(flows: DataFrame) -> DataFrame:
    """Return log1p of each source's flow count, distinct destination count and mean bytes."""
    mean_bytes = F.coalesce(F.try_divide(F.sum("bytes"), F.sum("n_sized")), F.lit(0.0))
    aggregates = (F.sum("n"), F.count("*"), mean_bytes)
    features = (
        F.log1p(aggregate).alias(name) for aggregate, name in zip(aggregates, FEATURES)
    )
    return pair_traffic(flows).groupBy("src_ip").agg(*features)


def train(features: DataFrame, model_path: str, k: int = 8, seed: int = 1) -> None:
    """Fit up to ``k`` cluster centres to :func:`source_features` and save them as Parquet."""
    # With at most k distinct points, use them as the centres; Spark's k-means fails on just one.
    centres = [
        list(point) for point in features.select(*FEATURES).distinct().take(k + 1)
    ]
    if len(centres) > k:
        points = features.select(array_to_vector(F.array(*FEATURES)).alias("features"))
        model = KMeans(k=k, seed=seed, maxIter=100, tol=0.005).fit(points)
        centres = [centre.tolist() for centre in model.clusterCenters()]
    centres_array = F.lit(sorted(centres)).cast("array<array<double>>")
    indexed_centres = F.posexplode(centres_array).alias("cluster", "centre")
    overwrite_parquet(
        features.sparkSession.range(1, numPartitions=1).select(indexed_centres),
        model_path,
    )


def assign(features: DataFrame, model_path: str) -> DataFrame:
    """Add the ``cluster`` of the nearest saved centre, including for sources unseen in training."""
    centres = features.sparkSession.read.schema(CENTRES_SCHEMA).parquet(model_path)
    squared_distance = " + ".join(
        f"pow({name} - c.centre[{i}], 2)" for i, name in enumerate(FEATURES)
    )
    nearest_cluster = f"array_min(transform(centres, c -> struct({squared_distance}, c.cluster))).cluster"
    return (
        features.withColumn(
            "centres", centres.agg(F.collect_list(F.struct("*"))).scalar()
        )
        .withColumn("cluster", F.expr(nearest_cluster))
        .drop("centres")
    )
