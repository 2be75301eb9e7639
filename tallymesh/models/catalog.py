"""Registry of models by name, each trained on and applied to one of the standard tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallymesh.models import (
    forecast,
    hostile_flows,
    link_prediction,
    pair_anomalies,
    source_clusters,
)
from tallymesh.plans.scratch import materialize
from tallymesh.sources.tables import read_table


@dataclass(frozen=True)
class Model:
    """A registry entry. ``train`` and ``predict`` take the :meth:`read` output and a model path."""

    table: str
    train: Callable[[DataFrame, str], None]
    predict: Callable[[DataFrame, str], DataFrame]
    features: Callable[[DataFrame], DataFrame] | None = None

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the model's input table from Parquet, applying ``features`` if it is set."""
        df = read_table(spark, path, self.table)
        return materialize(self.features(df)) if self.features else df


MODELS = {
    "source-clusters": Model(
        "flows",
        source_clusters.train,
        source_clusters.assign,
        source_clusters.source_features,
    ),
    "hostile-flows": Model("flows", hostile_flows.train, hostile_flows.score),
    "pair-anomalies": Model("flows", pair_anomalies.train, pair_anomalies.score),
    "forecast": Model("readings", forecast.train, forecast.predict),
    "new-links": Model("graph_edges", link_prediction.train, link_prediction.propose),
}
