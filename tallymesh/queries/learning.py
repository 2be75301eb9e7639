"""Queries that train a model, save it, and run inference with the saved model."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymesh.models import forecast, hostile_flows, link_prediction, pair_anomalies
from tallymesh.models import source_clusters as clustering
from tallymesh.models.holdout import holdout_cutoff
from tallymesh.operators.pairs.counts import valid_pairs
from tallymesh.plans.scratch import materialize, new_folder
from tallymesh.sources.tables import load_table

_log = logging.getLogger(__name__)


def source_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group source IPs into eight clusters by volume, fan-out and transfer size."""
    features = materialize(
        clustering.source_features(load_table(spark, data_dir, "flows"))
    )
    model_path = new_folder(spark, "source-centres")
    clustering.train(features, model_path)
    return clustering.assign(features, model_path)


def hostile_flow_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each flow is hostile for the last 96 hours.

    The model is trained on the labels of earlier flows.
    """
    flows = load_table(spark, data_dir, "flows")
    is_holdout = F.col("received_at") >= holdout_cutoff(flows, "received_at", hours=96)
    model_path = new_folder(spark, "hostile-forest")
    try:
        hostile_flows.train(
            flows.withColumn("hostile", F.when(~is_holdout, F.col("hostile"))),
            model_path,
        )
    except hostile_flows.NoLabelsError:
        _log.warning("No earlier flow is labelled, so every flow gets the score 0.5")
        return (
            valid_pairs(flows.filter(is_holdout))
            .selectExpr("flow_id", "0.5D AS score")
            .distinct()
        )
    return hostile_flows.score(flows.filter(is_holdout), model_path)


def reading_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last 72 hours of readings from each series' historical daily seasonality."""
    readings = load_table(spark, data_dir, "readings")
    is_holdout = F.col("measured_at") >= holdout_cutoff(
        readings, "received_at", hours=72
    )
    model_path = new_folder(spark, "daily-rhythms")
    forecast.train(readings.filter(~is_holdout), model_path)
    return forecast.predict(readings.filter(is_holdout), model_path)


def triangle_closure_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top three new edges per vertex, as of 96 hours before the latest edge."""
    edges = load_table(spark, data_dir, "graph_edges")
    train_edges = edges.filter(
        F.col("added_at") < holdout_cutoff(edges, "added_at", hours=96)
    )
    model_path = new_folder(spark, "closure-weights")
    link_prediction.train(train_edges, model_path)
    return link_prediction.propose(train_edges, model_path)


def ip_pair_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for pairs first seen in the last 96 hours, based on earlier flows."""
    flows = load_table(spark, data_dir, "flows")
    is_holdout = F.col("received_at") >= holdout_cutoff(flows, "received_at", hours=96)
    model_path = new_folder(spark, "pair-habits")
    pair_anomalies.train(flows.filter(~is_holdout), model_path)
    return pair_anomalies.score(flows.filter(is_holdout), model_path)
