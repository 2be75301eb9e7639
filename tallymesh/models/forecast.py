"""Model each series' daily seasonality as a level plus one sinusoid with a period of one day.

The least-squares fit has a closed form in a series' covariances, so all series are trained
together by plain aggregation, regardless of their size.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymesh.functions import times
from tallymesh.operators.means.readings import (
    SERIES_KEYS,
    deduplicate_readings,
    timed_readings,
)
from tallymesh.plans.joins import join_group_summary, materialize_with_hot_keys
from tallymesh.plans.scratch import materialize
from tallymesh.sources.files import overwrite_parquet

MODEL_SCHEMA = (
    "probe_id BIGINT, metric STRING, n BIGINT, baseline DOUBLE, "
    "level DOUBLE, cos_weight DOUBLE, sin_weight DOUBLE"
)

# Outliers are clipped to this many interquartile ranges beyond the quartiles before fitting.
_OUTLIER_FENCE = 1.0
# Added to the variances, so that a series measured at only one time of day gets a flat fit.
_RIDGE_PENALTY = 0.005


def train(readings: DataFrame, model_path: str, min_readings: int = 30) -> None:
    """Fit and save a model for each series with non-null keys and at least ``min_readings`` rows."""
    valid_readings = materialize(_valid_readings(readings))
    summaries = (
        valid_readings.groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.avg("val").alias("baseline"),
            F.percentile_approx("val", [0.25, 0.75], 1000).alias("quartiles"),
        )
        .filter(F.col("n") >= min_readings)
    )
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    margin = _OUTLIER_FENCE * (q3 - q1)
    clipped = F.least(F.greatest(F.col("val"), q1 - margin), q3 + margin)

    cc = F.var_pop("cos") + _RIDGE_PENALTY
    ss = F.var_pop("sin") + _RIDGE_PENALTY
    cs = F.covar_pop("cos", "sin")
    cy = F.covar_pop("cos", "y")
    sy = F.covar_pop("sin", "y")
    determinant = cc * ss - cs * cs
    cos_weight = (cy * ss - sy * cs) / determinant
    sin_weight = (sy * cc - cy * cs) / determinant
    model = (
        join_group_summary(valid_readings, summaries, SERIES_KEYS, "n")
        .withColumns({"y": clipped, **_fourier_terms()})
        .groupBy(*SERIES_KEYS, "n", "baseline")
        .agg(
            (F.avg("y") - cos_weight * F.avg("cos") - sin_weight * F.avg("sin")).alias(
                "level"
            ),
            cos_weight.alias("cos_weight"),
            sin_weight.alias("sin_weight"),
        )
    )
    overwrite_parquet(model, model_path)


def predict(readings: DataFrame, model_path: str) -> DataFrame:
    """Return ``val``, the ``baseline`` mean and ``predicted`` per reading of a modelled series."""
    saved_model = readings.sparkSession.read.schema(MODEL_SCHEMA).parquet(model_path)
    model, hot_keys = materialize_with_hot_keys(saved_model, SERIES_KEYS, "n")
    return (
        hot_keys.join(_valid_readings(readings), model, SERIES_KEYS)
        .withColumns(_fourier_terms())
        .withColumn("predicted", F.expr("level + cos_weight * cos + sin_weight * sin"))
        .select("reading_id", "val", "baseline", "predicted")
    )


def _valid_readings(readings: DataFrame) -> DataFrame:
    keyed_readings = timed_readings(readings).dropna(subset=list(SERIES_KEYS))
    return deduplicate_readings(keyed_readings, *SERIES_KEYS, "measured_at", "val")


def _fourier_terms() -> dict[str, Column]:
    angle = F.pmod(times.to_micros("measured_at"), F.lit(times.DAY)) * (
        math.tau / times.DAY
    )
    return {"cos": F.cos(angle), "sin": F.sin(angle)}
