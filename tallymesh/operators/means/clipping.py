"""Compute the sigma-clipped mean of a series by iteratively removing outliers until none remain.

Each clipping iteration depends on the previous one, and a long series needs dozens of them. All
iterations run inside tasks, so the readings are shuffled once rather than scanned per iteration.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymesh.functions.numbers import integer_divide
from tallymesh.operators.means.readings import SERIES_KEYS, finite_readings
from tallymesh.plans.joins import split_by_group_size
from tallymesh.plans.scratch import materialize, measure
from tallymesh.plans.tasks import shipped

# Buckets (`piece`) are sized so that expanding this many yields as many rows as all the summaries.
_EXPECTED_OPEN_PIECES = 64


def clipped_mean(
    readings: DataFrame, keys: Sequence[str] = SERIES_KEYS, limit: float = 3.0
) -> DataFrame:
    """Return the value count ``n``, retained count ``n_kept`` and clipped ``mean`` of each series.

    Values more than ``limit`` standard deviations from the mean are removed iteratively.
    """
    if limit < 1:
        raise ValueError("A limit of under one deviation could discard every value.")
    small_series, large_series = split_by_group_size(
        finite_readings(readings).select(*keys, "val"), keys
    )
    clip_udf = F.arrow_udf(
        partial(_clip_lists, limit=limit), "n_kept BIGINT, mean DOUBLE"
    )
    result = (
        small_series.groupBy(*keys)
        .agg(
            F.count("*").alias("n"), F.sort_array(F.collect_list("val")).alias("values")
        )
        .withColumn("clipped", clip_udf("values"))
        .select(*keys, "n", "clipped.*")
    )
    return (
        result
        if large_series is None
        else result.unionByName(_clip_large_series(large_series, keys, limit))
    )


@shipped
def _clip_lists(series, limit):
    """Clip an Arrow batch of value lists in vectorized steps, skipping lists once they converge."""
    values = series.flatten().to_numpy()
    list_indices = series.value_parent_indices().to_numpy()
    n_kept = np.zeros(len(series), np.int64)
    means = np.zeros(len(series))
    while len(values):
        starts = np.flatnonzero(np.diff(list_indices, prepend=-1))
        n = np.diff(starts, append=len(values))
        mean = np.add.reduceat(values, starts) / n
        n_kept[list_indices[starts]], means[list_indices[starts]] = n, mean
        distance = np.abs(values - np.repeat(mean, n))
        stddev = np.sqrt(np.add.reduceat(distance**2, starts) / np.maximum(n - 1, 1))
        is_outlier = distance > np.repeat(
            np.where(stddev > 0, limit * stddev, np.inf), n
        )
        is_active = (
            np.repeat(np.logical_or.reduceat(is_outlier, starts), n) & ~is_outlier
        )
        values = values[is_active]
        list_indices = list_indices[is_active]
    return pa.StructArray.from_arrays([n_kept, means], ["n_kept", "mean"])


def _clip_large_series(
    values: DataFrame, keys: Sequence[str], limit: float
) -> DataFrame:
    """Clip series too large for one task, using summaries of their sorted values.

    The values are globally sorted and split into buckets (``piece``), whose count and size both
    grow with the square root of the row count. A bucket is kept or discarded as a whole unless it
    straddles a clipping bound. Each pass clips the summaries and expands the straddling buckets
    (``cut``) into individual values for the next pass. A pass that finds none is exact.
    """
    ordered, stats = measure(
        # Break ties by input partition, so that equal values are also spread across partitions.
        values.withColumn("source", F.spark_partition_id())
        .repartitionByRange(*keys, "val", "source")
        .sortWithinPartitions(*keys, "val")
        .select(*keys, "val", F.monotonically_increasing_id().alias("position")),
        n=F.count("*"),
    )
    bucket_rows = math.isqrt(stats.n // _EXPECTED_OPEN_PIECES) + 1
    ordered = ordered.withColumn("piece", integer_divide("position", bucket_rows))
    bucket_summaries = summaries = materialize(
        _summarize_values(ordered, [*keys, "piece"])
    )
    clip = partial(_clip_summaries, keys=list(keys), limit=limit)
    result_fields = "n BIGINT, n_kept BIGINT, mean DOUBLE, cut ARRAY<BIGINT>"
    schema = f"{values.select(*keys).schema.toDDL()}, {result_fields}"
    expanded_buckets = bucket_summaries.select("piece").limit(0)
    while True:
        clipped, stats = measure(
            summaries.groupBy(*keys).applyInArrow(lambda series: clip(series), schema),
            n_cut=F.sum(F.size("cut")),
        )
        if not stats.n_cut:
            return clipped.drop("cut")
        # Bounds are only estimates after the first straddling bucket, so expand its neighbours too.
        straddling_buckets = clipped.selectExpr("explode(cut) AS piece")
        expanded_buckets = expanded_buckets.union(
            straddling_buckets.selectExpr("explode(sequence(piece - 1, piece + 1))")
        )
        value_summaries = _summarize_values(
            ordered.join(expanded_buckets, "piece", "semi"), [*keys, "piece", "val"]
        )
        summaries = bucket_summaries.join(
            expanded_buckets, "piece", "anti"
        ).unionByName(value_summaries.drop("val"))


def _summarize_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.least(F.greatest(F.avg("val"), F.min("val")), F.max("val")).alias("mean"),
        F.var_pop("val").alias("variance"),
        F.min("val").alias("low"),
        F.max("val").alias("high"),
    )


@shipped
def _clip_summaries(series: pa.Table, keys: list[str], limit: float) -> pa.Table:
    """Clip one series' summaries by their means, and list the buckets that straddle a bound."""
    bucket_ids, n, mean, variance, low, high = (
        series[name].to_numpy()
        for name in ("piece", "n", "mean", "variance", "low", "high")
    )
    is_kept = np.ones(len(series), bool)
    straddles_bound = np.zeros(len(series), bool)
    while True:
        n_kept = n[is_kept].sum()
        pooled_mean = np.average(mean[is_kept], weights=n[is_kept])
        if low[is_kept].min() == high[is_kept].max():
            break
        sum_of_squares = n[is_kept] @ (
            variance[is_kept] + (mean[is_kept] - pooled_mean) ** 2
        )
        threshold = limit * math.sqrt(sum_of_squares / (n_kept - 1))
        is_inside = (pooled_mean - low <= threshold) & (high - pooled_mean <= threshold)
        is_outside = (pooled_mean - high > threshold) | (low - pooled_mean > threshold)
        straddles_bound |= is_kept & ~is_inside & ~is_outside
        is_outlier = is_kept & (np.abs(mean - pooled_mean) > threshold)
        if not is_outlier.any():
            break
        is_kept &= ~is_outlier
    result = {
        "n": [n.sum()],
        "n_kept": [n_kept],
        "mean": [pooled_mean],
        "cut": [bucket_ids[straddles_bound]],
    }
    return pa.table({**{key: series[key][:1] for key in keys}, **result})
