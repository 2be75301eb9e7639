"""Exact trimmed mean, median and z-score outlier detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymesh import settings
from tallymesh.functions.numbers import integer_divide, sample_stddev
from tallymesh.operators.means.readings import (
    SERIES_KEYS,
    finite_readings,
    deduplicate_readings,
)
from tallymesh.plans.joins import HotKeys, join_group_summary
from tallymesh.plans.running import with_running_total
from tallymesh.plans.scratch import measure

# The sketch's relative rank error is at most 1 / _SKETCH_ACCURACY; brackets allow four times that.
_SKETCH_ACCURACY = 4000
_QUANTILE_MARGIN = 4 / _SKETCH_ACCURACY


def trimmed_mean(
    readings: DataFrame, keys: Sequence[str] = ("metric",), percent: int = 10
) -> DataFrame:
    """Compute each group's median and its mean with ``percent`` trimmed from each tail.

    Avoids sorting whole groups. The first scan brackets the three cut points with a quantile
    sketch, and the second aggregates the ranges between the brackets. Only values inside a
    bracket are ranked individually.
    """
    if not 0 <= percent < 50:
        raise ValueError("percent must be from 0 to 49.")
    values = finite_readings(readings).select(*keys, "val")
    cut_points = (percent / 100, 0.5, 1 - percent / 100)
    probabilities = [
        min(max(cut + sign * _QUANTILE_MARGIN, 0.0), 1.0)
        for cut in cut_points
        for sign in (-1, 1)
    ]
    group_stats, metrics = measure(
        values.groupBy(*keys).agg(
            F.count("*").alias("n"),
            F.percentile_approx("val", probabilities, _SKETCH_ACCURACY).alias("ends"),
        ),
        largest=F.max("n"),
    )
    hot_keys = HotKeys.from_counts(group_stats, keys, "n", metrics.largest)
    buckets = _aggregate_by_brackets(
        hot_keys.join(values, group_stats, keys, null_safe=True), [*keys, "n"]
    )
    max_buckets = (
        (metrics.largest or 0)
        * len(probabilities)
        * (_QUANTILE_MARGIN + 1 / _SKETCH_ACCURACY)
    )
    needs_slicing = max_buckets > settings.rows_per_task(readings.sparkSession)
    ranked = with_running_total(
        buckets, keys, ["lowest"], "weight", "last_rank", needs_slicing
    )
    n, last_rank = F.col("n"), F.col("last_rank")

    def mean_after_trimming(k: Column) -> Column:
        """Return the mean of the values ranked from k + 1 to n - k."""
        n_included = F.least(last_rank, n - k) - F.greatest(
            last_rank - F.col("weight"), k
        )
        return F.sum(F.when(n_included > 0, F.col("mean") * n_included)) / (n - 2 * k)

    n_trimmed = integer_divide(n * percent, 100)
    return ranked.groupBy(*keys, "n").agg(
        (n - 2 * n_trimmed).alias("n_kept"),
        mean_after_trimming(n_trimmed).alias("trimmed_mean"),
        mean_after_trimming(integer_divide(n - 1, 2)).alias("median"),
    )


def _aggregate_by_brackets(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per distinct value inside a bracket and one per range outside them."""
    in_bracket = " OR ".join(
        f"val BETWEEN ends[{i}] AND ends[{i + 1}]" for i in (0, 2, 4)
    )
    range_index = " + ".join(f"int(val > ends[{i}])" for i in (0, 2, 4))
    return (
        values.selectExpr(
            "*", f"if({in_bracket}, val, NULL) AS exact", f"{range_index} AS stretch"
        )
        .groupBy(*keys, "stretch", "exact")
        .agg(
            F.count("*").alias("weight"),
            F.min("val").alias("lowest"),
            F.coalesce("exact", F.avg("val")).alias("mean"),
        )
    )


def mean_outliers(
    readings: DataFrame, keys: Sequence[str] = SERIES_KEYS, limit: float = 3.0
) -> DataFrame:
    """Return the readings whose z-score ``z`` within their series exceeds ``limit`` in magnitude."""

    def z_score(col_name: str) -> Column:
        return F.try_divide(F.col(col_name) - F.col("mean"), F.col("deviation"))

    finite = finite_readings(readings).select("reading_id", *keys, "val")
    series_stats = (
        deduplicate_readings(finite, *keys, "val", copies="n_rows")
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.avg("val").alias("mean"),
            sample_stddev("val").alias("deviation"),
            F.min("val").alias("lowest"),
            F.max("val").alias("highest"),
        )
    )
    series_with_outliers = series_stats.filter(
        (z_score("highest") > limit) | (z_score("lowest") < -limit)
    )
    return (
        join_group_summary(finite, series_with_outliers, keys, "n_rows")
        .select("reading_id", *keys, "val", "mean", z_score("val").alias("z"))
        .filter(F.abs("z") > limit)
        .distinct()
    )
