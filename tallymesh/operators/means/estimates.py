"""Approximate means and quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymesh.functions.numbers import sample_stddev, uniform
from tallymesh.operators.means.readings import (
    finite_readings,
    deduplicate_readings,
    timed_readings,
)
from tallymesh.plans.joins import join_group_summary
from tallymesh.plans.tasks import explode_range


def approx_mean_from_sample(
    readings: DataFrame,
    keys: Sequence[str] = ("metric",),
    sample_size: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Estimate each group's mean and standard error from about ``sample_size`` rows.

    Uses Bernoulli sampling within each group; smaller groups are used in full. Sampling is
    hash-based, so it is deterministic regardless of row order. Duplicates of a reading are
    numbered so that each is sampled independently.
    """
    finite, n = finite_readings(readings), F.col("n")
    group_sizes = finite.groupBy(*keys).agg(F.count("*").alias("n"))
    deduplicated = join_group_summary(
        deduplicate_readings(finite, *keys, "val", copies="copies"),
        group_sizes,
        keys,
        "n",
    )

    def is_sampled(copy_col: str) -> Column:
        return uniform("reading_id", copy_col, seed=seed) * n < sample_size

    # Most readings have no duplicates, so they can be filtered before the explode.
    candidates = deduplicated.filter((F.col("copies") > 1) | is_sampled("copies"))
    sample = explode_range(candidates, "copy", "1L", "copies").filter(
        is_sampled("copy")
    )
    n_sampled = F.count("*")
    std_error = sample_stddev("val") * F.sqrt(1 / n_sampled - 1 / n)
    return sample.groupBy(*keys, "n").agg(
        n_sampled.alias("n_sampled"),
        F.avg("val").alias("mean_estimate"),
        F.when(n_sampled == n, 0.0).otherwise(std_error).alias("std_error"),
    )


def approx_quantiles_with_mean(
    readings: DataFrame,
    keys: Sequence[str] = ("metric",),
    percents: Sequence[int] = (50, 95, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Compute the exact mean and approximate percentiles per group and day.

    The rank error of each percentile is at most ``n / accuracy``.
    """
    probabilities = [percent / 100 for percent in percents]
    daily_stats = (
        timed_readings(readings)
        .groupBy(*keys, F.col("measured_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.avg("val").alias("mean"),
            F.percentile_approx("val", probabilities, accuracy).alias("quantiles"),
        )
    )
    percentile_cols = {
        f"p{percent}": F.col("quantiles")[i] for i, percent in enumerate(percents)
    }
    return daily_stats.withColumns(percentile_cols).drop("quantiles")
