"""Gap-filled hourly means and level-shift detection on daily means.

Readings are pre-aggregated to one row per period, so the size of a window partition is bounded by
the time range rather than by the number of readings in the series.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymesh.functions import times
from tallymesh.operators.means.basic import mean_by_key
from tallymesh.operators.means.readings import SERIES_KEYS, timed_readings


def gap_filled_hourly_mean(
    readings: DataFrame, keys: Sequence[str] = SERIES_KEYS, max_silent_hours: int = 6
) -> DataFrame:
    """Resample each series to one ``mean`` per ``hour_start`` for charts and comparisons.

    Gaps of up to ``max_silent_hours`` consecutive hours are filled with ``n`` = 0 and a linearly
    interpolated mean. Longer gaps are treated as outages and left unfilled.
    """
    hour = F.col("hour")
    mean = F.col("mean")
    grid_hour = F.col("at")
    hour_of_reading = times.floor_to(times.to_micros("measured_at"), times.HOUR).alias(
        "hour"
    )
    series_window = Window.partitionBy(*keys).orderBy(hour)
    hourly_means = mean_by_key(
        timed_readings(readings), [*keys, hour_of_reading]
    ).withColumns(
        {
            "run": F.lead(hour).over(series_window) - hour,
            "rise": F.lead(mean).over(series_window) - mean,
        }
    )
    gap_duration = F.col("run") - times.HOUR
    fill_duration = F.when(
        gap_duration <= max_silent_hours * times.HOUR, gap_duration
    ).otherwise(0)
    interpolated = mean + F.col("rise") * ((grid_hour - hour) / F.col("run"))
    grid = hourly_means.withColumn(
        "at", F.explode(F.sequence(hour, hour + fill_duration, F.lit(times.HOUR)))
    )
    return grid.select(
        *keys,
        times.from_micros(grid_hour).alias("hour_start"),
        F.when(grid_hour == hour, F.col("n")).otherwise(0).alias("n"),
        F.when(grid_hour == hour, mean).otherwise(interpolated).alias("mean"),
    )


def mean_level_shifts(
    readings: DataFrame, keys: Sequence[str] = SERIES_KEYS, min_readings: int = 10
) -> DataFrame:
    """Find each series' change point: the ``day`` on which its strongest shift in mean starts.

    Fits two constant levels, each with at least ``min_readings`` readings. ``explained`` is the
    fraction of the series' variance explained by the shift: near 1 for a recalibrated or
    replaced probe, near 0 for noise. Constant series are omitted.
    """
    n, mean = F.col("n"), F.col("mean")
    daily_stats = (
        timed_readings(readings)
        .groupBy(*keys, F.col("measured_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.avg("val").alias("mean"),
            F.var_pop("val").alias("variance"),
            F.min("val").alias("lowest"),
            F.max("val").alias("highest"),
        )
    )
    series_window = Window.partitionBy(*keys)
    frames = {
        "before": series_window.orderBy("day").rowsBetween(
            Window.unboundedPreceding, -1
        ),
        "after": series_window.orderBy(F.desc("day")),
        "all": series_window,
    }
    for name, frame in frames.items():
        count = F.sum(n).over(frame)
        total = F.sum(n * mean).over(frame)
        daily_stats = daily_stats.withColumns(
            {f"n_{name}": count, f"mean_{name}": total / count}
        )
    total_sum_squares = F.sum(
        n * (F.col("variance") + (mean - F.col("mean_all")) ** 2)
    ).over(series_window)
    has_variation = F.min("lowest").over(series_window) < F.max("highest").over(
        series_window
    )
    explained_sum_squares = F.expr(
        "n_before / n_all * n_after * pow(mean_after - mean_before, 2)"
    )
    return (
        daily_stats.withColumn(
            "explained",
            F.when(
                has_variation, F.try_divide(explained_sum_squares, total_sum_squares)
            ),
        )
        .filter(
            F.col("explained").isNotNull()
            & (F.least("n_before", "n_after") >= min_readings)
        )
        .withColumn(
            "place",
            F.row_number().over(series_window.orderBy(F.desc("explained"), "day")),
        )
        .filter("place = 1")
        .select(
            *keys,
            "day",
            "n_before",
            "mean_before",
            "n_after",
            "mean_after",
            "explained",
        )
    )
