"""Time-weighted and moving means over time series.

Series can be heavily skewed, so a large series is never sorted as a whole. Its readings are sorted
within short time slots, and only one summary row per slot is sorted per series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymesh.functions import times
from tallymesh.operators.means.readings import SERIES_KEYS, timed_readings
from tallymesh.plans.joins import join_group_summary, split_by_group_size
from tallymesh.plans.scratch import materialize

_SLOT_DURATION = times.MINUTE
_SUM_COLUMNS = ("count", "total")


def time_weighted_mean(
    readings: DataFrame, keys: Sequence[str] = SERIES_KEYS, max_hold_hours: int = 6
) -> DataFrame:
    """Compute the mean per series and day, weighting each value by its duration in seconds.

    A value is carried forward until the next reading, for at most ``max_hold_hours``. Among
    readings with the same timestamp, the one with the largest ``reading_id`` is used.
    """
    if max_hold_hours < 1:
        raise ValueError("A value must be allowed to hold for an hour at least.")
    ts, val = F.col("at"), F.col("val")
    points = (
        timed_readings(readings)
        .groupBy(*keys, times.to_micros("measured_at").alias("at"))
        .agg(F.max_by("val", "reading_id").alias("val"))
        .withColumn("slot", times.floor_to(ts, _SLOT_DURATION))
    )
    next_ts_in_slot = F.lead(ts).over(Window.partitionBy(*keys, "slot").orderBy(ts))
    slots = (
        points.withColumn(
            "area", val * ((F.coalesce(next_ts_in_slot, ts) - ts) / times.SECOND)
        )
        .groupBy(*keys, "slot")
        .agg(
            F.min(ts).alias("first"),
            F.max(ts).alias("last"),
            F.max_by(val, ts).alias("val"),
            F.sum("area").alias("area"),
        )
    )

    # A slot never spans two days, but its last value may be carried forward past midnight.
    first_ts, last_ts, end_ts, day_start = map(
        F.col, ("first", "last", "until", "midnight")
    )
    next_slot_ts = F.lead(first_ts).over(Window.partitionBy(*keys).orderBy("slot"))
    day_starts = F.sequence(
        times.floor_to(last_ts, times.DAY), end_ts - 1, F.lit(times.DAY)
    )
    intervals = slots.withColumn(
        "until", F.least(next_slot_ts, last_ts + max_hold_hours * times.HOUR)
    )
    intervals = intervals.withColumn("midnight", F.explode(day_starts))

    def duration_within_day(start_ts: Column) -> Column:
        return F.least(end_ts, day_start + times.DAY) - F.greatest(start_ts, day_start)

    held_seconds = F.sum(duration_within_day(first_ts)) / times.SECOND
    in_slot_area = F.when(day_start <= last_ts, F.col("area")).otherwise(0.0)
    area = in_slot_area + val * (duration_within_day(last_ts) / times.SECOND)
    return intervals.groupBy(
        *keys, times.from_micros(day_start).cast("date").alias("day")
    ).agg(
        held_seconds.alias("held_seconds"), (F.sum(area) / held_seconds).alias("mean")
    )


def moving_mean(
    readings: DataFrame, keys: Sequence[str] = SERIES_KEYS, hours: int = 24
) -> DataFrame:
    """Compute ``n`` and ``mean`` per reading over a trailing window of ``hours`` in its series.

    The window start is exclusive. A series that fits in one task needs a single shuffle. Larger
    series are pre-aggregated by timestamp, and the results are joined back to the readings.
    """
    if hours < 1:
        raise ValueError("The window must last an hour at least.")
    window_micros = hours * times.HOUR
    ts = times.to_micros("measured_at").alias("at")
    timed = timed_readings(readings).select("reading_id", *keys, ts, "val")
    small_series, large_series = split_by_group_size(timed, keys)

    sum_inputs = (
        small_series.repartition(*keys)
        .distinct()
        .selectExpr("*", "1 AS count", "val AS total")
    )
    window_sums = _prefix_and_suffix_sums(
        sum_inputs, keys, window_micros, period=window_micros
    )
    if large_series is not None:
        large_series = materialize(large_series.distinct())
        joined = join_group_summary(
            large_series,
            _windows_by_slot(large_series, keys, window_micros),
            [*keys, "at"],
            "n_rows",
        )
        window_sums = window_sums.unionByName(joined.drop("n_rows"))
    return window_sums.select(
        "reading_id",
        *keys,
        times.from_micros("at").alias("measured_at"),
        F.col("count").alias("n"),
        (F.col("total") / F.col("count")).alias("mean"),
    )


def _windows_by_slot(
    readings: DataFrame, keys: Sequence[str], window_micros: int
) -> DataFrame:
    """Return ``n_rows`` and the window's ``count`` and ``total`` per series and timestamp ``at``.

    Each window consists of a suffix of one slot, a run of whole slots, and a prefix of the
    timestamp's own slot.
    """
    timestamp_sums = readings.groupBy(*keys, "at").agg(
        F.count("*").alias("n_rows"),
        F.count("*").alias("count"),
        F.sum("val").alias("total"),
    )
    slot_sums = timestamp_sums.groupBy(
        *keys, times.floor_to("at", _SLOT_DURATION).alias("at")
    ).agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    slot_range_sums = _prefix_and_suffix_sums(
        slot_sums, keys, window_micros, period=window_micros, with_own=False
    )
    return _prefix_and_suffix_sums(
        timestamp_sums, keys, window_micros, _SLOT_DURATION, openings=slot_range_sums
    ).dropna(subset="n_rows")


def _prefix_and_suffix_sums(
    df: DataFrame,
    keys: Sequence[str],
    window_micros: int,
    period: int,
    with_own: bool = True,
    openings: DataFrame | None = None,
) -> DataFrame:
    """Replace each row's ``count`` and ``total`` with a prefix sum plus a suffix sum.

    The prefix covers the row's period up to its timestamp ``at``, inclusive if ``with_own`` is set.
    The suffix covers the rest of the period ``window_micros`` earlier. Both are running sums, so
    unlike a sliding frame the cost does not grow with the window size. Nothing is subtracted, so a
    spike leaves no floating-point error once it is outside the window.
    ``openings`` holds extra rows that contribute only to prefix sums.
    """
    entries = df.withColumn("in_tail", F.expr("explode(array(false, true))"))
    if openings is not None:
        prefix_only = openings.withColumn("in_tail", F.lit(False))
        entries = entries.unionByName(prefix_only, allowMissingColumns=True)
    entries = entries.withColumn("at", F.expr(f"if(in_tail, at + {window_micros}, at)"))
    period_window = Window.partitionBy(*keys, "period")
    prefix_frame = period_window.orderBy("at").rangeBetween(
        Window.unboundedPreceding, 0 if with_own else -1
    )
    suffix_frame = period_window.orderBy(F.desc("at")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def running_sum(name: str, is_suffix: bool, frame: WindowSpec) -> Column:
        summed = F.sum(F.when(F.col("in_tail") == is_suffix, F.col(name))).over(frame)
        return F.coalesce(summed, F.lit(0))

    return (
        entries.withColumn("period", times.floor_to("at", period))
        .withColumns(
            {
                name: running_sum(name, False, prefix_frame)
                + running_sum(name, True, suffix_frame)
                for name in _SUM_COLUMNS
            }
        )
        .filter("NOT in_tail")
        .drop("period", "in_tail")
    )
