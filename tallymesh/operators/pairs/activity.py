"""Time-series metrics for IP address pairs.

No window partition holds all the raw rows of a hot pair. Rows are first pre-aggregated into daily,
half-hour or one-minute buckets, so partition size is bounded by the time range, not by traffic.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymesh import settings
from tallymesh.functions import times
from tallymesh.functions.numbers import integer_divide
from tallymesh.operators.pairs.counts import (
    PAIR_KEYS,
    is_valid_pair,
    pair_to_numbers,
    pair_to_text,
    aggregate_by_pair,
    valid_pairs,
)
from tallymesh.plans.joins import HotKeys
from tallymesh.plans.scratch import measure


def timed_pairs(flows: DataFrame) -> DataFrame:
    """Filter to rows with two valid addresses and a non-null start time."""
    return valid_pairs(flows.filter(F.col("started_at").isNotNull()))


def daily_pair_counts(flows: DataFrame) -> DataFrame:
    """Return the row count ``n`` for each directed pair and ``day`` on which it is active."""
    day = F.col("started_at").cast("date").alias("day")
    return aggregate_by_pair(flows.filter(F.col("started_at").isNotNull()), by=[day])


def ip_pair_sessions(flows: DataFrame, gap: int = 30 * times.MINUTE) -> DataFrame:
    """Sessionize each pair's flows into runs that start less than ``gap`` microseconds apart.

    Flows in the same time bucket of width ``gap`` always share a session, so the window runs over
    buckets rather than individual flows.
    """
    bucket = times.floor_to(times.to_micros("started_at"), gap).alias("slot")
    bucket_stats = (
        timed_pairs(flows)
        .select("flow_id", *PAIR_KEYS, "started_at", "n_bytes")
        .distinct()
        .groupBy(*PAIR_KEYS, bucket)
        .agg(
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
            F.count("*").alias("n"),
            F.sum("n_bytes").alias("total_bytes"),
        )
    )
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("slot")
    idle_time = times.to_micros("first_at") - times.to_micros(
        F.lag("last_at").over(pair_window)
    )
    return (
        bucket_stats.withColumn("opens", idle_time >= gap)
        .withColumn("session", F.count_if("opens").over(pair_window))
        .groupBy(*PAIR_KEYS, "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n").alias("n"),
            F.sum("total_bytes").alias("total_bytes"),
        )
        .drop("session")
    )


def ip_pair_daily_churn(flows: DataFrame) -> DataFrame:
    """Count each day's active and new pairs, and those retained or churned since the day before."""
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("day")
    daily_counts = (
        daily_pair_counts(flows)
        .withColumn("days_since", F.datediff("day", F.lag("day").over(pair_window)))
        .groupBy("day")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(F.col("days_since").isNull()).alias("n_new"),
            F.count_if(F.col("days_since") == 1).alias("n_kept"),
        )
    )
    # A day's churn is the previous day's active pairs minus the pairs retained from that day.
    contributions = daily_counts.selectExpr(
        "stack(2, day, n_pairs, n_new, n_kept, -n_kept, date_add(day, 1), 0L, 0L, 0L, n_pairs)"
        " AS (day, n_pairs, n_new, n_kept, n_lost)"
    )
    return (
        contributions.groupBy("day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_pairs", "n_new", "n_kept", "n_lost")
            )
        )
        .filter(F.col("n_pairs") > 0)
    )


def ip_pair_count_spikes(
    flows: DataFrame, min_count: int = 20, factor: int = 5, baseline_days: int = 7
) -> DataFrame:
    """Return the days on which a pair's row count exceeds ``factor`` times its trailing mean.

    Inactive days count as 0. Days before the start of the data are excluded from the baseline.
    """
    daily_counts, metrics = measure(
        daily_pair_counts(flows), first_day=F.min(F.unix_date("day"))
    )
    day = F.unix_date("day")
    baseline_window = (
        Window.partitionBy(*PAIR_KEYS).orderBy(day).rangeBetween(-baseline_days, -1)
    )
    n, n_before = F.col("n"), F.col("n_before")
    n_days = F.least(F.lit(baseline_days), day - (metrics.first_day or 0))
    return (
        daily_counts.withColumn(
            "n_before", F.coalesce(F.sum(n).over(baseline_window), F.lit(0))
        )
        .filter((n >= min_count) & (n * n_days > factor * n_before))
        .select(
            *PAIR_KEYS, "day", "n", F.try_divide(n_before, n_days).alias("mean_before")
        )
    )


def ip_pair_mean_gap(flows: DataFrame, min_gaps: int = 10) -> DataFrame:
    """Return each pair's mean inter-arrival time in seconds and its coefficient of variation.

    Gaps are measured between distinct start times. A ``variation`` near 0 indicates a timer or
    beacon. Squared gaps are summed as exact decimals, so perfectly periodic traffic gives exactly
    0. Only hot pairs that are too large for one task are bucketed by minute.
    """
    regular_flows, hot_flows = HotKeys.from_sample(flows, PAIR_KEYS).split(
        flows, PAIR_KEYS
    )
    gap_stats = _gap_stats_single_sort(regular_flows).unionByName(
        _gap_stats_by_minute(hot_flows)
    )
    pairs = gap_stats.filter(F.col("n_gaps") >= max(min_gaps, 1))
    n, span = F.col("n_gaps"), F.col("span")
    quotient = integer_divide(span, n).cast("decimal(18, 0)")
    remainder = span % n
    # Squared deviations from the integer part of the mean are exact, so correct for the fractional
    # part last.
    sum_sq_dev = (F.col("squares") - quotient * (span + remainder)).cast(
        "double"
    ) - remainder / n * remainder
    return pairs.select(
        *PAIR_KEYS,
        "n_gaps",
        (span / n / times.SECOND).alias("mean_gap"),
        (F.sqrt(sum_sq_dev / n) / (span / n)).alias("variation"),
    )


def _gap_stats_single_sort(flows: DataFrame) -> DataFrame:
    """Return each pair's gap count ``n_gaps``, total ``span`` and sum of squared gaps ``squares``.

    A duplicate start time produces a gap of 0, which does not affect the sums and is not counted.
    """
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("at")
    return pair_to_text(
        pair_to_numbers(timed_pairs(flows))
        .select(*PAIR_KEYS, times.to_micros("started_at").alias("at"))
        .repartition(settings.shuffle_partitions(flows.sparkSession), *PAIR_KEYS)
        .withColumn("square", _squared_gap("at", "at", pair_window))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count_if(F.col("square") > 0).alias("n_gaps"),
            (F.max("at") - F.min("at")).alias("span"),
            F.sum("square").alias("squares"),
        )
    )


def _gap_stats_by_minute(flows: DataFrame) -> DataFrame:
    """Like :func:`_gap_stats_single_sort`, but use three shuffles to spread a pair across tasks.

    There are few hot pairs, so addresses are validated once per pair. Invalid pairs get a null
    ``n_gaps``.
    """
    start_times = (
        flows.filter(F.col("started_at").isNotNull())
        .select(*PAIR_KEYS, times.to_micros("started_at").alias("at"))
        .distinct()
        .withColumn("minute", times.floor_to("at", times.MINUTE))
    )
    minute_window = Window.partitionBy(*PAIR_KEYS, "minute").orderBy("at")
    minute_stats = (
        start_times.withColumn("square", _squared_gap("at", "at", minute_window))
        .groupBy(*PAIR_KEYS, "minute")
        .agg(
            F.count("*").alias("n"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.sum("square").alias("inner_squares"),
        )
    )
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("minute")
    return (
        minute_stats.withColumn("square", _squared_gap("first", "last", pair_window))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.when(is_valid_pair(), F.sum("n") - 1).alias("n_gaps"),
            (F.max("last") - F.min("first")).alias("span"),
            (F.sum("square") + F.sum("inner_squares")).alias("squares"),
        )
    )


def _squared_gap(start_col: str, end_col: str, window: WindowSpec) -> Column:
    gap = (F.col(start_col) - F.lag(end_col).over(window)).cast("decimal(18, 0)")
    return F.coalesce(gap * gap, F.lit(0))


def ip_pair_peak_concurrency(flows: DataFrame) -> DataFrame:
    """Return each pair's ``peak`` number of concurrent connections and when it was first reached.

    A connection is open for the half-open interval of ``duration_ms`` from its start time. Flows
    are deduplicated, and those without a positive duration are excluded.
    """
    start = times.to_micros("started_at")
    deltas = (
        timed_pairs(flows.filter("duration_ms > 0"))
        .select("flow_id", *PAIR_KEYS, start.alias("start"), "duration_ms")
        .distinct()
        .selectExpr(
            *PAIR_KEYS,
            "stack(2, start, 1, start + 1000 * duration_ms, -1) AS (at, change)",
        )
        .groupBy(*PAIR_KEYS, times.floor_to("at", times.MINUTE).alias("minute"), "at")
        .agg(F.sum("change").alias("change"))
    )
    minute_window = Window.partitionBy(*PAIR_KEYS, "minute").orderBy("at")
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("minute")
    earliest_peak = F.max(F.struct("level", (-F.col("at")).alias("earliness")))
    peak_aggs = [
        earliest_peak["level"].alias("level"),
        (-earliest_peak["earliness"]).alias("at"),
    ]
    level_at_minute_start = F.sum("change").over(pair_window) - F.col("change")
    return (
        deltas.withColumn("level", F.sum("change").over(minute_window))
        .groupBy(*PAIR_KEYS, "minute")
        .agg(F.sum("change").alias("change"), *peak_aggs)
        .withColumn("level", level_at_minute_start + F.col("level"))
        .groupBy(*PAIR_KEYS)
        .agg(*peak_aggs)
        .select(
            *PAIR_KEYS,
            F.col("level").alias("peak"),
            times.from_micros("at").alias("peak_at"),
        )
    )
