"""Tests for means of large, skewed and numerically ill-conditioned series."""

import statistics
from random import Random

import numpy as np
import pytest

from tallymesh import settings
from tallymesh.operators.means import clipping, estimates, robust, series, trends
from tests.support.rows import assert_same_rows, timestamp_at, create_df, to_tuples
from tests.support.sessions import session_with_config


def readings(spark, values_by_metric, step_hours=0):
    rows = [
        {
            "metric": metric,
            "val": val,
            "measured_at": timestamp_at(hours=i * step_hours),
        }
        for metric, values in values_by_metric.items()
        for i, val in enumerate(values)
    ]
    return create_df(
        spark, "readings", [{"reading_id": i, **row} for i, row in enumerate(rows)]
    )


def test_moving_mean_keeps_precision_after_spike_leaves_window(spark):
    readings_df = readings(spark, {"m": [1e30, 1.0, 2.0, 4.0]}, step_hours=12)
    assert [row[-1] for row in sorted(to_tuples(series.moving_mean(readings_df)))] == [
        1e30,
        5e29,
        1.5,
        3.0,
    ]


@pytest.mark.parametrize("percent", [0, 10, 49])
def test_trimmed_mean_is_exact_across_group_sizes(cramped, percent):
    rng = Random(percent)
    values = {
        str(n): [rng.lognormvariate(0, 3) for _ in range(n)]
        for n in [*range(1, 42), 40_000]
    }
    values["ties"] = rng.choices([0.1, 0.2, 7.0], k=9_000)
    expected = [
        (
            metric,
            n,
            n - 2 * k,
            statistics.fmean(sorted(group)[k : n - k]),
            statistics.median(group),
        )
        for metric, group in values.items()
        for n, k in [(len(group), len(group) * percent // 100)]
    ]
    readings_df = readings(cramped, values).repartition(5)
    assert_same_rows(robust.trimmed_mean(readings_df, percent=percent), expected)


@pytest.mark.parametrize("rows_per_task", ["1000", "1000000"])
def test_clipped_mean_is_exact_with_single_and_multiple_tasks(spark, rows_per_task):
    rng = Random(0)
    values = {
        "heavy tail": [rng.paretovariate(0.7) for _ in range(20_000)],
        "two sides": [rng.gauss(0, 1) / rng.random() for _ in range(5_000)],
        "flat with spikes": [0.1] * 3_000 + [10.0**k for k in range(20)],
        "flat": [0.1] * 3_000,
    }
    expected = []
    for metric, group in values.items():
        inliers = np.array(group)
        while (
            is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
        ).any():
            inliers = inliers[~is_outlier]
        expected.append((None, metric, len(group), len(inliers), float(inliers.mean())))
    session = session_with_config(spark, {settings.ROWS_PER_TASK: rows_per_task})
    assert_same_rows(clipping.clipped_mean(readings(session, values)), expected)


@pytest.mark.parametrize("reading_id", ["id", "if(id % 3 = 0, -90000, id)", "7L"])
def test_sampling_is_unbiased_and_deterministic_with_duplicate_rows(spark, reading_id):
    readings_df = spark.range(90_000).selectExpr(
        f"{reading_id} AS reading_id", "'m' AS metric"
    )
    readings_df = readings_df.withColumn("val", readings_df.reading_id.cast("double"))
    mean, stddev = readings_df.selectExpr("avg(val)", "stddev(val)").first()
    first, second = (
        estimates.approx_mean_from_sample(df).first()
        for df in (readings_df, readings_df.repartition(3))
    )
    assert_same_rows([first], [second])
    assert 1800 < first.n_sampled < 2200
    assert first.std_error == pytest.approx(stddev / 2000**0.5, rel=0.1)
    assert abs(first.mean_estimate - mean) <= 4 * first.std_error


def test_standard_error_matches_observed_spread_of_estimates(spark):
    binary_readings_df = spark.range(400_000).selectExpr(
        "id AS reading_id", "string(id div 2000) AS metric", "double(id % 2) AS val"
    )
    samples = estimates.approx_mean_from_sample(
        binary_readings_df, sample_size=200, seed=3
    ).collect()
    z_scores = [(sample.mean_estimate - 0.5) / sample.std_error for sample in samples]
    assert statistics.pstdev(z_scores, mu=0) == pytest.approx(1, abs=0.15)


def test_level_shift_is_detected_on_correct_day(spark):
    readings_df = readings(
        spark, {"step": [1.0] * 48 + [5.0] * 72, "flat": [0.1] * 99}, step_hours=1
    )
    expected = [(None, "step", timestamp_at(days=2).date(), 48, 1.0, 72, 5.0, 1.0)]
    assert_same_rows(trends.mean_level_shifts(readings_df), expected)
