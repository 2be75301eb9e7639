"""Queries that compute and store means."""

from pyspark.sql import DataFrame, SparkSession

from tallymesh.jobs.current_means import correct_series_means, store_series_means
from tallymesh.jobs.means import (
    csv_means_to_database,
    import_records,
    store_hourly_intake,
    store_mean_changes,
)
from tallymesh.operators.means import basic, clipping, estimates, robust, series, trends
from tallymesh.operators.means.readings import SERIES_KEYS
from tallymesh.plans.scratch import new_folder
from tallymesh.queries.workspace import (
    create_temp_paths,
    allocate_temp_table,
    restore_files,
)
from tallymesh.sources.tables import MEASUREMENT_SCHEMA, load_table


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load measurement CSV files into a typed table, quarantining malformed lines."""
    input_path = restore_files(spark, data_dir, "reading_lines")
    output_path, quarantine_path = create_temp_paths(
        spark, "measurements", "records", "quarantine"
    )
    return import_records(
        spark, input_path, output_path, quarantine_path, "csv", MEASUREMENT_SCHEMA
    )


def mean_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean per site and metric from CSV files and write it to a database table."""
    input_path = restore_files(spark, data_dir, "reading_lines")
    quarantine_path = new_folder(spark, "quarantine")
    return csv_means_to_database(
        input_path, quarantine_path, *allocate_temp_table(spark, "site_means")
    )


def write_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly ingestion stats per metric to a database table via overwrite and append."""
    readings = load_table(spark, data_dir, "readings")
    return store_hourly_intake(readings, *allocate_temp_table(spark, "hourly_intake"))


def mean_corrections_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the mean of each series, then apply updates and deletes of individual readings."""
    readings, corrections = (
        load_table(spark, data_dir, name) for name in ("readings", "reading_fixes")
    )
    database, table = allocate_temp_table(spark, "series_means")
    change_log_path = new_folder(spark, "fixes")
    store_series_means(readings, change_log_path, database, table)
    correct_series_means(readings, corrections, change_log_path, database, table)
    return database.read(table)


def mean_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each probe's level and mix effects on the day-over-day change in its metric's mean."""
    readings = load_table(spark, data_dir, "readings")
    return store_mean_changes(readings, *allocate_temp_table(spark, "mean_changes"))


def mean_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean flow size in bytes."""
    return basic.mean_global(load_table(spark, data_dir, "flows"), "n_bytes")


def mean_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each series."""
    return basic.mean_by_key(load_table(spark, data_dir, "readings"), SERIES_KEYS)


def weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each series, weighted by each reading's sample count."""
    return basic.weighted_mean(load_table(spark, data_dir, "readings"))


def mean_with_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and standard error of each series."""
    return basic.mean_with_spread(load_table(spark, data_dir, "readings"))


def mean_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each metric's mean by hour, by day and overall."""
    return basic.mean_time_rollup(load_table(spark, data_dir, "readings"))


def time_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means, weighting each value by how long it was in effect."""
    return series.time_weighted_mean(load_table(spark, data_dir, "readings"))


def moving_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the series mean over a trailing 24-hour window at each reading."""
    return series.moving_mean(load_table(spark, data_dir, "readings"))


def gap_filled_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means per series, linearly interpolating gaps of up to six hours."""
    return trends.gap_filled_hourly_mean(load_table(spark, data_dir, "readings"))


def mean_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day of each series' strongest level shift and the share of variance it explains."""
    return trends.mean_level_shifts(load_table(spark, data_dir, "readings"))


def trimmed_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 10% trimmed mean and median of each metric."""
    return robust.trimmed_mean(load_table(spark, data_dir, "readings"))


def mean_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings more than three standard deviations from their series' mean."""
    return robust.mean_outliers(load_table(spark, data_dir, "readings"))


def clipped_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' sigma-clipped mean, dropping outliers until none remain."""
    return clipping.clipped_mean(load_table(spark, data_dir, "readings"))


def approx_mean_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each metric's mean and standard error from a sample of about 2,000 rows."""
    return estimates.approx_mean_from_sample(load_table(spark, data_dir, "readings"))


def approx_quantiles_with_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's daily mean with its approximate median and tail percentiles."""
    return estimates.approx_quantiles_with_mean(load_table(spark, data_dir, "readings"))
