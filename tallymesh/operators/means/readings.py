"""Filter, deduplicate and correct readings before aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymesh.functions.numbers import is_finite

SERIES_KEYS = ("probe_id", "metric")


def finite_readings(readings: DataFrame) -> DataFrame:
    """Return the readings whose ``val`` is not null, NaN or infinite."""
    return readings.filter(is_finite("val"))


def timed_readings(readings: DataFrame) -> DataFrame:
    """Return the finite readings with a non-null ``measured_at``."""
    return finite_readings(readings).filter(F.col("measured_at").isNotNull())


def deduplicate_readings(
    readings: DataFrame, *columns: str, copies: str | None = None
) -> DataFrame:
    """Return one row per ``reading_id`` with the given columns.

    Assumes that redelivered readings are exact duplicates. If ``copies`` is set, a column of that
    name holds each reading's original row count.
    """
    if copies:
        return readings.groupBy("reading_id", *columns).agg(F.count("*").alias(copies))
    return readings.select("reading_id", *columns).distinct()


def latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return the latest set or void fix per reading, breaking ties by highest ``fix_id``."""
    return (
        fixes.filter(F.col("kind").isin("set", "void"))
        .groupBy("reading_id")
        .agg(F.max(F.struct("fixed_at", "fix_id", "kind", "val")).alias("fix"))
        .select("reading_id", "fix.*")
    )


def apply_fixes(readings: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply the latest fix to each reading's ``val``. Voided readings get a null value."""
    corrections = latest_fixes(fixes).select(
        "reading_id", "kind", F.col("val").alias("new_val")
    )
    corrected_val = F.expr(
        "CASE kind WHEN 'set' THEN new_val WHEN 'void' THEN NULL ELSE val END"
    )
    return (
        readings.join(corrections, "reading_id", "left")
        .withColumn("val", corrected_val)
        .select(*readings.columns)
    )
