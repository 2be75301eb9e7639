"""Time-based splitting of a table into a training period and a more recent holdout period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymesh.functions import times


def holdout_cutoff(df: DataFrame, time_column: str, hours: int) -> Column:
    """Return the latest ``time_column`` minus ``hours`` as a constant, or null for an empty table."""
    latest_micros = df.agg(times.to_micros(F.max(time_column))).first()[0]
    return times.from_micros(F.lit(latest_micros).cast("long") - hours * times.HOUR)
