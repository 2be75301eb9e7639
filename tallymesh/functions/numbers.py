"""Numeric predicates and aggregates."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymesh.functions import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return (as_column(value) > -math.inf) & (as_column(value) < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without casting to double."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def uniform(*values: ColumnOrName, seed: int = 0) -> Column:
    """Hash the values and the seed to a deterministic pseudorandom number in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / (1 << 53)


def total(value: ColumnOrName, scale: int | None = None) -> Column:
    """Return the sum. With ``scale``, sum exactly as decimals of that scale and cast to double."""
    if scale is None:
        return F.sum(value)
    return F.sum(as_column(value).cast(f"decimal(28, {scale})")).cast("double")


def mean(value: ColumnOrName, scale: int | None = None) -> Column:
    """Return the arithmetic mean of the non-null values, or null if there are none.

    The low-order bits of a floating-point sum depend on the order of addition. With ``scale``,
    values are cast to decimals of that scale and summed exactly, so every run is bit-identical.
    """
    if scale is None:
        # The fallback mean uses scaled-down values so that their sum cannot overflow.
        raw_mean = F.avg(value).cast("double")
        scaled_mean = F.avg(as_column(value) * 2.0**-64)
        return F.when(is_finite(raw_mean), raw_mean).otherwise(scaled_mean * 2.0**64)
    return F.try_divide(total(value, scale), F.count(value))


def sample_stddev(value: ColumnOrName) -> Column:
    """Return the sample standard deviation: null for one value, exactly 0 for several equal ones.

    Spark merges central moments, which stays accurate for large values with a small spread, but
    can leave a small rounding error when the true result is 0.
    """
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.stddev_samp(value))
