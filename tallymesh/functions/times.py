"""Arithmetic on TIMESTAMP_NTZ values, using integer microseconds since the Unix epoch.

``date_trunc`` and ``unix_micros`` convert a TIMESTAMP_NTZ through the session time zone, which
shifts times that fall in a daylight saving gap. These expressions are time zone independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymesh.functions import ColumnOrName, as_column
from tallymesh.functions.numbers import integer_divide

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds."""
    return integer_divide(as_column(timestamp) - F.expr(_EPOCH), F.expr(_MICROSECOND))


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * as_column(micros)


def floor_to(micros: ColumnOrName, interval_micros: int) -> Column:
    """Round ``micros`` down to a multiple of ``interval_micros``."""
    return as_column(micros) - F.pmod(micros, F.lit(interval_micros))


def truncate(timestamp: ColumnOrName, interval_micros: int) -> Column:
    """Truncate a TIMESTAMP_NTZ to the start of its interval, such as ``HOUR`` or ``DAY``."""
    return from_micros(floor_to(to_micros(timestamp), interval_micros))
