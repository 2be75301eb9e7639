"""Range predicates that enable data skipping ahead of a selective join.

Parquet stores min/max statistics for every page, and Spark skips pages that a pushed-down filter
excludes. A join provides no such filter, so looking up a few keys would scan the whole table.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys are collected as buckets of 2 ** _RUN_BITS consecutive values. With more than _MAX_RUNS
# buckets there is little data left to skip.
_RUN_BITS = 10
_MAX_RUNS = 10_000
_MAX_RANGES = 128

Range = tuple[int, int]


def prefilter_by_key_ranges(
    df: DataFrame, columns: Sequence[str], keys: DataFrame
) -> DataFrame:
    """Filter to a superset of the rows where any of ``columns`` matches an integer in ``keys``.

    False positives may remain, so an exact join must follow. The better the table is clustered by
    these columns, the less data is read. ``keys`` must have a single column. Only a bounded number
    of key buckets is collected to the driver; beyond that limit, ``df`` is returned unfiltered.
    """
    (key_col,) = keys.columns
    buckets = (
        keys.dropna()
        .select(F.shiftright(key_col, _RUN_BITS))
        .distinct()
        .take(_MAX_RUNS + 1)
    )
    if len(buckets) > _MAX_RUNS:
        return df
    ranges = [
        (first << _RUN_BITS, ((last + 1) << _RUN_BITS) - 1)
        for first, last in covering_ranges(
            (bucket for (bucket,) in buckets), _MAX_RANGES
        )
    ]
    if not ranges:
        return df.limit(0)
    bounds_sql = f"BETWEEN {ranges[0][0]}L AND {ranges[-1][1]}L"
    predicates = (
        f"(`{name}` {bounds_sql} AND {_range_predicate_sql(name, ranges)})"
        for name in columns
    )
    return df.filter(" OR ".join(predicates))


def covering_ranges(numbers: Iterable[int], max_ranges: int) -> list[Range]:
    """Return the tightest cover of ``numbers`` by at most ``max_ranges`` sorted, closed ranges."""
    values = sorted(set(numbers))
    gaps = sorted((values[i - 1] - values[i], i) for i in range(1, len(values)))
    split_points = sorted(
        i for negated_gap, i in gaps[: max_ranges - 1] if negated_gap < -1
    )
    segments = zip([0, *split_points], [*split_points, len(values)])
    return [(values[start], values[end - 1]) for start, end in segments if start < end]


def _range_predicate_sql(column: str, ranges: Sequence[Range]) -> str:
    """Build a SQL predicate nested as a binary search, so each row needs few comparisons."""
    if len(ranges) == 1:
        return "true"
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    lower_sql = (
        f"`{column}` <= {lower[-1][1]}L AND {_range_predicate_sql(column, lower)}"
    )
    upper_sql = (
        f"`{column}` >= {upper[0][0]}L AND {_range_predicate_sql(column, upper)}"
    )
    return f"({lower_sql} OR {upper_sql})"
