"""Join helpers for skewed data, where one key accounts for a large share of the rows.

Spark's adaptive skew handling splits a join only if both sides come directly from a shuffle, and
it detects skew by input bytes. These helpers cover the other cases using measured key counts, and
fall back to a plain join when there are no hot keys.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymesh import settings
from tallymesh.plans.scratch import materialize, measure

# Caps the size of the broadcast hot key table. Any key beyond the cap has under 1/100,000 of the
# rows and is joined without salting.
MAX_HOT_KEYS = 100_000

# Expected number of sampled rows for a key that is exactly at the per-task row limit.
_SAMPLED_ROWS_PER_TASK = 100


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys with null-safe equality (inner, left, semi or anti)."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def measure_lookup(lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize a lookup table and return it along with whether it fits the broadcast limit."""
    table, stats = measure(
        lookup, n_bytes=F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    return table, (stats.n_bytes or 0) <= settings.broadcast_bytes(lookup.sparkSession)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its measured size fits the limit."""
    table, is_small = measure_lookup(lookup)
    return F.broadcast(table) if is_small else table


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that exceed the per-task row limit, with a salt bucket count for each.

    An instance is falsy if there are no hot keys.
    """

    shares: DataFrame | None = None

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        keys: Sequence[str],
        count_col: str,
        max_count: int | None,
    ) -> "HotKeys":
        """Find the hot keys from per-key row counts whose maximum, ``max_count``, is known."""
        if (max_count or 0) <= settings.rows_per_task(counts.sparkSession):
            return cls()
        return cls(materialize(_hot_key_salt_counts(counts, keys, count_col)))

    @classmethod
    def from_sample(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Estimate hot keys by sampling in one scan. Errors affect balance, never correctness."""
        fraction = min(
            1.0, _SAMPLED_ROWS_PER_TASK / settings.rows_per_task(df.sparkSession)
        )
        sample = df.select(*keys).sample(fraction, seed=0)
        counts = sample.groupBy(*keys).agg((F.count("*") / fraction).alias("_n"))
        salt_counts, stats = measure(
            _hot_key_salt_counts(counts, keys, "_n"), n_keys=F.count("*")
        )
        return cls(salt_counts if stats.n_keys else None)

    def __bool__(self) -> bool:
        return self.shares is not None

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        null_safe: bool = False,
        hint: str | None = None,
    ) -> DataFrame:
        """Join ``df`` to a ``lookup`` with few rows per key, salting the hot keys.

        Lookup rows for a hot key are replicated to each of its salt buckets. A row's salt is
        derived from its input partition rather than its content, so duplicate rows are spread too.
        ``hint`` is a join strategy hint applied to ``lookup``.
        """
        join_keys = list(keys)
        if self:
            n_salts = F.coalesce("_shares", F.lit(1))
            df = self._salted(df, keys, F.spark_partition_id() % n_salts)
            lookup = self._salted(
                lookup, keys, F.explode(F.sequence(F.lit(0), n_salts - 1))
            )
            join_keys.append("_salt")
        lookup = lookup.hint(hint) if hint else lookup
        joined = (
            join_null_safe(df, lookup, join_keys, how)
            if null_safe
            else df.join(lookup, join_keys, how)
        )
        return joined.drop("_salt")

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into (non-hot, hot) rows by key, without a shuffle."""
        if not self:
            return df, df.limit(0)
        hot_hashes = F.broadcast(self.shares)
        is_hot = F.xxhash64(*keys) == F.col("_key_hash")
        return df.join(hot_hashes, is_hot, "anti"), df.join(hot_hashes, is_hot, "semi")

    def _salted(self, df: DataFrame, keys: Sequence[str], salt: Column) -> DataFrame:
        is_hot = F.xxhash64(*keys) == F.col("_key_hash")
        joined = df.join(F.broadcast(self.shares), is_hot, "left")
        return joined.select(*df.columns, salt.alias("_salt"))


def _hot_key_salt_counts(
    counts: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    rows_per_task = settings.rows_per_task(counts.sparkSession)
    # More salt buckets would only replicate more lookup rows without improving the balance.
    max_salts = F.lit(4 * settings.shuffle_partitions(counts.sparkSession))
    return (
        counts.filter(F.col(count_col) > rows_per_task)
        .groupBy(F.xxhash64(*keys).alias("_key_hash"))
        .agg(
            F.least(F.ceil(F.sum(count_col) / rows_per_task), max_salts).alias(
                "_shares"
            )
        )
        .orderBy(F.desc("_shares"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )


def materialize_with_hot_keys(
    summary: DataFrame, keys: Sequence[str], count_col: str
) -> tuple[DataFrame, HotKeys]:
    """Materialize a table with one row per key, and find its hot keys from ``count_col``."""
    table, stats = measure(summary, largest=F.max(count_col))
    return table, HotKeys.from_counts(table, keys, count_col, stats.largest)


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    max_lookup_rows: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a narrow ``lookup``, broadcasting if ``max_lookup_rows`` is small, else salting."""
    if max_lookup_rows <= settings.rows_per_task(df.sparkSession):
        return df.join(F.broadcast(lookup), list(keys), how)
    return HotKeys.from_sample(df, keys).join(df, lookup, keys, how)


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Join each row to its group's summary, using the group size in ``count_col`` to detect skew.

    The join is null-safe.
    """
    summary, hot_keys = materialize_with_hot_keys(summary, keys, count_col)
    return hot_keys.join(df, summary, keys, null_safe=True)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups (``None`` if absent)."""
    is_oversized = F.col("_n") > settings.rows_per_task(df.sparkSession)
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    oversized, hot_keys = materialize_with_hot_keys(
        group_sizes.filter(is_oversized), keys, "_n"
    )
    if not hot_keys:
        return df, None
    return tuple(
        hot_keys.join(df, oversized, keys, how, null_safe=True)
        for how in ("anti", "semi")
    )


def join_in_blocks(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, balancing tasks by output size.

    A key with many rows on both sides has a small input but a huge output. Each such key is split
    into a grid of blocks, and every pair of rows is joined in exactly one block. Both sides are
    read twice, so they should be cheap or materialized. They must share no columns except the keys.
    """
    spark = left.sparkSession
    rows_per_task = settings.rows_per_task(spark)
    block_size = math.isqrt(rows_per_task)
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).unionByName(
        right.select(*keys, F.lit(False).alias("is_left"))
    )
    grid_sizes, stats = measure(
        tagged_keys.groupBy(*keys)
        .agg(
            F.count_if("is_left").alias("n_left"),
            F.count_if(~F.col("is_left")).alias("n_right"),
        )
        .filter(F.col("n_left").cast("double") * F.col("n_right") > rows_per_task)
        .select(
            *keys,
            F.ceil(F.col("n_left") / block_size).alias("_rows"),
            F.ceil(F.col("n_right") / block_size).alias("_columns"),
        ),
        n_keys=F.count("*"),
    )
    join_keys = list(keys)
    if stats.n_keys:
        left = _replicate_across_grid(
            left, grid_sizes, keys, own="_row", every="_column"
        )
        right = _replicate_across_grid(
            right, grid_sizes, keys, own="_column", every="_row"
        )
        join_keys += ["_row", "_column"]
    n_partitions = settings.shuffle_partitions(spark)
    joined = left.repartition(n_partitions, *join_keys).join(
        right.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )
    return joined.drop("_row", "_column")


def _replicate_across_grid(
    df: DataFrame, grid_sizes: DataFrame, keys: Sequence[str], own: str, every: str
) -> DataFrame:
    """Hash each row to one bucket on the ``own`` axis and replicate it along the ``every`` axis."""
    n_buckets, n_replicas = (F.coalesce(f"{axis}s", F.lit(1)) for axis in (own, every))
    return df.join(grid_sizes, list(keys), "left").select(
        *df.columns,
        F.pmod(F.xxhash64(*df.columns), n_buckets).alias(own),
        F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(every),
    )
