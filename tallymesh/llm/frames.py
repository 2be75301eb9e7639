"""DataFrame helpers shared by the corpus operators."""

import itertools
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymesh import settings
from tallymesh.functions.numbers import uniform
from tallymesh.llm.texts import TERM_PATTERN
from tallymesh.plans.joins import HotKeys, measure_lookup
from tallymesh.plans.scratch import materialize, release

WHITESPACE = " \t\n\v\f\r"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column as a string, replacing null with the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def terms() -> Column:
    """Tokenize the ``text`` column into terms with A-Z lowercased, matching ``Texts.as_terms``."""
    lowercased = F.translate(
        F.make_valid_utf8(text_or_empty()), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)


def document_key() -> Column:
    """Return a non-null key that is equal for rows with the same ``doc_id`` and ``text``."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for n in itertools.count() if (name := f"_work{n}") not in existing
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    name = unused_column_name(df)
    struct_df = df.withColumn(name, struct)
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def with_lookup_fields(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_struct: Callable[[Column], Column],
) -> DataFrame:
    """Like :func:`with_struct_fields`, for a struct built from the ``lookup`` value for ``key``.

    ``lookup`` has two columns: a unique key and its value. Unmatched keys get a null value. A
    shuffle hash join builds on ``lookup`` to avoid sorting the much wider rows of ``df``.
    """
    name = unused_column_name(df)
    entries = lookup.toDF("key", "value").select(F.struct("key", "value").alias(name))
    joined = df.join(entries.hint("shuffle_hash"), key == F.col(name)["key"], "left")
    return with_struct_fields(joined, build_struct(F.col(name)["value"])).drop(name)


def with_lookup_column(
    df: DataFrame, name: str, key: Column, lookup: DataFrame
) -> DataFrame:
    """Add the ``lookup`` value for ``key`` as the new column ``name``, using a null-safe left join.

    ``lookup`` has two columns: a unique key and its value. It is broadcast if its measured size is
    small enough. Otherwise a shuffle hash join is used, with hot keys salted to mitigate skew.
    """
    entries, is_small = measure_lookup(lookup.toDF("key", "value"))
    rows = df.select(
        F.struct("*").alias("row"), key.cast(entries.schema[0].dataType).alias("key")
    )
    hot_keys = HotKeys() if is_small else HotKeys.from_sample(rows, ["key"])
    strategy = "broadcast" if is_small else "shuffle_hash"
    joined = hot_keys.join(
        rows, entries, ["key"], "left", null_safe=True, hint=strategy
    )
    return joined.select("row.*", F.col("value").alias(name))


def one_row_per_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Deduplicate ``df`` by ``key``, keeping only the keys in the single-column ``keys_df``.

    Duplicates are dropped before the shuffle, and the semi join reuses that shuffle.
    """
    name = unused_column_name(df)
    # Cast to the exact type of the stored keys, as a cast in the join would cause another shuffle.
    keyed = df.withColumn(name, key.cast(keys_df.schema[0].dataType))
    row_num = unused_column_name(keyed)
    numbered = keyed.withColumn(
        row_num, F.row_number().over(Window.partitionBy(name).orderBy(name))
    )
    return (
        numbered.filter(F.col(row_num) == 1)
        .join(keys_df.toDF(name), name, "semi")
        .drop(name, row_num)
    )


def bounded_sample(
    df: DataFrame, size: int, key: Column | str, *columns: Column
) -> DataFrame:
    """Sample up to ``size`` rows with the lowest ``key`` hashes, independent of partitioning.

    To limit data transfer between tasks, rows that are very unlikely to be selected are filtered
    out first, and the rest are projected to ``columns`` if any are given.
    """
    name = unused_column_name(df)
    fraction = (2 * size + 100) / max(df.count(), 1)
    candidates = df.filter(uniform(key) < fraction).select(
        *(columns or ["*"]), uniform(key).alias(name)
    )
    return candidates.orderBy(name).limit(size).drop(name)


def materialize_and_release(
    df: DataFrame, spent: Sequence[DataFrame] = ()
) -> DataFrame:
    """Materialize ``df``, then release its shuffle files and the superseded tables in ``spent``."""
    with settings.unless_set(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        table = materialize(df)
    release(*spent)
    return table


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Compute the prefix sums of an array in O(n log n), doubling the stride at each step."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(values), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)

    return let(numbers.cast("array<bigint>"), scan)
