"""Running aggregates that avoid sorting an entire group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymesh.functions import ColumnOrName
from tallymesh.plans.joins import join_null_safe
from tallymesh.plans.scratch import materialize


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    weight: ColumnOrName,
    name: str,
    sliced: bool = True,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row.

    ``order`` must be unique within a group. Rows are range-partitioned into evenly sized slices
    regardless of group size, and each slice is offset by the total of the preceding slices.
    Pass ``sliced=False`` to skip this step when every group is known to fit in one task.
    """
    prepared, local_total = _running_aggregate(df, keys, order, F.sum, weight, sliced)
    total = F.coalesce("_carried", F.lit(0)) + local_total if sliced else local_total
    return prepared.withColumn(name, total).drop("_slice", "_carried")


def with_running_maximum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add the running maximum of ``value_col``, ignoring nulls. See :func:`with_running_total`."""
    prepared, local_max = _running_aggregate(
        df, keys, order, F.max, value_col, sliced=True
    )
    return prepared.withColumn(name, F.greatest("_carried", local_max)).drop(
        "_slice", "_carried"
    )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    sliced: bool = True,
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number`` for groups of any size."""
    return with_running_total(df, keys, order, F.lit(1), name, sliced)


def with_total_to_date(
    df: DataFrame,
    time_col: str,
    value_col: str,
    agg_func: Callable[[str], Column],
    name: str,
) -> DataFrame:
    """Add the cumulative ``agg_func`` of ``value_col`` to a table with one row per hour or day.

    The window is partitioned by calendar year and seeded with the totals of earlier years, so
    the work per task does not grow with the length of the history.
    """
    with_year = df.withColumn("_year", F.year(time_col))
    prior_year_totals = (
        with_year.groupBy("_year")
        .agg(agg_func(value_col).alias(value_col))
        .withColumn("_last_year", with_year.agg(F.max("_year")).scalar())
        .filter(F.col("_year") < F.col("_last_year"))
        .select(
            value_col,
            F.explode(F.sequence(F.col("_year") + 1, "_last_year")).alias("_year"),
        )
    )
    year_window = Window.partitionBy("_year").orderBy(F.asc_nulls_first(time_col))
    return (
        with_year.unionByName(prior_year_totals, allowMissingColumns=True)
        .withColumn(name, agg_func(value_col).over(year_window))
        .filter(F.col(time_col).isNotNull())
        .drop("_year")
    )


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    agg_func: Callable[[ColumnOrName], Column],
    value_col: ColumnOrName,
    sliced: bool,
) -> tuple[DataFrame, Column]:
    """Return the rows and an expression for the running aggregate within each slice.

    If ``sliced``, the rows include ``_carried``, the group's aggregate over the preceding slices.
    """

    def accumulate_by(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return agg_func(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if not sliced:
        return df, accumulate_by(*keys)
    slices = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a slice's first group can continue from an earlier slice, so this has at most one row
    # per partition.
    carry_over = (
        slices.groupBy(*keys, "_slice")
        .agg(agg_func(value_col).alias("_own"))
        .select(
            *keys, "_slice", agg_func("_own").over(preceding_slices).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    joined = join_null_safe(slices, F.broadcast(carry_over), [*keys, "_slice"], "left")
    return joined, accumulate_by(*keys, "_slice")
