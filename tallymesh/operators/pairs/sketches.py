"""Approximate IP pair statistics computed from bounded-size sketches."""

import math
from collections.abc import Iterator
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymesh.operators.pairs.activity import timed_pairs
from tallymesh.operators.pairs.counts import PAIR_KEYS, valid_pairs
from tallymesh.plans.running import with_total_to_date
from tallymesh.plans.scratch import measure
from tallymesh.plans.tasks import shipped

# A Theta sketch keeps the 2^14 smallest hashes: at most 128 KiB, with a standard error of 0.8%.
SKETCH_BITS = 14


def daily_pair_sketches(flows: DataFrame) -> DataFrame:
    """Return the exact row count ``n`` and a mergeable ``sketch`` of distinct pairs per ``day``."""
    return (
        timed_pairs(flows)
        .groupBy(F.col("started_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.theta_sketch_agg(F.concat_ws(" ", *PAIR_KEYS), SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )


def distinct_pairs_to_date(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct pair counts from the daily sketches."""
    return with_total_to_date(
        sketches, "day", "sketch", _union_sketches, "to_date"
    ).select(
        "day",
        "n",
        F.theta_sketch_estimate("sketch").alias("pairs_day"),
        F.theta_sketch_estimate("to_date").alias("pairs_to_date"),
    )


def distinct_pairs_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge daily sketches into a row count and distinct pair estimate for an inclusive range."""
    return sketches.filter(F.col("day").between(start_date, end_date)).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.theta_sketch_estimate(_union_sketches("sketch")).alias("pairs"),
    )


def _union_sketches(sketch: str) -> Column:
    return F.theta_union_agg(sketch, SKETCH_BITS)


def approx_heavy_pairs(flows: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the heavy hitters: all pairs that account for at least ``min_share`` of the rows.

    Pairs below ``0.75 * min_share`` are never returned. Each task builds a Misra-Gries summary of
    ``4 / min_share`` counters, and only the summaries are shuffled. ``n_estimate`` never
    overcounts, and undercounts by at most ``n_all * min_share / 4``.
    """
    summarize = partial(_misra_gries_summary, n_counters=math.ceil(4 / min_share))
    summaries = valid_pairs(flows.select(*PAIR_KEYS)).mapInArrow(
        summarize, "src_ip STRING, dst_ip STRING, n BIGINT"
    )
    estimates, stats = measure(
        summaries.groupBy(*PAIR_KEYS).agg(F.sum("n").alias("n_estimate")),
        n_all=F.sum("n_estimate"),
    )
    n_all = stats.n_all or 0
    return estimates.filter(
        F.col("src_ip").isNotNull() & (F.col("n_estimate") >= 0.75 * min_share * n_all)
    ).withColumn("n_all", F.lit(n_all).cast("long"))


@shipped
def _misra_gries_summary(
    batches: Iterator[pa.RecordBatch], n_counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's Misra-Gries counters, then a null pair with the residual row count."""
    schema = pa.schema({"src_ip": pa.string(), "dst_ip": pa.string(), "n": pa.int64()})
    counters, n_rows = schema.empty_table(), 0
    for batch in batches:
        n_rows += batch.num_rows
        increments = pa.table(
            [*batch.columns, np.ones(batch.num_rows, np.int64)], schema=schema
        )
        counters = (
            pa.concat_tables([counters, increments])
            .group_by(["src_ip", "dst_ip"], use_threads=False)
            .aggregate([("n", "sum")])
            .rename_columns(schema.names)
        )
        if counters.num_rows > n_counters:
            counts = counters["n"].to_numpy()
            counts = counts - np.partition(counts, -n_counters - 1)[-n_counters - 1]
            counters = counters.set_column(2, "n", pa.array(counts)).filter(counts > 0)
    yield from counters.to_batches()
    residual_count = n_rows - pc.sum(counters["n"], min_count=0).as_py()
    yield pa.record_batch([[None], [None], [residual_count]], schema=schema)
