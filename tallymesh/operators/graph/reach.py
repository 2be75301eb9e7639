"""Temporal reachability over time-respecting paths of contacts.

An *arrival* at a vertex is a time and a hop count. It is dominated, and dropped, if another arrival
is no later and has no more hops. Contacts are range-partitioned into time slices. Each iteration
sends the frontier of new arrivals to the slices in which their vertex has later contacts, and one
task scans each slice in time order. A scan follows a path for any number of hops, so a path costs
one iteration per slice it crosses. An iteration shuffles only the active slices and writes only
new arrivals.
"""

import itertools
import logging
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tallymesh import settings
from tallymesh.plans.joins import broadcast_or_salted_join
from tallymesh.plans.scratch import materialize, measure, release
from tallymesh.plans.tasks import shipped

_MIN_SLICES = 4

_log = logging.getLogger(__name__)


def earliest_arrivals(contacts: DataFrame) -> DataFrame:
    """Return the earliest ``arrival`` and the minimum ``hops`` for each reachable ``id``.

    ``contacts`` has non-null ``src, dst, time`` columns, and ``is_start`` marks where a path may
    begin. Each subsequent contact must start at the previous one's destination, at a strictly later
    time. The shortest path to a vertex need not be the earliest. Duplicate rows have no effect.
    """
    contacts, contact_stats = measure(
        contacts.select("src", "dst", "time", "is_start"), n=F.count("*")
    )
    slice_rows = min(
        settings.rows_per_task(contacts.sparkSession),
        contact_stats.n // _MIN_SLICES + 1,
    )
    starts = contacts.filter("is_start").selectExpr(
        "dst AS id", "time AS arrival", "1 AS hops"
    )
    frontier, frontier_stats = _non_dominated_arrivals(starts, starts.limit(0))
    known, n_known = [frontier], frontier_stats.n
    for iteration in itertools.count(1):
        if not frontier_stats.n:
            break
        if iteration.bit_count() == 1 and iteration != 2:
            if len(known) > 1:
                superseded = known[:-1]
                known = [materialize(reduce(DataFrame.union, known))]
                release(*superseded)
            settled = known[0].filter(F.col("hops") <= frontier_stats.fewest + 1)
            contacts = _prune_and_slice_contacts(contacts, settled, n_known, slice_rows)
        entries, entry_stats = measure(
            broadcast_or_salted_join(
                contacts,
                frontier.withColumnRenamed("id", "src"),
                frontier_stats.n,
                ["src"],
            )
            .filter("time > arrival")
            .selectExpr("slice", "src", "src AS dst", "arrival AS time", "hops")
            .distinct(),
            n=F.count("*"),
        )
        _log.info(
            "Pass %d enters slices with %d of %d arrivals",
            iteration,
            entry_stats.n,
            frontier_stats.n,
        )
        if not entry_stats.n:
            break
        # Safe to broadcast: there are only as many slice ids as tasks in a stage.
        active_contacts = contacts.join(
            F.broadcast(entries.select("slice").distinct()), "slice", "semi"
        )
        events = active_contacts.withColumn("hops", F.lit(0)).unionByName(entries)
        candidates = events.groupBy("slice").applyInArrow(_scan_slice, frontier.schema)
        frontier, frontier_stats = _non_dominated_arrivals(
            candidates, reduce(DataFrame.union, known)
        )
        release(entries)
        known.append(frontier)
        n_known += frontier_stats.n
    release(contacts)
    arrivals = reduce(DataFrame.union, known).groupBy("id")
    return arrivals.agg(F.min("arrival").alias("arrival"), F.min("hops").alias("hops"))


def _non_dominated_arrivals(
    candidates: DataFrame, known: DataFrame
) -> tuple[DataFrame, Row]:
    """Return the non-dominated candidates, with their count ``n`` and minimum hops ``fewest``."""
    combined = candidates.unionByName(
        known.withColumn("known", F.col("arrival")), allowMissingColumns=True
    )
    fewer_hops_window = (
        Window.partitionBy("id")
        .orderBy("hops")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return measure(
        combined.groupBy("id", "hops")
        .agg(F.min("arrival").alias("arrival"), F.min("known").alias("known"))
        .withColumn(
            "to_beat", F.least("known", F.min("arrival").over(fewer_hops_window))
        )
        .filter("to_beat IS NULL OR arrival < to_beat")
        .select("id", "arrival", "hops"),
        n=F.count("*"),
        fewest=F.min("hops"),
    )


def _prune_and_slice_contacts(
    contacts: DataFrame, settled: DataFrame, max_settled_rows: int, slice_rows: int
) -> DataFrame:
    """Drop contacts at or after a ``settled`` arrival at their ``dst``, and assign a ``slice``.

    An arrival is settled when no undiscovered path can have fewer hops.
    """
    deadlines = settled.groupBy(F.col("id").alias("dst")).agg(
        F.min("arrival").alias("deadline")
    )
    pruned, stats = measure(
        broadcast_or_salted_join(contacts, deadlines, max_settled_rows, ["dst"], "left")
        .filter("deadline IS NULL OR time < deadline")
        .select("src", "dst", "time"),
        n=F.count("*"),
    )
    # The row id breaks ties, so even duplicate rows with one timestamp can span several slices.
    ordered = pruned.withColumn(
        "row", F.monotonically_increasing_id()
    ).repartitionByRange(max(math.ceil(stats.n / slice_rows), 1), "time", "row")
    sliced = materialize(
        ordered.drop("row").withColumn("slice", F.spark_partition_id())
    )
    release(contacts, pruned)
    return sliced


@shipped
def _scan_slice(events: pa.Table) -> pa.Table:
    """Return the arrivals reachable within a slice from its entries (rows with nonzero hops)."""
    events = events.sort_by("time")
    times = events["time"].to_numpy()
    time_changes = np.append(False, times[1:] != times[:-1]).tolist()
    columns = (events[name].to_numpy().tolist() for name in ("src", "dst", "hops"))
    # Buffer arrivals in `pending` until the time advances, since only later contacts extend them.
    min_hops = {}
    pending = {}
    arrival_rows = []
    arrival_hops = []
    for row, (is_new_time, src, dst, entry_hops) in enumerate(
        zip(time_changes, *columns)
    ):
        if is_new_time and pending:
            min_hops.update(pending)
            pending.clear()
        hops = entry_hops or min_hops.get(src, math.inf) + 1
        if hops < pending.get(dst, min_hops.get(dst, math.inf)):
            pending[dst] = hops
            if not entry_hops:
                arrival_rows.append(row)
                arrival_hops.append(hops)
    reached = events.take(pa.array(arrival_rows, pa.int64()))
    columns = reached["dst"], reached["time"], pa.array(arrival_hops, pa.int32())
    return pa.table(columns, ["id", "arrival", "hops"])
