"""Tests for the query plan helpers: correctness, skew handling and scratch table cleanup."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymesh import settings
from tallymesh.plans import scratch
from tallymesh.plans.joins import (
    HotKeys,
    broadcast_if_small,
    join_in_blocks,
    split_by_group_size,
)
from tallymesh.plans.running import with_running_total, with_total_to_date
from tallymesh.queries.catalog import all_queries
from tests.support.rows import assert_same_rows, to_tuples
from tests.support.sessions import LOW_LIMITS_CONFIG, data_dir, session_with_config


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [n for _, n in to_tuples(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def wide(spark):
    return session_with_config(
        spark, {**LOW_LIMITS_CONFIG, "spark.sql.shuffle.partitions": "16"}
    )


@pytest.fixture
def skewed(wide):
    """Return 3,000 rows, two thirds of which have a null key."""
    return wide.range(3000, numPartitions=30).selectExpr(
        "if(id % 3 = 0, id, NULL) AS key", "id"
    )


def test_hot_key_join_is_spread_across_partitions(skewed):
    counts = skewed.groupBy("key").count()
    joined = HotKeys.from_sample(skewed, ["key"]).join(
        skewed, counts, ["key"], null_safe=True
    )
    assert_same_rows(
        joined, skewed.withColumn("n", F.count("*").over(Window.partitionBy("key")))
    )
    assert max_partition_share(joined) < 0.2


def test_join_is_not_salted_without_hot_keys(skewed):
    hot_keys = HotKeys.from_sample(skewed, ["id"])
    assert not hot_keys and "_salt" not in get_executed_plan(
        hot_keys.join(skewed, skewed.select("id"), ["id"])
    )


def test_groups_are_split_by_size(skewed):
    small_groups, large_groups = split_by_group_size(skewed, ["key"])
    assert_same_rows(small_groups, skewed.dropna())
    assert_same_rows(large_groups, skewed.filter("key IS NULL"))


def test_block_join_spreads_large_group_across_partitions(wide):
    left = wide.range(120).selectExpr("if(id < 100, 0, id) AS key", "id AS x")
    right = left.withColumnRenamed("x", "y")
    joined = join_in_blocks(left, right, ["key"])
    assert_same_rows(joined, left.join(right, "key"))
    assert max_partition_share(joined) < 0.2


def test_running_total_spreads_large_group_across_partitions(skewed):
    totals = with_running_total(skewed, ["key"], [F.desc("id")], "id", "total")
    window = Window.partitionBy("key").orderBy(F.desc("id"))
    assert_same_rows(totals, skewed.withColumn("total", F.sum("id").over(window)))
    assert max_partition_share(totals.filter("total >= 0")) < 0.3


def test_totals_to_date_accumulate_across_years(spark):
    days = spark.range(12).selectExpr(
        "date_add(DATE '2020-12-30', int(id * id * 20)) AS day", "id"
    )
    totals = with_total_to_date(days, "day", "id", F.sum, "total")
    assert_same_rows(
        totals.select("id", "total"), [(i, i * (i + 1) // 2) for i in range(12)]
    )


@pytest.mark.parametrize(("limit", "expected"), [("10000", True), ("100", False)])
def test_lookup_is_broadcast_only_below_size_limit(spark, limit, expected):
    session = session_with_config(
        spark, {**LOW_LIMITS_CONFIG, settings.BROADCAST_BYTES: limit}
    )
    joined = session.range(1000).join(broadcast_if_small(session.range(100)), "id")
    assert ("BroadcastHashJoin" in get_executed_plan(joined)) == expected


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_file_paths(table):
        return [Path(urlparse(uri).path) for uri in table.inputFiles()]

    outer_paths = get_file_paths(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        inner_paths = get_file_paths(scratch.materialize(spark.range(3)))
        assert all(path.exists() for path in inner_paths)
    assert not any(path.exists() for path in inner_paths) and all(
        path.exists() for path in outer_paths
    )
    assert outer_paths[0].is_relative_to(urlparse(scratch.shared_root(spark)).path)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.shared_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("name", "n_shuffles", "columns"),
    [
        ("mean_global", 1, "n_bytes"),
        ("mean_by_key", 1, "probe_id,metric,val"),
        ("mean_with_spread", 1, "probe_id,metric,val"),
        ("ip_pair_stats", 1, "src_ip,dst_ip,n_bytes"),
        ("ip_pair_count_undirected", 1, "src_ip,dst_ip"),
        ("ip_address_profile", 2, "src_ip,dst_ip"),
        ("ip_prefix_pair_rollup", 2, "src_ip,dst_ip"),
        ("mean_time_rollup", 2, "metric,measured_at,val"),
        ("log_quality_report", 2, "file_name,line"),
    ],
)
def test_aggregations_use_single_pruned_scan_and_partial_aggregation(
    spark, name, n_shuffles, columns
):
    plan = re.sub(
        r"#\d+L?",
        "",
        get_executed_plan(all_queries()[name](spark, data_dir("sf0.001"))),
    )
    assert re.findall(r"FileScan parquet \[(.*?)\]", plan) == [columns]
    assert plan.count("Exchange") == n_shuffles
    assert "partial_" in plan.rpartition("Exchange")[2] and "Python" not in plan


def test_top_peers_limit_is_applied_before_shuffle(spark):
    plan = get_executed_plan(
        all_queries()["top_peers_per_source"](spark, data_dir("sf0.001"))
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_release_deletes_scratch_table_but_ignores_source_and_derived_dataframes(
    spark, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    scratch_df = scratch.materialize(source_df)
    table_dir = Path(urlparse(scratch_df.inputFiles()[0]).path).parent
    scratch.release(source_df, scratch_df.select("*"))
    assert source_df.count() == scratch_df.count() == 3
    scratch.release(scratch_df)
    assert not table_dir.exists()
