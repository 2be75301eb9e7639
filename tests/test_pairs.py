"""Tests for IP pair operators: options, edge cases and inputs that exceed sketch capacity."""

import itertools
import math
import random
import statistics

import pytest

from tallymesh.operators.pairs import activity, counts, similarity, sketches, zones
from tallymesh.operators.pairs.attribution import log_user_attribution
from tests.support.rows import assert_same_rows, timestamp_at, create_df, to_tuples
from tests.support.shuffles import planned_shuffles

A, B = "10.0.0.2", "10.0.0.10"


def ip_address_sql(offset_expr: str) -> str:
    """Return a SQL expression for the IP address at the given offset within 10.0.0.0/8."""
    return f"concat_ws('.', 10, ({offset_expr}) >> 16, ({offset_expr}) >> 8 & 255, ({offset_expr}) & 255)"


def test_default_route_is_the_fallback_zone(spark):
    subnets = create_df(
        spark, "subnets", [("0.0.0.0/0", "world"), ("10.0.0.8/29", None)]
    )
    flows = create_df(
        spark, "flows", [{"src_ip": "255.0.0.1", "dst_ip": B, "n_bytes": 4}]
    )
    assert_same_rows(
        zones.zone_traffic_matrix(flows, subnets), [("world", None, 1, 1, 4.0)]
    )


def test_constant_interval_has_zero_variation(spark):
    starts = [timestamp_at(microseconds=i * 86_400_000_007) for i in range(12)]
    flows = create_df(
        spark,
        "flows",
        [(i, start, start, None, A, B) for i, start in enumerate(starts)],
    )
    assert to_tuples(activity.ip_pair_mean_gap(flows)) == [
        (A, B, 11, 86_400.000007, 0.0)
    ]


def test_mean_gap_without_skew_uses_one_shuffle_of_numeric_columns(spark):
    flows = create_df(
        spark,
        "flows",
        [(i, timestamp_at(seconds=i), timestamp_at(), None, A, B) for i in range(12)],
    )
    [shuffle] = planned_shuffles(activity.ip_pair_mean_gap(flows))
    assert shuffle == "struct<src_ip:bigint,dst_ip:bigint,at:bigint>"


def test_mean_gap_matches_with_and_without_skew_handling_on_dirty_data(spark, cramped):
    min_ip, max_ip = "0.0.0.0", "255.255.255.255"
    seconds = {(min_ip, max_ip): [-2e9, 0, 1, 61], (B, B): [0, 7]}
    seconds[A, B] = [i * i / 8 for i in range(200)]
    starts = [
        (timestamp_at(seconds=s), *pair)
        for pair, offsets in seconds.items()
        for s in offsets
    ] * 2
    starts += [(timestamp_at(), B, A), (None, A, B)] * 100
    starts += [
        (timestamp_at(hours=i), *pair)
        for pair in [(None, B), (A, f"0{B}")]
        for i in range(100)
    ]
    rows = [
        (i % 2 or None, start, timestamp_at(), None, *pair)
        for i, (start, *pair) in enumerate(starts)
    ]
    expected = []
    for pair, offsets in seconds.items():
        gaps = [later - earlier for earlier, later in itertools.pairwise(offsets)]
        mean = statistics.mean(gaps)
        expected.append((*pair, len(gaps), float(mean), statistics.pstdev(gaps) / mean))
    unsplit_df, split_df = (
        activity.ip_pair_mean_gap(create_df(s, "flows", rows), 0)
        for s in (spark, cramped)
    )
    assert (len(planned_shuffles(unsplit_df)), len(planned_shuffles(split_df))) == (
        1,
        4,
    )
    assert sorted(to_tuples(unsplit_df)) == sorted(to_tuples(split_df))
    assert_same_rows(unsplit_df, expected)
    assert activity.ip_pair_mean_gap(create_df(spark, "flows", [])).isEmpty()


def test_daily_sketches_have_bounded_size_and_support_date_range_queries(spark):
    flows = spark.range(300_000).selectExpr(
        "TIMESTAMP_NTZ '2025-03-03' + make_dt_interval(int(id div 100000)) AS started_at",
        f"'{A}' AS src_ip",
        f"{ip_address_sql('id - id div 100000 * 50000')} AS dst_ip",
    )
    daily = spark.createDataFrame(sketches.daily_pair_sketches(flows).toArrow())
    assert all(
        len(row.sketch) <= 8 * 2**sketches.SKETCH_BITS + 64 for row in daily.collect()
    )
    estimates = sorted(to_tuples(sketches.distinct_pairs_to_date(daily)))
    assert [row[3] for row in estimates] == pytest.approx(
        [100_000, 150_000, 200_000], rel=0.03
    )
    last_two_days = sketches.distinct_pairs_between(
        daily, timestamp_at(days=1).date(), timestamp_at(days=2).date()
    )
    assert to_tuples(last_two_days) == [(200_000, pytest.approx(150_000, rel=0.03))]


def test_heavy_hitters_are_found_when_pairs_far_outnumber_counters(spark):
    heavy_offset = "CASE WHEN id % 3 = 1 THEN 0 WHEN id % 999 = 0 THEN 1 WHEN id % 2100 = 2 THEN 2 END"
    flows = spark.range(200_000, numPartitions=2).selectExpr(
        f"'{A}' AS src_ip",
        f"{ip_address_sql(f'coalesce({heavy_offset}, id + 3)')} AS dst_ip",
    )
    result = sketches.approx_heavy_pairs(flows).select("dst_ip", "n_estimate")
    assert dict(to_tuples(result)) == pytest.approx(
        {"10.0.0.0": 66_667, "10.0.0.1": 201}, abs=50
    )


def test_large_destination_sets_use_exact_similarity_and_same_threshold(spark):
    dst_ranges = {
        "1.0.0.1": (0, 20_000),
        "1.0.0.2": (5_000, 25_000),
        "1.0.0.3": (14_000, 40_000),
    }
    dst_ranges["1.0.0.4"] = (20_600, 46_600)
    flows = create_df(
        spark, "src_ip STRING, span ARRAY<INT>", dst_ranges.items()
    ).selectExpr("src_ip", "explode(sequence(span[0], span[1] - 1)) AS id")
    result = similarity.approx_similar_sources(
        flows.selectExpr("*", f"{ip_address_sql('id')} AS dst_ip")
    )
    assert to_tuples(result) == [("1.0.0.1", "1.0.0.2", 0.6)]


def test_unshared_destinations_cause_no_false_negatives(spark):
    # Each pair of sources shares six destinations; the second source has four more unique to it.
    flows = spark.range(16 * 5000).selectExpr(
        f"{ip_address_sql('id div 16 * 2 + int(id % 16 >= 6)')} AS src_ip",
        f"{ip_address_sql('id div 16 * 10 + if(id % 16 < 6, id % 16, id % 16 - 6)')} AS dst_ip",
    )
    expected = spark.range(5000).selectExpr(
        ip_address_sql("2 * id"), ip_address_sql("2 * id + 1"), "0.6D"
    )
    assert_same_rows(similarity.approx_similar_sources(flows), expected)


@pytest.mark.parametrize(
    "threshold, min_targets", [(0.6, 5), (0.3, 1), (0.9, 1), (1.0, 1)]
)
def test_similar_sources_match_brute_force_across_set_sizes(
    spark, threshold, min_targets
):
    rng, dst_sets = random.Random(0), {}
    for group, size in enumerate([*range(1, 21), 26, 27, 32, 40, 53, 64, 70, 110]):
        pool = rng.sample(range(256), size)
        for member in range(20):
            dst_sets[f"10.1.{group}.{member}"] = set(
                rng.sample(pool, rng.randint(size // 3, size))
            )
    contacts = [
        (src, f"10.0.0.{dst}") for src, targets in dst_sets.items() for dst in targets
    ]
    flows = create_df(spark, "src_ip STRING, dst_ip STRING", contacts)
    pairs = itertools.combinations(
        (src for src in dst_sets if len(dst_sets[src]) >= min_targets), 2
    )
    scored = (
        (a, b, len(dst_sets[a] & dst_sets[b]) / len(dst_sets[a] | dst_sets[b]))
        for a, b in pairs
    )
    result = similarity.approx_similar_sources(flows, threshold, min_targets)
    assert_same_rows(result, [row for row in scored if row[2] >= threshold])


@pytest.mark.parametrize(
    "destination",
    ["pmod(hash(id), 100)", "if(id % 12 < 5, id % 12, id)", "id % 12"],
    ids=["pool", "servers", "fleet"],
)
def test_popular_destinations_generate_few_candidate_pairs(
    spark, monkeypatch, destination
):
    flows = spark.range(12 * 2000).selectExpr(
        f"{ip_address_sql('id div 12')} AS src_ip",
        f"{ip_address_sql(destination)} AS dst_ip",
    )
    captured, original = [], similarity._candidates
    monkeypatch.setattr(
        similarity,
        "_candidates",
        lambda *args: captured.append(original(*args)) or captured[0],
    )
    similarity.approx_similar_sources(flows)
    assert captured[0].count() < 0.005 * math.comb(2000, 2)


def test_user_attribution_forward_fills_across_partitions_for_hot_ip(cramped):
    lines = [
        (
            i,
            "log",
            timestamp_at(),
            f"{A} {B} 1 {timestamp_at(seconds=i // 2).isoformat()}",
        )
        for i in range(3000)
    ]
    events = [
        (1, timestamp_at(seconds=5), 7, A),
        (2, timestamp_at(seconds=5), 6, A),
        (3, timestamp_at(seconds=9), None, A),
    ]
    events += [
        (4, None, 9, A),
        (5, timestamp_at(), 9, B),
        (6, timestamp_at(seconds=1490.5), 5, A),
    ]
    flows = [
        (flow_id, start, timestamp_at(), user, src)
        for flow_id, start, user, src in events * 2
    ]
    result = log_user_attribution(
        create_df(cramped, "log_lines", lines), create_df(cramped, "flows", flows)
    )
    expected_users = [None] * 10 + [6] * 2972 + [5] * 18
    assert_same_rows(result.select("line_id", "user_id"), enumerate(expected_users))
