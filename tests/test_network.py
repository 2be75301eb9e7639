"""Tests for temporal reachability, community detection and pseudonymization on adversarial graphs."""

from collections import Counter, defaultdict
from random import Random

import pytest

from tallymesh.operators.graph.communities import detect_communities
from tallymesh.operators.graph.reach import earliest_arrivals
from tallymesh.operators.pairs.aliases import (
    pseudonymized_pair_counts,
    with_real_addresses,
)
from tests.support.properties import assert_good_communities
from tests.support.rows import assert_same_rows, create_df, to_tuples
from tests.support.scratch import scratch_writes

CONTACTS_SCHEMA = "src BIGINT, dst BIGINT, time BIGINT, is_start BOOLEAN"
LINKS_SCHEMA = "src BIGINT, dst BIGINT, n BIGINT"


def test_earliest_arrival_and_min_hops_are_tracked_independently(spark):
    late_shortcut = [(0, 1, 10, True), (1, 5, 90)]
    early_detour = [(1, 2, 11), (2, 3, 12, False), (3, 4, 13), (4, 5, 14)]
    downstream = [(5, 6, 20), (5, 7, 95), (6, 0, 21), (6, 0, 21)]
    too_early = [(1, 8, 10), (6, 9, 19)]
    contacts = create_df(
        spark, CONTACTS_SCHEMA, late_shortcut + early_detour + downstream + too_early
    )
    expected_detour = [(1, 10, 1), (2, 11, 2), (3, 12, 3), (4, 13, 4)]
    expected_downstream = [(5, 14, 2), (6, 20, 6), (7, 95, 3), (0, 21, 7)]
    assert_same_rows(earliest_arrivals(contacts), expected_detour + expected_downstream)


def test_long_path_takes_few_iterations_and_writes_only_new_arrivals(spark):
    ids = Random(6).sample(range(2**40), 1001)
    path = [(ids[i], ids[i + 1], i, i == 0) for i in range(1000)]
    with scratch_writes() as tables:
        result = earliest_arrivals(create_df(spark, CONTACTS_SCHEMA, path))
    assert_same_rows(result, [(ids[i + 1], i, i + 1) for i in range(1000)])
    assert 4 <= sum({"slice", "hops"} <= set(table.columns) for table in tables) <= 7
    assert sum(table.n_rows for table in tables if "arrival" in table.columns) <= 2000


@pytest.mark.parametrize(("n_vertices", "n_moments"), [(90, 400), (25, 7)])
def test_arrivals_across_many_time_slices_with_ties_and_duplicates(
    cramped, n_vertices, n_moments
):
    rng = Random(n_vertices)
    contacts = [
        (*rng.sample(range(n_vertices), 2), rng.randrange(n_moments), i < 4)
        for i in range(400)
    ]
    contacts += [contacts[9]] * 150
    arrivals = defaultdict(list)
    for src, dst, time, is_start in sorted(contacts, key=lambda contact: contact[2]):
        prior_hops = (
            [0]
            if is_start
            else [hops for arrival, hops in arrivals[src] if arrival < time]
        )
        arrivals[dst] += [(time, min(prior_hops) + 1)] if prior_hops else []
    expected = [
        (vertex, *map(min, zip(*entries)))
        for vertex, entries in arrivals.items()
        if entries
    ]
    assert_same_rows(
        earliest_arrivals(create_df(cramped, CONTACTS_SCHEMA, contacts)), expected
    )


def test_communities_converge_to_same_result_regardless_of_partitioning(spark, cramped):
    rng = Random(3)
    edges = [
        (*rng.sample(range(40), 2), rng.choice([1, 1, 2, 10**10])) for _ in range(90)
    ]
    edges += [(0, leaf, 1) for leaf in range(20, 120)]
    weights = defaultdict(Counter)
    for a, b, weight in edges:
        weights[a][b] += weight
        weights[b][a] += weight
    result = to_tuples(
        detect_communities(create_df(spark, LINKS_SCHEMA, edges), max_restless=0)
    )
    assert_good_communities(result, weights, max_restless=0)
    assert_same_rows(
        detect_communities(
            create_df(cramped, LINKS_SCHEMA, edges[::-1]), max_restless=0
        ),
        result,
    )


def test_pseudonyms_are_independent_of_other_rows_and_key_is_not_in_plan(spark, capsys):
    # Dummy key, used only in this test.
    key = b"not-a-real-key"
    pairs = [("0.0.0.0", "255.255.255.255"), ("0.0.0.1", "128.0.0.0")]
    subset_df, full_df = (
        pseudonymized_pair_counts(
            create_df(spark, "src_ip STRING, dst_ip STRING", rows), key
        )
        for rows in (pairs[:1], pairs)
    )
    assert set(to_tuples(subset_df)) < set(to_tuples(full_df))
    assert_same_rows(
        with_real_addresses(full_df, key).select("src_ip", "dst_ip"), pairs
    )
    full_df.explain("extended")
    plan = capsys.readouterr().out.lower()
    assert key.decode() not in plan and key.hex() not in plan
