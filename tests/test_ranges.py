"""Tests that key range prefilters keep all matching rows and prune the rest for small key sets."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tallymesh.plans.ranges import covering_ranges, prefilter_by_key_ranges
from tests.support.rows import timestamp_at, create_df, to_tuples


@given(st.lists(st.integers(-60, 60)), st.integers(1, 6))
def test_ranges_cover_all_values_and_exclude_largest_gaps(values, max_ranges):
    ranges = covering_ranges(values, max_ranges)
    sorted_values = sorted(set(values))
    covered = [n for first, last in ranges for n in range(first, last + 1)]
    gaps = sorted(
        (b - a - 1 for a, b in zip(sorted_values, sorted_values[1:])), reverse=True
    )
    assert (
        len(ranges) <= max_ranges
        and set(values) <= set(covered)
        and covered == sorted(set(covered))
    )
    assert len(covered) == len(sorted_values) + sum(gaps[max_ranges - 1 :])


@pytest.mark.parametrize("n_keys", [0, 1, 5, 700, 11_000])
def test_prefilter_keeps_all_matching_rows_with_extreme_and_null_keys(spark, n_keys):
    rng = Random(n_keys)
    ids = [
        -(2**63),
        2**63 - 1,
        -1,
        0,
        *(rng.getrandbits(64) - 2**63 for _ in range(12_000)),
    ]
    rows = [*zip(ids, reversed(ids)), (None, ids[0]), (None, None)]
    keys = set(ids[:n_keys])
    keys_df = create_df(spark, "id BIGINT", zip([*keys, *keys, None]))
    filtered_rows = to_tuples(
        prefilter_by_key_ranges(
            create_df(spark, "a BIGINT, b BIGINT", rows), ["a", "b"], keys_df
        )
    )
    matching_rows = {row for row in rows if keys.intersection(row)}
    assert matching_rows <= set(filtered_rows) and len(filtered_rows) == len(
        set(filtered_rows)
    )
    assert n_keys > 5 or matching_rows == set(filtered_rows)
