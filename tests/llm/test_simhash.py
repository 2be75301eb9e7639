"""Test SimHash grouping against a brute-force pairwise comparison."""

import itertools
import random

import pytest
import xxhash

from tallymesh.llm.simhash import (
    hamming_ball_edges,
    drop_near_duplicates,
    simhash_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    create_documents_df,
    plan,
    generate_text,
)
from tests.support.rows import assert_same_rows, create_df, to_tuples


def to_signed_int64(number):
    return number - (number >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    bit_counts = (sum(h >> bit & 1 for h in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def cluster_by_distance(fingerprints, max_distance):
    pairs = itertools.combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        (pair for pair in pairs if hamming_distance(*pair) <= max_distance),
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    originals = [generate_text(rng, 600) for _ in range(5)]
    rows = [
        (i, f"{rng.choice(originals)} {generate_text(rng, rng.randrange(12))}")
        for i in range(60)
    ]
    rows += [(i, "Many COPIES\tof this") for i in range(100, 300)]
    rows += [
        *EDGE_CASE_ROWS,
        (400, generate_text(rng, 40_000)),
        (None, "many copies of this"),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    clusters = cluster_by_distance(fingerprints, 2)
    ids = [doc_id for doc_id, _ in rows]

    def min_doc_id(fp):
        member_ids = (
            i
            for i, other in zip(ids, fingerprints)
            if other in clusters[fp] and i is not None
        )
        return min(member_ids, default=None)

    assert max(map(len, clusters.values())) > 2
    return (
        rows,
        [(doc_id, fp, min_doc_id(fp)) for doc_id, fp in zip(ids, fingerprints)],
        clusters,
    )


def test_fingerprints_and_groups_match_reference(cramped, corpus):
    rows, expected, _ = corpus
    assert_same_rows(simhash_groups(create_documents_df(cramped, rows)), expected)


def test_deduplication_keeps_one_row_per_group(cramped, corpus):
    rows, expected, clusters = corpus
    result = drop_near_duplicates(create_documents_df(cramped, rows))
    assert (
        plan(result).count("Exchange hashpartitioning") == 2
    ), "Once for texts, once for keys."
    deduplicated = collect_and_check_passthrough(result, "doc_id", "text")
    assert_same_rows(
        [
            (doc_id, min(clusters[reference_simhash(text)]))
            for doc_id, text in deduplicated
        ],
        {(canonical_id, min(clusters[fp])) for _, fp, canonical_id in expected},
    )


@pytest.mark.parametrize("max_distance", range(5))
def test_edges_give_same_components_as_pairwise_comparison(spark, max_distance):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    flip_masks = (
        sum(1 << i for i in rng.sample(range(50, 64), rng.randrange(6)))
        for _ in range(80)
    )
    fingerprints = {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    edges = to_tuples(
        hamming_ball_edges(
            create_df(spark, "fingerprint BIGINT", zip(fingerprints)), max_distance
        )
    )
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    assert find_connected_components(fingerprints, edges) == cluster_by_distance(
        fingerprints, max_distance
    )


def test_rejects_hamming_distance_above_limit(spark):
    with pytest.raises(ValueError, match="distance"):
        hamming_ball_edges(create_df(spark, "fingerprint BIGINT", []), 5)
