"""Test substring deduplication and greedy factoring against a brute-force index of all windows."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymesh.llm.block_index import find_source_blocks
from tallymesh.llm.factoring import find_copied_spans, greedy_factors
from tallymesh.llm.substrings import dedup_substrings
from tallymesh.llm.texts import Words
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    create_documents_df,
    generate_text,
)
from tests.support.rows import assert_same_rows, create_df

letters = st.text("abc", max_size=40)


def brute_force(rows, size):
    def iter_windows(words):
        return enumerate(
            tuple(words[i : i + size]) for i in range(len(words) - size + 1)
        )

    rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, words in rows:
        for start, window in iter_windows(words) if doc_id is not None else ():
            first_seen[window] = min(
                first_seen.get(window, (doc_id, start)), (doc_id, start)
            )
    for doc_id, words in rows:
        removed = set()
        for start, window in iter_windows(words) if doc_id is not None else ():
            if first_seen[window] < (doc_id, start):
                removed.update(range(start, start + size))
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def run_deduplication(spark, rows, *args):
    result = dedup_substrings(create_documents_df(spark, rows), *args)
    result_rows = collect_and_check_passthrough(
        result, "doc_id", "n_words", "n_removed", "kept_text"
    )
    return [(*counts, text.encode().split()) for *counts, text in result_rows]


@given(letters, letters)
def test_factors_are_leftmost_longest_matches(text, source):
    factors = list(
        greedy_factors(len(text), lambda start, end: text[start:end] in source)
    )
    assert "".join(text[start:end] for start, end in factors) == text
    for start, end in factors:
        assert end - start == 1 or text[start:end] in source
        assert end == len(text) or text[start : end + 1] not in source


@settings(max_examples=600)
@given(
    letters,
    letters,
    st.integers(1, 6),
    st.sampled_from(["elsewhere", "same place", "itself"]),
)
def test_copied_spans_cover_exactly_the_duplicate_windows(text, source, size, relation):
    source = text if relation == "itself" else source
    same_position = relation != "elsewhere"
    expected = set()
    for start in range(len(text) - size + 1):
        if (
            0
            <= source.find(text[start : start + size])
            < (start if same_position else len(source))
        ):
            expected.update(range(start, start + size))
    spans = find_copied_spans(
        " ".join(text).encode(), " ".join(source).encode(), size, same_position
    )
    assert {word for span in spans for word in range(*span)} == expected


@pytest.mark.parametrize(("size", "block_words"), [(6, 4), (7, 256)])
def test_removes_random_duplicates_across_blocks_and_chunks(cramped, size, block_words):
    rng = random.Random(size)
    rows = [
        (rng.randrange(-40, 40), generate_text(rng, rng.randrange(90), 4))
        for _ in range(50)
    ]
    assert_same_rows(
        run_deduplication(cramped, rows, size, block_words), brute_force(rows, size)
    )


def test_handles_shared_passages_duplicates_edge_cases_and_long_text(spark):
    rng = random.Random(5)
    passage = generate_text(rng, 700).split()
    long_text = generate_text(rng, 80_000)

    def sample_excerpt():
        start = rng.randrange(600)
        length = rng.choice([19, 20, 21, 300])
        return rng.choice([" ", "\n\t"]).join(passage[start : start + length])

    rows = [
        (
            i,
            f"{generate_text(rng, 30)} {sample_excerpt()} {generate_text(rng, 5)} {sample_excerpt()}",
        )
        for i in range(60)
    ]
    rows += [
        (100, f"{long_text} {long_text[-2000:]}"),
        (101, "again " * 3000),
        (None, rows[0][1]),
    ]
    rows += [*EDGE_CASE_ROWS, *[(102, generate_text(rng, 40))] * 2]
    assert_same_rows(run_deduplication(spark, rows), brute_force(rows, 20))


def test_spans_use_code_point_offsets_and_preserve_surrounding_whitespace(spark):
    result = dedup_substrings(
        create_documents_df(spark, [(1, "a b c"), (2, "🙂\ta  b c\n\nend")]), 3
    )
    assert collect_and_check_passthrough(
        result.filter("doc_id = 2"), "removed_spans", "kept_text"
    ) == [([(2, 8)], "🙂\t\n\nend")]


def test_identical_documents_yield_one_pair_per_duplicate(spark):
    text = generate_text(random.Random(6), 50)
    docs = create_df(spark, DOCS_SCHEMA, [(i, text) for i in range(500)]).repartition(5)
    assert find_source_blocks(docs, 20, 256).count() == 499


@pytest.mark.parametrize("n_partitions", [1, 2])
def test_finds_duplicate_despite_hash_collision_with_earlier_window(
    spark, n_partitions
):
    # These two words were constructed to produce a hash collision.
    first = "a" * 24 + "^ɖk魺;" + "a" * 8 + ";ߜ:駔E"
    second = "a" * 24 + "k\x1e$\x0e\x01B\x1d)" + "a" * 8 + "\x0e\x08._\x01H3W"
    suffix = generate_text(random.Random(1), 19)
    rows = [(i, f"{word} {suffix}") for i, word in enumerate([first, second, second])]
    result = dedup_substrings(
        create_df(spark, DOCS_SCHEMA, rows).repartition(n_partitions)
    )
    assert_same_rows(result.select("doc_id", "n_removed"), [(0, 0), (1, 0), (2, 20)])


def test_results_are_unchanged_with_four_bit_hash(spark, monkeypatch):
    def truncate_hashes(words, size, original_windows=Words.windows):
        starts, hashes = original_windows(words, size)
        return starts, hashes & np.uint64(0xF << 40)

    monkeypatch.setattr(Words, "windows", truncate_hashes)
    rng = random.Random(9)
    rows = [
        (rng.randrange(25), generate_text(rng, rng.randrange(700), 5))
        for _ in range(20)
    ]
    assert_same_rows(run_deduplication(spark, rows, 7, 300), brute_force(rows, 7))
