"""Test benchmark decontamination against a brute-force search in plain Python."""

import random
import re
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tallymesh import settings
from tallymesh.llm import decontamination
from tallymesh.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tallymesh.llm.texts import Texts, Words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    collect_and_check_passthrough,
    create_documents_df,
    plan,
    generate_text,
)
from tests.support.rows import assert_same_rows, create_df
from tests.support.scratch import scratch_writes
from tests.support.sessions import session_with_config

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
COLUMNS = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"


def tokenize_words(text):
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
    )


def brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize_words(text):
            for start in range(max(len(words) - 12, 1)):
                ngram_index[words[start : start + 13]].add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids)
        ), contaminated


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_hits_match_brute_force_with_and_without_broadcast(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(3)
    shared_text = generate_text(rng, 15)
    items = [
        (i, generate_text(rng, n))
        for i, n in enumerate([1, 2, 5, 12, 13, 14, 30, 60, 60], 5)
    ]
    items += [
        (20, shared_text),
        (100, f"{shared_text} more"),
        (20, shared_text),
        (None, "WITHOUT an-id"),
    ]
    items += [(30, None), (31, ""), (32, "?!"), (33, "日本語")]

    def sample_excerpt():
        words = rng.choice(items[:12])[1].split()
        return rng.choice([" ", ", ", "_\n"]).join(
            words[rng.randrange(3) : rng.randrange(70)]
        )

    rows = [
        (
            i,
            f"{generate_text(rng, rng.randrange(300))} {sample_excerpt()} {sample_excerpt()}",
        )
        for i in range(120)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (200, f"{generate_text(rng, 90_000)} {shared_text.upper()} {shared_text}"),
    ]
    result = find_contamination(
        create_documents_df(spark, rows), create_df(spark, ITEMS_SCHEMA, items)
    )
    assert_same_rows(
        collect_and_check_passthrough(result, *COLUMNS), brute_force(rows, items)
    )


def test_corpus_is_not_materialized_when_benchmark_far_exceeds_broadcast_limit(spark):
    rng = random.Random(4)
    items = [(i, generate_text(rng, 40)) for i in range(100)] + [
        (100, "red fox"),
        (101, "fox den"),
    ]
    rows = [(i, generate_text(rng, 300)) for i in range(100)] + [
        (100, "🙂 Red, fox den! red fox é fox den")
    ]
    rows += [
        (200 + i, f"é {text[30:]} {generate_text(rng, 200)} {text}")
        for i, text in items[:5]
    ]

    def collect_hits(session):
        result = find_contamination(
            create_documents_df(session, rows), create_df(session, ITEMS_SCHEMA, items)
        )
        return collect_and_check_passthrough(result, *COLUMNS, "hit_spans")

    with scratch_writes() as tables:
        join_hits = collect_hits(
            session_with_config(spark, {settings.BROADCAST_BYTES: "8192"})
        )
    assert_same_rows([row[:-1] for row in join_hits], brute_force(rows, items))
    assert_same_rows(join_hits, collect_hits(spark))
    assert [table.n_rows for table in tables if "text" in table.columns] == [len(items)]
    assert all(table.n_rows < 1000 for table in tables if "document" in table.columns)


def test_drops_documents_with_at_least_five_percent_contaminated_words(spark):
    rows = [(1, "bad " + "ok " * 19), (2, "bad " + "ok " * 20), (3, None)]
    clean_df = drop_contaminated(
        create_documents_df(spark, rows), create_df(spark, ITEMS_SCHEMA, [(1, "bad")])
    )
    assert plan(clean_df).count("ArrowEvalPython") == 1
    assert_same_rows(
        collect_and_check_passthrough(clean_df, "doc_id", "text"), rows[1:]
    )


def test_span_removal_uses_code_point_offsets(spark):
    rows = [(1, "🙂 é Red, fox! end red fox"), (2, "red"), (3, "fox"), (4, None)]
    result = remove_contaminated_spans(
        create_documents_df(spark, rows),
        create_df(spark, ITEMS_SCHEMA, [(1, "red fox")]),
    )
    assert_same_rows(
        collect_and_check_passthrough(result, "doc_id", "text"),
        [(1, "🙂 é ! end "), *rows[1:]],
    )


def test_empty_benchmark_produces_no_hits(spark):
    result = find_contamination(
        create_documents_df(spark, [(1, "a b")]), create_df(spark, ITEMS_SCHEMA, [])
    )
    assert collect_and_check_passthrough(result, *COLUMNS) == [(1, 2, 0, [], False)]


def test_hits_are_verified_even_if_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", property(lambda words: np.zeros(len(words), np.uint64))
    )
    items = pa.table({"item_id": ["1", "2", "3"], "text": [b"a b", b"c d", b"a b"]})
    fake_broadcast = SimpleNamespace(value=decontamination._index(items, 13))
    hits = decontamination._scan(fake_broadcast, Texts.of(pa.array(["x a b", "b c"])))
    assert hits.field("item_ids").to_pylist() == [["1", "3"], []]
