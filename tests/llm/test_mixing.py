"""Test targets against iterative redistribution in plain Python, and copy counts against rates."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallymesh.llm.mixing import (
    mix_report,
    mix_sources,
    repetition_rates,
    source_sizes,
    assign_round_robin_weights,
    word_count,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    collect_and_check_passthrough,
    create_documents_df,
    plan,
)
from tests.support.rows import assert_same_rows, create_df, to_tuples

SIZES_SCHEMA = "source STRING, source_size BIGINT"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"
RATES_SCHEMA = f"{SIZES_SCHEMA}, target DOUBLE, rate DOUBLE"


def assign_round_robin(sources, cycle=(5, 2, 1)):
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return {source: cycle[i % len(cycle)] for i, source in enumerate(sorted_sources)}


def brute_force(sizes, weights, share=1, max_repeats=3):
    targets, budget = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while True:
        total_weight = sum(weights[source] for source in uncapped)
        targets |= {
            source: budget * weights[source] / total_weight for source in uncapped
        }
        over_cap = {
            source
            for source in uncapped
            if targets[source] > max_repeats * sizes[source]
        }
        if not over_cap:
            return targets
        targets |= {source: float(max_repeats * sizes[source]) for source in over_cap}
        budget, uncapped = (
            budget - sum(targets[source] for source in over_cap),
            uncapped - over_cap,
        )


@pytest.mark.parametrize(
    ("share", "max_repeats"), [(1, 3), (0.2, 1), (2.4, 2.5), (9, 2)]
)
def test_redistributes_excess_budget_of_capped_sources(cramped, share, max_repeats):
    rng = random.Random(11)
    names = [None, "", "Z", "é", "\uffff", "🙂", *(f"host{i}" for i in range(200))]
    sizes = {
        name: rng.choice([0, 40, 40, int(1.5 ** rng.randrange(30))]) for name in names
    }
    sizes_df = create_df(cramped, SIZES_SCHEMA, sizes.items())
    rates = repetition_rates(
        sizes_df, assign_round_robin_weights(sizes_df, [5, 2, 1]), share, max_repeats
    )
    targets = brute_force(sizes, assign_round_robin(names), share, max_repeats)
    assert_same_rows(
        rates, [(s, n, targets[s], targets[s] / (n or 1)) for s, n in sizes.items()]
    )


def test_sources_with_missing_or_invalid_weights_get_no_budget(spark):
    sizes = create_df(spark, SIZES_SCHEMA, [(source, 10) for source in "abcdefg"])
    invalid_weights = [
        ("b", None),
        ("c", math.nan),
        ("d", -1.0),
        ("e", math.inf),
        ("unknown", 9.0),
    ]
    weights = create_df(
        spark, WEIGHTS_SCHEMA, [("a", 1.0), ("a", 4.0), ("g", 3.0), *invalid_weights]
    )
    rates = repetition_rates(sizes, weights, share=0.5).filter("target > 0 OR rate > 0")
    assert_same_rows(rates, [("a", 10, 20.0, 2.0), ("g", 10, 15.0, 1.5)])


def test_copy_counts_match_rates_regardless_of_partitioning_and_skew(spark, cramped):
    rates = {"hot": 0.3, "even": 2.0, None: 2.75, "none": 0.0}

    def run_mix(session, n_partitions, seed=0):
        source_sql = (
            "array('hot', 'hot', 'hot', 'even', NULL, 'none', 'unrated')[int(id % 7)]"
        )
        docs = session.range(0, 14_000, 1, n_partitions)
        docs = docs.selectExpr(
            "id AS doc_id", "'a b' AS text", f"{source_sql} AS source"
        )
        rates_df = create_df(
            session,
            RATES_SCHEMA,
            [(source, 1, rate, rate) for source, rate in rates.items()],
        )
        return mix_sources(docs, rates_df, seed).select("source", "doc_id", "copy")

    broadcast_df = run_mix(spark, 1)
    shuffled_df = run_mix(cramped, 5)
    assert_no_python_udfs(broadcast_df)
    assert "hashpartitioning" not in plan(broadcast_df) and "_salt" in plan(shuffled_df)
    rows = to_tuples(broadcast_df)
    copies = defaultdict(list)
    assert_same_rows(shuffled_df, rows)
    assert set(to_tuples(run_mix(spark, 1, seed=1))) != set(rows)
    for source, doc_id, copy in rows:
        copies[source, doc_id].append(copy)
    for (source, _), doc_copies in copies.items():
        assert (
            sorted(doc_copies) == list(range(len(doc_copies)))
            and abs(len(doc_copies) - rates[source]) < 1
        )
    source_counts = Counter(source for source, _, _ in rows)
    assert source_counts == pytest.approx(
        {"hot": 1800, "even": 4000, None: 5500}, abs=110
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, [(1, None)], []])
def test_handles_edge_case_rows_and_conflicting_columns(request, session, rows):
    docs = create_documents_df(request.getfixturevalue(session), rows)
    docs = docs.withColumns({"source": F.lit("s"), "RATE": F.lit("x"), "row": F.lit(1)})
    word_counts = [(text, len((text or "").encode().split())) for _, text in rows]
    assert_same_rows(docs.select("text", word_count()), word_counts)
    sizes = source_sizes(docs)
    rates = repetition_rates(sizes, assign_round_robin_weights(sizes, [1]), share=2)
    mixed = collect_and_check_passthrough(
        mix_sources(docs, rates, keep_unused=True), "doc_id", "text", "copy"
    )
    copies = (0, 1) if any(n for _, n in word_counts) else (None,)
    assert_same_rows(mixed, [(*row, copy) for row in rows for copy in copies])


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_report_matches_actual_mix(request, session):
    spark = request.getfixturevalue(session)
    rates = {"thin": 0.3, "even": 2.0, None: 1.5}
    rows = [*((i, "a " * (i % 17)) for i in range(400)), *EDGE_CASE_ROWS]
    source = F.expr("array('thin', 'even', NULL, 'unrated')[int(pmod(doc_id, 4))]")
    docs = create_documents_df(spark, rows).withColumns(
        {"source": source, "size": F.lit("x")}
    )
    rates_df = create_df(
        spark, RATES_SCHEMA, [(name, 1, rate, rate) for name, rate in rates.items()]
    )
    rows_by_source = defaultdict(list)
    for row in mix_sources(docs, rates_df, seed=5, keep_unused=True).collect():
        rows_by_source[row.source].append(
            (row["copy"], len((row.text or "").encode().split()))
        )
    expected = []
    for name, group in rows_by_source.items():
        sizes, sampled = [n for copy, n in group if not copy], [
            n for c, n in group if c is not None
        ]
        probability = rates.get(name, 0) % 1
        stddev = math.sqrt(probability * (1 - probability) * sum(n * n for n in sizes))
        expected.append(
            (
                name,
                len(sizes),
                len(group) - len(sampled),
                len(sampled),
                sum(sampled),
                stddev,
            )
        )
    report = mix_report(docs, rates_df, seed=5)
    assert_no_python_udfs(report)
    assert_same_rows(report.drop("source_size", "target", "rate"), expected)
    assert mix_report(docs.limit(0), rates_df).isEmpty()
