"""Test the detection rules against Python regexes and the Markov models on held-out tokens.

All credentials in this file are fake test data.
"""

import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tallymesh.llm.queries import load_corpus_table
from tallymesh.llm.secret_scan import (
    SECRET_KINDS,
    find_secrets,
    build_labelled_samples,
    log_likelihood_ratio,
    redact_secrets,
    train_secret_model,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    collect_and_check_passthrough,
    create_documents_df,
)
from tests.support.rows import assert_same_rows, create_df
from tests.support.sessions import data_dir

SAMPLES_SCHEMA = "token STRING, is_random BOOLEAN"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def find_rule_matches(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def corpus(spark):
    return load_corpus_table(spark, data_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(corpus):
    samples = build_labelled_samples(corpus.filter("doc_id % 2 = 0"))
    assert_no_python_udfs(samples)
    return train_secret_model(samples)


def flagged_fraction(spark, model, tokens):
    scanned_df = find_secrets(create_documents_df(spark, enumerate(tokens)), model)
    return scanned_df.filter(F.array_contains("secrets.kind", "random")).count() / len(
        tokens
    )


def test_rules_match_reference_regexes(spark, model):
    rng = random.Random(9)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "🙂",
    ]
    parts += [
        "token=",
        "secret: ",
        "abcd",
        "AKIA",
        "EXAMPLE12345",
        "0123456789abcdef",
        "é",
    ]
    rows = [(i, "".join(rng.choices(parts, k=60))) for i in range(400)]
    rows += [
        *EDGE_CASE_ROWS,
        (500, "é token=abcdefgh " * 20_000),
        (501, "token" + " " * 100_000),
    ]
    result = find_secrets(create_documents_df(spark, rows), model)
    assert_no_python_udfs(result)
    actual = collect_and_check_passthrough(result, "text", "secrets")
    assert len(actual) == len(rows)
    assert {span.kind for _, spans in actual for span in spans} == set(SECRET_KINDS)
    for text, spans in actual:
        assert spans == sorted(
            spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
        )
        assert [span for span in spans if span.kind != "random"] == find_rule_matches(
            text
        )


@pytest.mark.parametrize(
    "letters", [string.ascii_letters, string.ascii_uppercase, "abcdef"]
)
def test_detects_random_keys_not_covered_by_rules(spark, model, letters):
    rng = random.Random(10)
    keys = [
        "".join(rng.choices(letters + string.digits, k=20 + n % 12)) for n in range(300)
    ]
    assert flagged_fraction(spark, model, keys) >= 0.97


def test_held_out_prose_and_identifiers_are_not_flagged(spark, corpus, model):
    held_out = corpus.filter("doc_id % 2 = 1")
    for (spans,) in find_secrets(held_out, model).select("secrets").collect():
        rule_spans = [span for span in spans if span.kind != "random"]
        assert all(
            any(r.start <= s.start and s.end <= r.end for r in rule_spans)
            for s in spans
        )
    words = re.findall(
        r"\b[a-z]{4,12}\b", " ".join(row.text for row in held_out.take(30))
    )
    word_groups = [words[i : i + 4] for i in range(0, 800, 4)]
    identifiers = ["_".join(g) for g in word_groups] + [
        "".join(map(str.title, g)) for g in word_groups
    ]
    assert flagged_fraction(spark, model, identifiers) <= 0.01


def test_log_likelihood_ratio_uses_smoothed_transition_counts(spark):
    samples = [("ab", True), ("ab", True), ("aa", False), (None, True), ("zz", None)]
    ratio = log_likelihood_ratio(
        F.lit("ab"), train_secret_model(create_df(spark, SAMPLES_SCHEMA, samples))
    )
    p_random = (2.5 / 35.5) ** 3
    p_ordinary = 1.5 / 34.5 * 0.5 / 35.5 * 0.5 / 33.5
    expected = pytest.approx(math.log(p_random / p_ordinary), abs=0.02)
    assert spark.range(1).select(ratio).first()[0] == expected


def test_single_class_training_data_falls_back_to_rules(spark):
    assert not any(
        train_secret_model(create_df(spark, SAMPLES_SCHEMA, [("word", False)]))
    )


def test_overlapping_secrets_are_redacted_once(spark, model):
    key = "0123456789abcdef" * 2
    rows = [(1, f"é token={key} and {key}."), (2, key), (3, "nothing"), (4, None)]
    redacted = redact_secrets(
        find_secrets(create_documents_df(spark, rows), model), "#"
    )
    expected = [(1, "é # and #."), (2, "#"), *rows[2:]]
    assert_same_rows(
        collect_and_check_passthrough(redacted, "doc_id", "text"), expected
    )
